from datetime import datetime, timedelta
from decimal import Decimal

from ledgerwatch.schema import TYPED_SCHEMA

BASE = datetime(2024, 1, 1)


def typed_rows(spark, rows):
    """Typed event rows from dicts; missing keys are NULL."""
    out = []
    for r in rows:
        out.append(tuple(r.get(f.name) for f in TYPED_SCHEMA.fields))
    return spark.createDataFrame(out, TYPED_SCHEMA)


def sender_case(amounts, steps, type_="PAYMENT", old=0, new=0, fraud=0, flag=0, sender="C1"):
    rows = []
    for i, (a, s) in enumerate(zip(amounts, steps)):
        rows.append(
            dict(
                transaction_id=f"t{i:03d}",
                step=s,
                type=type_,
                amount=None if a is None else Decimal(str(a)),
                name_orig=sender,
                old_balance_orig=None if old is None else Decimal(str(old)),
                new_balance_orig=None if new is None else Decimal(str(new)),
                name_dest="M1",
                old_balance_dest=Decimal("0"),
                new_balance_dest=Decimal("0"),
                is_fraud=fraud,
                is_flagged_fraud=flag,
                transaction_timestamp=BASE + timedelta(hours=s),
                ingested_at=datetime(2025, 3, 3) + timedelta(seconds=i),
            )
        )
    return rows


def as_sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)
