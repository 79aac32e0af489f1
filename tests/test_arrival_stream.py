"""Levels given on arrival, against a plain pass over the rows in the order they loaded."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerwatch.operators.features import SENDER_ORDER
from ledgerwatch.streaming import monitor

RAW = "raw_json string, loaded_at timestamp_ntz"


def made_up_events(n=300):
    r, rows = random.Random(4), []
    for i in range(n):
        step = r.randrange(6)
        event = {"transaction_id": f"t{r.randrange(n)}", "step": step, "type": r.choice(["TRANSFER", "PAYMENT"]), "amount": r.choice([1, 10.5, 400]), "name_orig": r.choice(["C1", "C1", "C2", None]),
                 "old_balance_orig": 10, "new_balance_orig": r.choice([0, 3]), "is_fraud": int(r.random() < 0.05), "is_flagged_fraud": 0, "timestamp": f"2024-01-01T0{step}:00:00"}
        for key in ("transaction_id", "amount", "timestamp"):
            if r.random() < 0.05:
                event[key] = None
        rows.append((json.dumps(event), datetime(2025, 3, 3) + timedelta(minutes=10 * (i // 7))))
    return rows


def plain(typed):
    def place(x):
        return (x["loaded_at"], *((x[c] is None, x[c] if x[c] is not None else 0) for c in SENDER_ORDER))

    seen, out = defaultdict(list), []
    for x in sorted(typed, key=place):
        own = seen[x["name_orig"]]
        own.append(x)
        amounts = [y["amount"] for y in own[-10:] if y["amount"] is not None]
        at = x["transaction_timestamp"]
        near = [y for y in own if y["transaction_id"] and (y["transaction_timestamp"] is None if at is None else y["transaction_timestamp"] is not None and at - timedelta(hours=1) <= y["transaction_timestamp"] <= at)]
        mean = (sum(amounts) / len(amounts)).quantize(Decimal("0.000001"), ROUND_HALF_UP) if amounts else None
        out.append((x["transaction_id"], x["name_orig"], x["loaded_at"], mean, len(near)))
    return sorted(out, key=repr)


def test_hours_are_published_when_complete(spark, tmp_dir):
    rows = made_up_events()
    want = {r["window_start"]: r["rows"] for r in monitor.load_rates(spark.createDataFrame(rows, RAW)).collect()}
    for a, b in ((0, 100), (100, 200), (200, 300)):
        spark.createDataFrame(rows[a:b], RAW).write.mode("append").parquet(f"{tmp_dir}/raw")
        monitor.load_rate_stream(spark.readStream.schema(RAW).parquet(f"{tmp_dir}/raw"), f"{tmp_dir}/rates", f"{tmp_dir}/check").awaitTermination()
        newest = max(r[1] for r in rows[:b]).replace(minute=0)
        got = {r["window_start"]: r["rows"] for r in monitor.read_load_rates(spark, f"{tmp_dir}/rates").collect()}
        assert got == {h: n for h, n in want.items() if h < newest}
    rates = monitor.read_load_rates(spark, f"{tmp_dir}/rates", caught_up=True)
    assert {r["window_start"]: r["rows"] for r in rates.collect()} == want
    assert spark.read.parquet(f"{tmp_dir}/rates/complete").groupBy("window_start").count().agg(F.max("count")).first()[0] == 1
