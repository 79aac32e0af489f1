"""Rule and frame boundary cases of the scoring model."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.money import round_money
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.schema import FACT_COLUMNS
from tests.helpers import BASE, sender_case, typed_rows


def SPACED(n):
    return [2 * i for i in range(n)]


# (amounts, steps, type, old, new, fraud, flag, avg, count, ratio, level) for the last row.
CASES = [
    ([1, 1000], SPACED(2), "PAYMENT", 0, 0, 0, 0, "500.5", 1, "0", "LOW"),
    ([10, 10, 100], SPACED(3), "PAYMENT", 0, 0, 0, 0, "40", 1, "0", "SUSPICIOUS_SPIKE"),
    ([1, 1, 50], SPACED(3), "PAYMENT", 0, 0, 0, 0, "17.333333", 1, "0", "LOW"),
    ([1, 1, 50.01], SPACED(3), "PAYMENT", 0, 0, 0, 0, "17.336667", 1, "0", "SUSPICIOUS_SPIKE"),
    ([100] * 9 + [225], SPACED(10), "PAYMENT", 0, 0, 0, 0, "112.5", 1, "0", "LOW"),
    ([100] * 9 + [225.01], SPACED(10), "PAYMENT", 0, 0, 0, 0, "112.501", 1, "0", "SUSPICIOUS_SPIKE"),
    ([10000] + [100] * 9 + [300], SPACED(11), "PAYMENT", 0, 0, 0, 0, "120", 1, "0", "SUSPICIOUS_SPIKE"),
    ([19999], [0], "TRANSFER", 20000, 1, 0, 0, "19999", 1, "1", "SUSPICIOUS_DRAIN"),
    ([19998.99], [0], "TRANSFER", 20000, 1.01, 0, 0, "19998.99", 1, "0.9999", "LOW"),
    ([10], [0], "TRANSFER", 0, 0, 0, 0, "10", 1, "0", "LOW"),
    ([0], [0], "TRANSFER", 100, 0, 0, 0, "0", 1, "1", "LOW"),
    ([100], [0], "PAYMENT", 100, 0, 0, 0, "100", 1, "1", "LOW"),
    ([150], [0], "CASH_IN", 100, 250, 0, 0, "150", 1, "-1.5", "LOW"),
    ([10], [0], "TRANSFER", None, 0, 0, 0, "10", 1, None, "LOW"),
    ([10] * 5, [0] * 5, "TRANSFER", 0, 0, 0, 0, "10", 5, "0", "LOW"),
    ([10] * 6, [0, 0, 0, 1, 1, 1], "TRANSFER", 0, 0, 0, 0, "10", 6, "0", "HIGH_VELOCITY"),
    ([10] * 6, [0, 0, 0, 2, 2, 2], "TRANSFER", 0, 0, 0, 0, "10", 3, "0", "LOW"),
    ([10] * 6, [0] * 6, "PAYMENT", 0, 0, 0, 0, "10", 6, "0", "LOW"),
    ([250000], [0], "TRANSFER", 0, 0, 0, 0, "250000", 1, "0", "LOW"),
    ([10] * 5 + [500], [0] * 6, "TRANSFER", 500, 0, 1, 1, "91.666667", 6, "1", "CONFIRMED_FRAUD"),
    ([10] * 5 + [500], [0] * 6, "TRANSFER", 500, 0, 0, 1, "91.666667", 6, "1", "SUSPICIOUS_DRAIN"),
    ([10] * 5 + [500], [0] * 6, "TRANSFER", 1000, 500, 0, 1, "91.666667", 6, "0.5", "SUSPICIOUS_SPIKE"),
    ([10] * 6, [0] * 6, "TRANSFER", 1000, 990, 0, 1, "10", 6, "0.01", "FLAGGED"),
    ([1234.57], [10], "TRANSFER", 5000, 3765.43, 0, 0, "1234.57", 1, "0.2469", "LOW"),
    ([250000], [743], "CASH_OUT", 250000, 0, 1, 1, "250000", 1, "1", "CONFIRMED_FRAUD"),
]


@pytest.mark.parametrize("case", CASES, ids=[f"case{i + 1}" for i in range(len(CASES))])
def test_boundary_case(spark, case):
    amounts, steps, type_, old, new, fraud, flag, avg, count, ratio, level = case
    df = typed_rows(spark, sender_case(amounts, steps, type_, old, new, fraud, flag))
    out = score_transactions(df)
    assert out.columns == list(FACT_COLUMNS)
    last = out.orderBy(F.col("ingested_at").desc()).first()
    assert last.avg_last_10_txns == Decimal(avg)
    assert last.txn_count_last_hour == count
    assert last.balance_drain_ratio == (None if ratio is None else Decimal(ratio))
    assert last.risk_level == level


def test_tied_rows_count_every_tie(spark):
    df = typed_rows(spark, sender_case([10] * 8, [0, 0, 0, 1, 1, 1, 2, 4], "TRANSFER"))
    got = [r.txn_count_last_hour for r in score_transactions(df).orderBy("ingested_at").collect()]
    assert got == [3, 3, 3, 6, 6, 6, 4, 1]


def test_money_rounds_like_the_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (0.125,), (1.005,), (None,)], "x double")
    got = [r[0] for r in df.select(round_money("x")).collect()]
    assert got == [2.67, 2.67, 0.12, 1.0, None]


def test_calendar_columns(spark):
    df = typed_rows(spark, sender_case([1], [743]))
    row = score_transactions(df).first()
    assert row.transaction_timestamp == datetime(2024, 1, 31, 23)
    assert (row.hour_of_day, row.day_of_week) == (23, "Wed")
    assert str(row.transaction_date) == "2024-01-31"


def test_null_sender_and_null_time_form_groups(spark):
    rows = sender_case([10, 20, 30], [0, 0, 0], "TRANSFER", sender=None)
    rows[2]["transaction_timestamp"] = None
    rows[1]["transaction_id"] = None
    out = score_transactions(typed_rows(spark, rows)).orderBy("ingested_at").collect()
    # Velocity counts non-null ids only; the NULL-time row counts its own group.
    assert [r.txn_count_last_hour for r in out] == [1, 1, 1]
    # The rolling mean orders NULL times last.
    assert [r.avg_last_10_txns for r in out] == [Decimal("10"), Decimal("15"), Decimal("20")]
    assert all(r.risk_level is not None for r in out)


def test_score_keeps_row_count_and_ignores_partitioning(spark):
    rows = []
    for s in range(5):
        rows += sender_case([(i * 37) % 500 + 1 for i in range(30)], [i // 3 for i in range(30)], "TRANSFER",
                            sender=f"C{s}")
    for i, r in enumerate(rows):
        r["transaction_id"] = f"id{i:04d}"
    df = typed_rows(spark, rows)
    a = score_transactions(df.repartition(1)).collect()
    b = score_transactions(df.repartition(7)).collect()
    assert len(a) == len(rows)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_timestamp_base():
    assert BASE + timedelta(hours=10) == datetime(2024, 1, 1, 10)
