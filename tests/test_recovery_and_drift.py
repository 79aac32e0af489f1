"""Exact CSV imports, large, odd and cut-off landing files, and levels that late rows change."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import incremental, quality
from ledgerwatch.plans import maintenance
from ledgerwatch.schema import CSV_SCHEMA
from tests.helpers import sender_case, typed_rows

FILE = "path string, body string, landed_at timestamp_ntz"


def _files(spark, *bodies):
    # Made-up files, some of them broken on purpose.
    return spark.createDataFrame([(f"f{i}", b, datetime(2025, 3, 3)) for i, b in enumerate(bodies)], FILE)


@pytest.mark.parametrize("amount,fails", [(1e-12, 1), (1e29, 0), (12.345, 1), (12.34, 0), (12345678.9, 0), (-0.001, 1), (5.0, 0)])
def test_money_precision_of_any_double(spark, amount, fails):
    row = spark.createDataFrame([(1, "DEBIT", amount, "C", 0.0, 0.0, "M", 0.0, 0.0, 0, 0)], CSV_SCHEMA)
    report = {r["check"]: r["failures"] for r in quality.csv_validation_report(row).collect()}
    assert report["money_precision"] == fails


def test_late_rows_change_levels_of_stored_rows(spark):
    stored = typed_rows(spark, sender_case([100, 100, 300], [1, 2, 3]))
    target = maintenance.score_transactions(stored)
    assert [r["risk_level"] for r in target.orderBy("transaction_id").collect()] == ["LOW", "LOW", "LOW"]
    late = sender_case([10, 10], [1, 1])
    for i, r in enumerate(late):
        r["transaction_id"], r["ingested_at"] = f"late{i}", datetime(2025, 3, 2)
    loaded = typed_rows(spark, late).withColumn("loaded_at", F.lit(datetime(2025, 3, 5)).cast("timestamp_ntz"))
    got = incremental.stored_level_drift(loaded, target).collect()
    # Means with the late rows: 40, 55 and 104, so the rows of 100 at hour 1 and 300 become spikes.
    assert [tuple(r)[1:] for r in got] == [(2, 3, 2, 2)]


def test_level_drift_scores_stored_rows_once_without_late_rows(spark, monkeypatch):
    """Two load days share a sender without a name; one stored row comes twice."""
    stored = sender_case([100, 100, 300, 40], [1, 2, 3, 4], sender=None)
    target = maintenance.score_transactions(typed_rows(spark, [*stored, stored[2]]))
    late = sender_case([10, 10, 900], [1, 1, 3], sender=None)
    for i, r in enumerate(late):
        r["transaction_id"] = f"late{i}"
    day = F.when(F.col("amount") == 900, F.lit("2025-03-06")).otherwise(F.lit("2025-03-05"))
    late = typed_rows(spark, late).withColumn("loaded_at", day.cast("timestamp_ntz"))
    apart = [tuple(r) for d in (5, 6) for r in incremental.level_drift(late.where(F.day("loaded_at") == d), target).collect()]
    scored, score = [], incremental.score_transactions

    def counted(rows, *args, **kwargs):
        scored.append(rows.count())
        return score(rows, *args, **kwargs)

    monkeypatch.setattr(incremental, "score_transactions", counted)
    together = incremental.level_drift(late, target).orderBy("load_day").collect()
    assert [tuple(r) for r in together] == apart and [r["late_rows"] for r in together] == [2, 1]
    assert scored == [5 + 2 * 5 + 3]


def test_level_drift_stores_only_the_late_rows(spark, small_dir, monkeypatch):
    stored = {}

    def keep(df, session, label, made=None):
        stored[label] = df.count()
        return df

    monkeypatch.setattr(maintenance, "materialize", keep)
    days = maintenance.stored_level_drift(spark, small_dir).collect()
    assert stored == {"late": sum(r["late_rows"] for r in days)}


def test_invalid_rows_are_set_aside_with_their_tests(spark, tmp_dir):
    rows = sender_case([1, 2, None, 4], [1, 2, 3, 4])
    rows[1]["transaction_id"] = "t000"
    rows[3]["type"] = "payment"
    table = maintenance.build_tested_table(spark, typed_rows(spark, rows), f"{tmp_dir}/fact", f"{tmp_dir}/bad")
    assert [(r["transaction_id"], r["amount"]) for r in table.collect()] == [("t000", Decimal("2.00"))]
    bad = {r["transaction_id"]: r["failed_tests"] for r in spark.read.parquet(f"{tmp_dir}/bad").collect()}
    assert bad == {"t002": ["not_null:amount"], "t003": ["accepted_values:type"]}
