"""Late rows (at or before the high-water mark, absent from the table) scored
as a full build would score them, by load day."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import incremental
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.operators.typing import parse_raw
from ledgerwatch.schema import TYPED_COLUMNS
from tests.helpers import sender_case, typed_rows


def _with_load(spark, rows, loads):
    typed = typed_rows(spark, rows)
    stamps = spark.createDataFrame(list(loads.items()), "transaction_id string, loaded_at timestamp_ntz")
    return typed.join(stamps, "transaction_id", "left")


def test_late_rows_use_their_senders_history(spark):
    stored = sender_case([10, 10, 10], [0, 2, 6])
    late_spike = sender_case([100], [4])[0] | {"transaction_id": "late1",
                                               "ingested_at": datetime(2025, 3, 3, 0, 0, 1)}
    # A sender with no stored rows: drained to zero, loaded at an unknown time.
    late_drain = sender_case([100], [1], type_="TRANSFER", old=100, new=0, sender="C9")[0] | {
        "transaction_id": "late2", "ingested_at": datetime(2025, 3, 3)}
    late_no_id = sender_case([5], [3], sender="C2")[0] | {"transaction_id": None,
                                                         "ingested_at": datetime(2025, 3, 3)}
    newer = sender_case([7], [8])[0] | {"transaction_id": "new1", "ingested_at": datetime(2025, 3, 4)}
    target = score_transactions(typed_rows(spark, stored))
    raw = stored + [late_spike, late_drain, late_no_id, newer]
    loads = {r["transaction_id"]: datetime(2025, 3, 5, 12) for r in raw if r["transaction_id"]}
    loads["late2"] = None
    typed = _with_load(spark, raw, loads)
    got = {tuple(r) for r in incremental.late_load_impact(typed, target).collect()}
    # The id-less row has no load time either: it joins no load stamp.
    assert got == {
        (date(2025, 3, 5), "SUSPICIOUS_SPIKE", 1),
        (None, "SUSPICIOUS_DRAIN", 1),
        (None, "LOW", 1),
    }
    # Scored on its own the late spike would look ordinary.
    alone = score_transactions(typed_rows(spark, [late_spike])).first()
    assert alone.risk_level == "LOW"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_scoring_the_whole_table_with_late_rows(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    raw = spark.read.parquet(os.path.join(tables, "raw_transactions.parquet"))
    target = spark.read.parquet(os.path.join(tables, "fact_target.parquet"))
    typed = parse_raw(raw, keep=("loaded_at",))
    got = incremental.late_load_impact(typed, target)
    late = incremental.late_rows(typed, target)
    everything = late.select(*TYPED_COLUMNS, F.lit(True).alias("_late"), "loaded_at").unionByName(
        target.select(*TYPED_COLUMNS, F.lit(False).alias("_late"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    )
    scored = score_transactions(everything, carry=("_late", "loaded_at")).where("_late")
    want = scored.groupBy(F.to_date("loaded_at").alias("load_date"), "risk_level").agg(
        F.count(F.lit(1)).alias("late_rows"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    n_late = late.count()
    assert n_late > 0 and got.agg(F.sum("late_rows")).first()[0] == n_late
