"""Landing-file parsing and loading; merge and incremental refresh scenarios."""

import json
import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import incremental
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.operators.typing import parse_raw
from ledgerwatch.plans.maintenance import build_fact_table, merge_into_table, refresh_table, refresh_table_with_history
from ledgerwatch.sources.tables import live_units, read_fact
from tests.helpers import sender_case, typed_rows

T0 = datetime(2024, 1, 1)


def files_df(spark, bodies):
    rows = [(f"raw/f{i}.json", b, T0 + timedelta(minutes=i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "path string, body string, landed_at timestamp_ntz")


def test_parse_missing_null_and_bad_values(spark):
    raw = spark.createDataFrame([('{"step": 1}',), ('{"step": null, "Step": 3}',)], "raw_json string")
    assert [r.step for r in parse_raw(raw).collect()] == [1, None]
    bad = spark.createDataFrame([('{"step": "x"}',)], "raw_json string")
    with pytest.raises(Exception):
        parse_raw(bad).collect()
    # Made-up malformed event text.
    cut = spark.createDataFrame([('{"step": 1, "type": "TRANS',)], "raw_json string")
    with pytest.raises(Exception):
        parse_raw(cut).collect()
    extra = spark.createDataFrame([('{"memo": {"x": [1, 2]}, "type": "PAYMENT", "channel": "app"}',)], "raw_json string")
    assert parse_raw(extra).first().type == "PAYMENT"


def _typed_at(spark, marks):
    rows = sender_case([10] * len(marks), [0] * len(marks), "TRANSFER")
    for r, m in zip(rows, marks):
        r["ingested_at"] = m
    return typed_rows(spark, rows)


def test_rows_after_mark_are_strictly_newer(spark):
    mark = datetime(2025, 3, 3, 12)
    one = timedelta(microseconds=1)
    target = score_transactions(_typed_at(spark, [mark]))
    source = _typed_at(spark, [mark - one, mark, mark + one])
    got = [r.ingested_at for r in incremental.rows_after_target(source, target).collect()]
    assert got == [mark + one]
    empty = target.where(F.lit(False))
    assert incremental.rows_after_target(source, empty).count() == 3


def test_merge_replaces_matches_and_inserts(spark):
    t = score_transactions(typed_rows(spark, sender_case([1, 2], [0, 1])))
    t = t.withColumn("transaction_id", F.when(F.col("step") == 0, "a").otherwise("b"))
    u = score_transactions(typed_rows(spark, sender_case([3, 4], [5, 6])))
    u = u.withColumn("transaction_id", F.when(F.col("step") == 5, "b").otherwise("c"))
    got = sorted((r.transaction_id, r.step) for r in incremental.merge_upsert(t, u).collect())
    assert got == [("a", 0), ("b", 5), ("c", 6)]


def test_merge_moves_row_out_of_its_only_unit(spark, tmp_dir):
    path = os.path.join(tmp_dir, "fact")
    typed = typed_rows(spark, sender_case([10, 20], [0, 1], "TRANSFER"))
    build_fact_table(spark, typed.where("step = 0"), path)
    flipped = typed.where("step = 0").withColumn("is_fraud", F.lit(1))
    merge_into_table(spark, path, score_transactions(flipped))
    rows = read_fact(spark, path).collect()
    assert [(r.transaction_id, r.is_fraud, r.risk_level) for r in rows] == [("t000", 1, "CONFIRMED_FRAUD")]
    assert [u.split("/", 1)[1] for u in live_units(spark, path)] == ["type=TRANSFER/is_fraud=1/transaction_date=2024-01-01"]
    again = read_fact(spark, path)
    assert again.where("type = 'TRANSFER' AND is_fraud = 1").count() == 1


def test_incremental_two_runs_and_rerun(spark, tmp_dir):
    rows = sender_case([10, 10, 100], [0, 2, 4])
    typed = typed_rows(spark, rows)
    path = os.path.join(tmp_dir, "fact")
    build_fact_table(spark, typed.where("step < 4"), path)
    refreshed = refresh_table(spark, typed, path).orderBy("step").collect()
    assert refreshed[-1].risk_level == "LOW" and refreshed[-1].avg_last_10_txns == Decimal("100")
    before = sorted(map(tuple, read_fact(spark, path).collect()), key=repr)
    refresh_table(spark, typed, path)
    assert sorted(map(tuple, read_fact(spark, path).collect()), key=repr) == before
    full = score_transactions(typed).orderBy("step").collect()
    assert full[-1].risk_level == "SUSPICIOUS_SPIKE"


def test_history_aware_refresh_equals_full_build(spark, tmp_dir):
    rows = sender_case([10, 10, 100], [0, 2, 4]) + sender_case([5, 7], [1, 3], sender="C2")
    for i, r in enumerate(rows):
        r["transaction_id"] = f"id{i}"
        r["ingested_at"] = datetime(2025, 3, 3) + timedelta(seconds=i)
    typed = typed_rows(spark, rows)
    path = os.path.join(tmp_dir, "fact")
    build_fact_table(spark, typed.where("transaction_id IN ('id0', 'id1')"), path)
    out = refresh_table_with_history(spark, typed, path)
    full = score_transactions(typed)
    assert out.exceptAll(full).count() == 0 and full.exceptAll(out).count() == 0


def test_merge_removes_only_its_own_staging(spark, tmp_dir):
    from ledgerwatch.sources.tables import remove_scratch, shared_work_dir

    rows = sender_case([10, 10, 100], [0, 2, 4])
    typed = typed_rows(spark, rows)
    path = os.path.join(tmp_dir, "fact")
    build_fact_table(spark, typed.where("step < 4"), path)
    area = os.path.join(shared_work_dir(spark).replace("file:", ""), "ledgerwatch")
    before = set(os.listdir(area)) if os.path.isdir(area) else set()
    merge_into_table(spark, path, score_transactions(typed.where("step = 4")))
    assert set(os.listdir(area)) == before
    assert read_fact(spark, path).count() == 3
    with pytest.raises(ValueError):
        remove_scratch(spark, [path])
    assert read_fact(spark, path).count() == 3
