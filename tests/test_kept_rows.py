"""Stored rows and exact values survive merges, parsing and late files."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.graph import component_labels
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.operators.typing import parse_raw
from ledgerwatch.plans import maintenance
from ledgerwatch.sources import tables
from ledgerwatch.streaming import monitor
from tests.helpers import sender_case, typed_rows


def test_large_amounts_keep_their_cents(spark):
    texts = ["1234567890123456.78", "90071992547409.93", "12.345", '"12.30"', "null"]
    raw = spark.createDataFrame([(f'{{"amount": {t}}}',) for t in texts], "raw_json string")
    amounts = [r["amount"] for r in parse_raw(raw).select("amount").collect()]
    assert amounts == [Decimal("1234567890123456.78"), Decimal("90071992547409.93"), Decimal("12.35"), Decimal("12.30"), None]


@pytest.mark.parametrize("old,new", [(None, ""), ("", None), ("a/b=c%}", "é "), ("TRANSFER", "")])
def test_a_merge_keeps_other_rows_and_every_type_text(spark, tmp_dir, old, new):
    rows = typed_rows(spark, sender_case([10, 20], [0, 0]))
    stored = score_transactions(rows.where("transaction_id = 't000'").withColumn("type", F.lit(old).cast("string")))
    update = score_transactions(rows.where("transaction_id = 't001'").withColumn("type", F.lit(new).cast("string")))
    tables.write_fact(stored, f"{tmp_dir}/fact")
    merged = maintenance.merge_into_table(spark, f"{tmp_dir}/fact", update)
    assert {r["transaction_id"]: r["type"] for r in merged.collect()} == {"t000": old, "t001": new}
    assert merged.where(F.col("type").eqNullSafe(F.lit(new))).count() == 1


def test_a_refresh_that_stops_changes_nothing_and_its_rerun_is_whole(spark, tmp_dir, monkeypatch):
    typed = typed_rows(spark, sender_case([10, 20, 30, 40], [0, 1, 30, 60]))
    path = f"{tmp_dir}/fact"
    maintenance.build_fact_table(spark, typed.where("step = 0"), path)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            maintenance.refresh_table(spark, typed, path)
    assert [r["step"] for r in tables.read_fact(spark, path).collect()] == [0]
    assert sorted(r["step"] for r in maintenance.refresh_table(spark, typed, path).collect()) == [0, 1, 30, 60]


def test_a_one_day_update_reads_and_rewrites_only_that_day(spark, tmp_dir):
    path = f"{tmp_dir}/fact"
    maintenance.build_fact_table(spark, typed_rows(spark, sender_case([10, 20, 30], [0, 30, 60])), path)
    before = set(tables.live_units(spark, path))
    update = score_transactions(typed_rows(spark, sender_case([5], [31])).withColumn("transaction_id", F.lit("new")))
    day = tables.touched_units(update)
    assert len(tables.read_fact(spark, path, day).inputFiles()) == 1
    assert maintenance.merge_into_table(spark, path, update).count() == 4
    assert len(before & set(tables.live_units(spark, path))) == 2


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_an_older_file_that_arrives_last_is_counted(spark, tmp_dir, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for hour in (10, 15, 16, 17, 11):
            row = spark.range(1).select(F.lit("{}").alias("raw_json"), F.lit(f"2025-03-03 {hour}:50:00").cast("timestamp_ntz").alias("loaded_at"))
            row.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/raw")
            stream = spark.readStream.schema("raw_json string, loaded_at timestamp_ntz").parquet(f"{tmp_dir}/raw")
            monitor.load_rate_stream(stream, f"{tmp_dir}/rates", f"{tmp_dir}/checkpoint").awaitTermination()
        rates = monitor.read_load_rates(spark, f"{tmp_dir}/rates", caught_up=True).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted((r["window_start"].hour, r["window_start"].minute, r["rows"]) for r in rates) == [(h, 0, 1) for h in (10, 11, 15, 16, 17)]


def test_a_long_path_joins_in_few_rounds(spark):
    names = spark.range(1001).select("id", F.md5(F.col("id").cast("string")).alias("name"))
    path = names.join(names.select((F.col("id") - 1).alias("id"), F.col("name").alias("b")), "id").select(F.col("name").alias("a"), "b")
    rounds = []
    assert component_labels(path, rounds).select("label").distinct().count() == 1
    assert rounds[0] < 20
