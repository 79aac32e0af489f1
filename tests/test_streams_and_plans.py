"""Streaming jobs with restarts, and properties of the physical plans."""

import os

from pyspark.sql import functions as F

from ledgerwatch.operators.features import add_sender_features
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.operators.typing import parse_raw
from ledgerwatch.sources.tables import read_fact, read_table, write_fact
from ledgerwatch.streaming import scoring


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_scoring_stream_equals_full_build(spark, data_root, tmp_dir):
    raw = read_table(spark, f"{data_root}/sf0.001", "raw_transactions").select("raw_json", "loaded_at")
    arrivals = os.path.join(tmp_dir, "arrivals")
    table, ckpt, counts = (os.path.join(tmp_dir, n) for n in ("fact", "ckpt", "counts"))
    cut = raw.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    for part in (raw.where(F.col("loaded_at") <= cut), raw.where(F.col("loaded_at") > cut)):
        part.repartition(2).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
        scoring.scoring_stream(stream, table, ckpt, counts).awaitTermination()
    got = scoring.read_scored_table(spark, table)
    full = score_transactions(parse_raw(raw))
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    levels = {r.risk_level: r.rows for r in scoring.read_level_counts(spark, counts).collect()}
    want = {r.risk_level: r["count"] for r in full.groupBy("risk_level").count().collect()}
    assert levels == want


def test_scoring_plan_has_no_python_and_orders_rows_by_chunk(spark, small_dir):
    typed = parse_raw(read_table(spark, small_dir, "raw_transactions"))
    plan = score_transactions(typed)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line and "row_number()" in line]
    assert windows and all("_range" in line and "_piece" in line for line in windows)


def test_clustered_table_prunes_units(spark, small_dir, tmp_dir):
    path = os.path.join(tmp_dir, "fact")
    write_fact(read_table(spark, small_dir, "fact_target"), path)
    q = read_fact(spark, path).where("type = 'TRANSFER' AND is_fraud = 0")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(type" in plan
    units = {r[0].split("/fact/")[1].split("/", 1)[1].rsplit("/", 2)[0]
             for r in q.select(F.input_file_name()).distinct().collect()}
    assert units == {"type=TRANSFER/is_fraud=0"}




def test_scoring_shuffles_the_rows_once(spark, small_dir, tmp_dir):
    path = os.path.join(tmp_dir, "typed")
    parse_raw(read_table(spark, small_dir, "raw_transactions")).write.parquet(path)
    featured = add_sender_features(spark.read.parquet(path), chunk_rows=20)
    featured.collect()
    plan = featured._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan


def test_carried_columns_add_no_shuffle(spark, small_dir, tmp_dir):
    """Scoring with columns that pass through shuffles the rows as often as scoring without them."""
    path = os.path.join(tmp_dir, "typed")
    parse_raw(read_table(spark, small_dir, "raw_transactions")).write.parquet(path)
    typed = spark.read.parquet(path).withColumns({"a": F.hash("type"), "b": F.hash("amount")})

    def shuffles(**columns):
        scored = score_transactions(typed, **columns)
        scored.collect()
        final = scored._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        return sum("Exchange hashpartitioning" in x and "ReusedExchange" not in x for x in final.splitlines())

    assert shuffles(carry=("a", "b")) == shuffles(carry=("a", "b"), ties=("b",)) == shuffles()


def test_retried_scoring_batch_changes_nothing(spark, small_dir, tmp_dir):
    raw = read_table(spark, small_dir, "raw_transactions").select("raw_json", "loaded_at")
    cut = raw.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    first, second = raw.where(F.col("loaded_at") <= cut), raw.where(F.col("loaded_at") > cut)
    table, counts = os.path.join(tmp_dir, "fact"), os.path.join(tmp_dir, "counts")
    scoring.apply_batch(spark, first, 0, table, counts)
    scoring.apply_batch(spark, second, 1, table, counts)
    once = sorted(map(tuple, scoring.read_scored_table(spark, table).collect()), key=repr)
    # A retry of batch 1, as after a failure between publishing and committing progress.
    scoring.apply_batch(spark, second, 1, table, counts)
    again = sorted(map(tuple, scoring.read_scored_table(spark, table).collect()), key=repr)
    assert again == once
    full = score_transactions(parse_raw(raw))
    got = scoring.read_scored_table(spark, table)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    levels = {r.risk_level: r.rows for r in scoring.read_level_counts(spark, counts).collect()}
    assert levels == {r.risk_level: r["count"] for r in full.groupBy("risk_level").count().collect()}
