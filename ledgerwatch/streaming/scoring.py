"""Continuous scoring: rescore what each micro-batch can change, with its history.

Streaming aggregations cannot express the row-frame and range-frame windows
of the model, so each micro-batch runs the batch scorer inside
``foreachBatch``.  Because the table always equals a full build, only stored
rows at or after a sender's earliest new time can change; those are rescored
together with the new rows and just enough earlier rows as history.  Only the
layout units that hold such rows are read, and only the touched ones rewritten.
Every stored row remembers the micro-batch that loaded it, so a retried batch
first drops what a failed attempt of it left behind.  After each batch the
table equals a full build over everything loaded so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.rules import DEFAULT_RULES
from ..operators.scoring import score_transactions
from ..operators.typing import parse_raw
from ..schema import FACT_COLUMNS, FACT_SCHEMA, TYPED_COLUMNS
from ..sources.tables import (
    live_units, materialize, read_units, remove_scratch, replace_units, touched_units,
)
from .sender_days import list_senders, needed_units

BATCH_COL = "source_batch"
SCORED_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField(BATCH_COL, T.LongType())])


def _read_scored(spark: SparkSession, table_path: str, units: set[tuple] | None = None) -> DataFrame:
    return read_units(spark, table_path, SCORED_SCHEMA, units)


def _level_delta(df: DataFrame, sign: int) -> DataFrame:
    return df.groupBy("risk_level").agg((F.count(F.lit(1)) * sign).alias("rows"))


def _mark_affected(rows: DataFrame, senders: DataFrame) -> DataFrame:
    """Flag stored rows whose features a batch can change.

    A new row changes only rows at or after it in its sender's order, so a
    stored row is affected when its sender has new rows and its time is at or
    after the sender's earliest new time ``_cut`` (NULL times come last).  Adds
    the columns of ``senders`` and ``_has_new``.
    """
    known = senders.withColumn("_has_new", F.lit(True))
    joined = rows.join(known, rows["name_orig"].eqNullSafe(known["_sender"]), "left").drop("_sender")
    ts = F.col("transaction_timestamp")
    after = F.when(F.col("_cut").isNull(), ts.isNull()).otherwise(ts.isNull() | (ts >= F.col("_cut")))
    return joined.withColumn("_affected", F.coalesce(F.col("_has_new") & after, F.lit(False)))


def _senders_of(new_rows: DataFrame, current: DataFrame) -> DataFrame:
    """Per sender of a batch: its earliest new time ``_cut`` and where the history of its affected rows begins.

    The rolling mean needs the last ``n - 1`` rows before the cut-off.  They are
    found from per-hour row counts (one row per sender and hour), so a hot
    sender's history is never sorted row by row: ``_from`` is the latest hour
    whose running count back from the cut-off reaches ``n - 1``; NULL takes all.
    """
    cuts = new_rows.groupBy(F.col("name_orig").alias("_sender")).agg(F.min("transaction_timestamp").alias("_cut"))
    ts = F.col("transaction_timestamp")
    before = _mark_affected(current.select("name_orig", ts), cuts).where(
        F.col("_has_new") & ~F.col("_affected") & ts.isNotNull()
    )
    hours = before.groupBy("name_orig", F.date_trunc("hour", ts).cast("timestamp_ntz").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_cnt")
    )
    back = Window.partitionBy("name_orig").orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("_run") >= DEFAULT_RULES.window_rows - 1
    reach = hours.withColumn("_run", F.sum("_cnt").over(back)).groupBy("name_orig").agg(
        F.max(F.when(reached, F.col("_hour"))).alias("_from")
    )
    return cuts.join(reach, cuts["_sender"].eqNullSafe(reach["name_orig"]), "left").select("_sender", "_cut", "_from")


def _is_history() -> Column:
    """Whether an unaffected row of a sender with new rows is history for its affected ones: the rows of the mean and the horizon."""
    ts = F.col("transaction_timestamp")
    horizon = F.timestamp_add("HOUR", F.lit(-DEFAULT_RULES.velocity_horizon_hours), F.col("_cut"))
    return ts.isNotNull() & (F.col("_from").isNull() | (ts >= F.col("_from")) | (ts >= horizon))


def apply_batch(spark: SparkSession, raw_batch: DataFrame, batch_id: int, table_path: str,
                counts_path: str | None = None) -> None:
    """Merge one micro-batch of raw rows into the scored table at ``table_path``."""
    made: list[str] = []
    new_rows = materialize(
        parse_raw(raw_batch).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")), spark, "stream-batch", made
    )
    if live_units(spark, table_path) is None:
        scored = materialize(score_transactions(new_rows, carry=(BATCH_COL,)), spark, "stream-first", made)
        if counts_path:
            _level_delta(scored, 1).write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")
        replace_units(spark, table_path, scored)
        list_senders(spark, table_path, SCORED_SCHEMA, BATCH_COL)
        remove_scratch(spark, made)
        return
    table = _read_scored(spark, table_path, needed_units(spark, table_path, new_rows, batch_id))
    stale = table.where(F.col(BATCH_COL) >= batch_id)
    current = table.where(F.col(BATCH_COL) < batch_id)
    senders = materialize(_senders_of(new_rows, current), spark, "stream-senders", made)
    # Scoring reads its input more than once and the level counts need the old levels: one read of the table serves both.
    needed = materialize(
        _mark_affected(current, senders).where(F.col("_has_new") & (F.col("_affected") | _is_history())).select(
            *TYPED_COLUMNS, BATCH_COL, "risk_level", F.col("_affected").alias("_keep")
        ),
        spark,
        "stream-needed",
        made,
    )
    rescore = new_rows.select(*TYPED_COLUMNS, BATCH_COL, F.lit(True).alias("_keep")).unionByName(
        needed.drop("risk_level")
    )
    rescored = materialize(
        score_transactions(rescore, carry=(BATCH_COL, "_keep")).where("_keep").drop("_keep"),
        spark,
        "stream-rescored",
        made,
    )
    # Affected rows are among the rescored ones, in the same units.
    left_over = touched_units(stale)
    touched = touched_units(rescored) | left_over
    stored = _read_scored(spark, table_path, touched).where(F.col(BATCH_COL) < batch_id)
    kept = _mark_affected(stored, senders).where(~F.col("_affected")).select(*table.columns)
    # The level-count change of a batch is written before the table is
    # published.  If an earlier attempt of this batch already published (its
    # rows are in the table), its change was measured against the table
    # before the batch and is kept.
    already_published = bool(left_over)
    if counts_path and not already_published:
        delta = _level_delta(rescored, 1).unionByName(_level_delta(needed.where("_keep"), -1))
        delta.groupBy("risk_level").agg(F.sum("rows").alias("rows")).write.mode("overwrite").parquet(
            f"{counts_path}/batch={batch_id}"
        )
    if touched:
        replace_units(spark, table_path, kept.unionByName(rescored), touched)
        list_senders(spark, table_path, SCORED_SCHEMA, BATCH_COL)
    remove_scratch(spark, made)


def scoring_stream(raw_stream: DataFrame, table_path: str, checkpoint: str, counts_path: str | None = None,
                   available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Score a stream of raw rows (raw_json, loaded_at) continuously."""
    spark = raw_stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, table_path, counts_path)

    writer = raw_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_scored_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The continuously scored table, as the 21 fact columns."""
    return _read_scored(spark, table_path).select(*FACT_COLUMNS)


def read_level_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Current rows per risk level: the sum of every batch's signed changes."""
    deltas = spark.read.parquet(counts_path)
    return deltas.groupBy("risk_level").agg(F.sum("rows").cast("bigint").alias("rows")).where(F.col("rows") != 0)
