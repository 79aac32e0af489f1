"""Hourly load monitoring over the raw table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timefn import epoch_micros
from ..operators.typing import parse_raw

_HOUR_MICROS = 3_600_000_000


def load_rates(raw: DataFrame) -> DataFrame:
    """(window_start, rows, late_rows) per hour of ``loaded_at``.

    Hours are those of the zone-less load time, whatever the session's zone.
    Late means the event's producer clock is more than an hour before its load.
    """
    typed = parse_raw(raw, keep=("loaded_at",)).select("loaded_at", "ingested_at")
    late = (epoch_micros("loaded_at") - epoch_micros("ingested_at")) > _HOUR_MICROS
    hour = F.to_date("loaded_at").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("loaded_at"))
    return typed.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows")
    )


def load_rate_stream(raw_stream: DataFrame, result_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Publishes each hour's load rates once the hour is complete.

    Load times never decrease, so an hour is complete when a later one has begun.  Each micro-batch
    writes the counts of its own rows to a folder of its own, and then the hours that it completed to
    another; a retry overwrites both.  Rows that come after all for a published hour are published
    as an addition to it.
    """
    spark = raw_stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        load_rates(batch).write.mode("overwrite").parquet(f"{result_path}/counts/batch={batch_id}")
        counts = spark.read.parquet(f"{result_path}/counts").where(F.col("batch") <= batch_id)
        newest, before = counts.agg(
            F.max("window_start"), F.max(F.when(F.col("batch") < batch_id, F.col("window_start")))
        ).first()
        fresh = F.col("batch") == batch_id
        if before is not None:
            fresh = fresh | (F.col("window_start") >= F.lit(str(before)).cast("timestamp_ntz"))
        done = counts.where(fresh & (F.col("window_start") < F.lit(str(newest)).cast("timestamp_ntz")))
        _added_up(done).write.mode("overwrite").parquet(f"{result_path}/complete/batch={batch_id}")

    writer = raw_stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start").agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))


def read_load_rates(spark: SparkSession, result_path: str, caught_up: bool = False) -> DataFrame:
    """One row per complete hour; with ``caught_up``, when no more loads will come, also the last one."""
    rates = _added_up(spark.read.parquet(f"{result_path}/complete"))
    if not caught_up:
        return rates
    counts = spark.read.parquet(f"{result_path}/counts")
    newest = counts.select(F.max("window_start")).scalar()
    return rates.unionByName(_added_up(counts.where(F.col("window_start") == newest)))
