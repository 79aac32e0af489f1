"""Continuous loading of landing files into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.landing import landing_events, quarantined_files
from ..sources.raw import stamp_load_time


def landing_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """New landing files under ``landing_dir`` as a stream of (path, body, landed_at)."""
    return (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        )
    )


def ingest_stream(files: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str,
                  available_now: bool = True, processing_time: str = "30 seconds") -> StreamingQuery:
    """Load each new landing file into the raw table as it appears.

    ``files`` is a stream of (path, body, landed_at).  Progress lives in the
    checkpoint, so a restart loads only files not yet loaded.  Each
    micro-batch writes its events to ``raw_path/batch_id=<n>`` and its
    unparseable files to ``quarantine_path/batch_id=<n>``, replacing what a
    failed attempt of the same batch left, so retries never duplicate rows.
    With ``available_now`` the query stops once it has caught up.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = stamp_load_time(landing_events(batch))
        rows.write.mode("overwrite").parquet(f"{raw_path}/batch_id={batch_id}")
        quarantined_files(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    writer = files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
