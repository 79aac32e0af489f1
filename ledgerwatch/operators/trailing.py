"""Distinct senders and typical amounts over trailing days, from one stored summary per day.

A day's summary holds its row count and two sketches that merge: one for distinct senders, one for
amounts.  So any range of days is answered from the summaries alone, and a refresh rewrites only
the days whose rows changed.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = (1, 7, 28)
# 2**14 registers: a relative error of about 0.8%.
SENDER_PRECISION = 14
# Keeps quantiles within about 0.4% of their rank.
AMOUNT_PRECISION = 800
_SCHEMA = "txns long, amounts long, senders binary, cents binary, day date"


def day_summaries(fact: DataFrame) -> DataFrame:
    """One row per transaction date: txns, the count of amounts, and both sketches."""
    return fact.where("transaction_date is not null").groupBy(F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.count("amount").alias("amounts"),
        F.hll_sketch_agg("name_orig", F.lit(SENDER_PRECISION)).alias("senders"),
        F.kll_sketch_agg_bigint((F.col("amount") * 100).cast("bigint"), F.lit(AMOUNT_PRECISION)).alias("cents"),
    )


def store_summaries(fact: DataFrame, path: str, days: Iterable[date] | None = None) -> None:
    """Summarise ``days`` of the fact table (all when None) and replace just those days at ``path``.

    A day whose rows are all gone keeps its place with a count of 0.
    """
    rows = day_summaries(fact if days is None else fact.where(F.col("transaction_date").isin(*days)))
    if days is not None:
        redone = fact.sparkSession.createDataFrame([(d,) for d in days], "day date")
        rows = redone.join(rows, "day", "left").fillna(0, ["txns", "amounts"])
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def trailing_summary(spark: SparkSession, path: str, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Per stored day and span: rows, distinct senders, median and 99th percentile of the span's days.

    A span of n days ends with the day itself.  Each stored day is handed to the days it counts for.
    """
    stored = spark.read.schema(_SCHEMA).parquet(path).where("txns > 0")
    counts_for = F.explode(F.array(*(F.struct(F.lit(s).alias("span"), F.lit(b).alias("back")) for s in spans for b in range(s))))
    given = stored.select("*", counts_for.alias("c")).withColumn("day", F.date_add("day", F.col("c.back")))
    merged = given.join(stored.select("day"), "day", "left_semi").groupBy("day", F.col("c.span").alias("span")).agg(
        F.sum("txns").alias("txns"), F.sum("amounts").alias("_amounts"), F.hll_union_agg("senders").alias("_senders"), F.kll_merge_agg_bigint("cents").alias("_cents")
    )

    def amount(share: float):
        cents = F.when(F.col("_amounts") > 0, F.kll_sketch_get_quantile_bigint("_cents", F.lit(share)))
        return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")

    return merged.select(
        "day", "span", "txns", F.hll_sketch_estimate("_senders").alias("senders"), amount(0.5).alias("median_amount"), amount(0.99).alias("p99_amount")
    )
