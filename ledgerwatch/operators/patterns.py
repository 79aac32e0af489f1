"""Account behaviour patterns over scored and typed transactions.

The two fact-table reports first aggregate to one row per (account, hour) or (account,
day), with map-side partial aggregation, so a hot account contributes at most
one row per time bucket to the windows that follow: per-account windows then
span time buckets, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import is_high_velocity
from .features import add_previous_value


def sender_velocity_bursts(fact: DataFrame) -> DataFrame:
    """Maximal runs of consecutive hours in which a sender trips the velocity rule.

    An hour counts when at least one of the sender's rows in it has more than
    five transactions in the trailing hour and is outbound (the velocity rule
    on stored features, regardless of precedence).  One row per burst:
    name_orig, burst_start and burst_end (first and last hour), hours,
    firing_rows and the peak txn_count_last_hour.
    """
    hour = F.date_trunc("hour", F.col("transaction_timestamp")).cast("timestamp_ntz")
    hours = (
        fact.where(
            F.col("name_orig").isNotNull()
            & F.col("transaction_timestamp").isNotNull()
            & F.coalesce(is_high_velocity(), F.lit(False))
        )
        .groupBy("name_orig", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("txn_count_last_hour").alias("m"))
    )
    index = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("hour"))
    run = index - F.row_number().over(Window.partitionBy("name_orig").orderBy("hour"))
    return (
        hours.withColumn("_run", run)
        .groupBy("name_orig", "_run")
        .agg(
            F.min("hour").alias("burst_start"),
            F.max("hour").alias("burst_end"),
            F.count(F.lit(1)).alias("hours"),
            F.sum("n").cast("bigint").alias("firing_rows"),
            F.max("m").alias("max_count_last_hour"),
        )
        .drop("_run")
    )


def destination_fan_in_trend(fact: DataFrame) -> DataFrame:
    """Per receiving account and day: rows, distinct senders, senders seen for
    the first time that day, and the running count of distinct senders."""
    rows = fact.where(F.col("name_dest").isNotNull() & F.col("transaction_date").isNotNull())
    daily = rows.groupBy("name_dest", F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("txns"), F.count_distinct("name_orig").alias("senders")
    )
    first_seen = (
        rows.where(F.col("name_orig").isNotNull())
        .groupBy("name_dest", "name_orig")
        .agg(F.min("transaction_date").alias("day"))
        .groupBy("name_dest", "day")
        .agg(F.count(F.lit(1)).alias("new_senders"))
    )
    joined = daily.join(first_seen, ["name_dest", "day"], "left").withColumn(
        "new_senders", F.coalesce("new_senders", F.lit(0)).cast("bigint")
    )
    running = Window.partitionBy("name_dest").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "name_dest", "day", "txns", "senders", "new_senders",
        F.sum("new_senders").over(running).cast("bigint").alias("cumulative_senders"),
    )


def sender_balance_breaks(typed: DataFrame) -> DataFrame:
    """Rows whose opening balance differs from the closing balance of the
    sender's previous row: broken balance chains, as left by replayed,
    reordered or altered events.  Rows without a previous closing balance,
    or without an opening balance, are not breaks."""
    with_prev = add_previous_value(typed, "new_balance_orig", "previous_new_balance")
    return with_prev.where(
        F.col("name_orig").isNotNull()
        & F.col("previous_new_balance").isNotNull()
        & F.col("old_balance_orig").isNotNull()
        & (F.col("old_balance_orig") != F.col("previous_new_balance"))
    ).select(
        "transaction_id",
        "name_orig",
        "transaction_timestamp",
        "ingested_at",
        "old_balance_orig",
        "previous_new_balance",
        (F.col("old_balance_orig") - F.col("previous_new_balance")).alias("gap"),
    )
