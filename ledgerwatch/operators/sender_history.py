"""Stretches of a sender's history: sessions of activity, and lasting rises of amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import balance_drain_ratio
from ..functions.timefn import epoch_micros
from ..schema import OUTBOUND_TYPES
from ..sources.tables import materialize
from .features import CHUNK_KEY, CHUNK_PLACE, CHUNK_ROWS, SENDER_KEY, SENDER_ORDER, with_chunks

SESSION_GAP_HOURS = 3
LEAST_PEAK = 5


def sender_sessions(valid: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Each sender's transactions in sessions without a gap of more than ``gap_hours``.

    One row per session: its first and last time, transactions, distinct receivers, outbound amount
    and balance drains.  Sessions are cut over a sender's distinct times, not its rows, and the rows
    are then added up per session with partial aggregation.  Rows without sender or time are left out.
    """
    rows = valid.where("name_orig is not null and transaction_timestamp is not null").select(
        "name_orig", "transaction_timestamp", "name_dest", F.when(F.col("type").isin(*OUTBOUND_TYPES), F.col("amount")).alias("_out"),
        F.coalesce(balance_drain_ratio("old_balance_orig", "new_balance_orig") >= 1, F.lit(False)).alias("_drain"),
    )
    order = Window.partitionBy("name_orig").orderBy("transaction_timestamp")
    at = epoch_micros("transaction_timestamp")
    starts = F.coalesce(at - F.lag(at).over(order) > gap_hours * 3_600_000_000, F.lit(True))
    times = rows.select("name_orig", "transaction_timestamp").distinct().withColumn("_start", F.when(starts, F.col("transaction_timestamp")))
    times = times.select("name_orig", "transaction_timestamp", F.last("_start", ignorenulls=True).over(order).alias("started_at"))
    return rows.join(times, ["name_orig", "transaction_timestamp"]).groupBy("name_orig", "started_at").agg(
        F.max("transaction_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("txns"),
        F.count_distinct("name_dest").alias("receivers"),
        F.coalesce(F.sum("_out"), F.lit(0)).cast("decimal(28,2)").alias("outbound_amount"),
        F.count_if("_drain").alias("drains"),
    )


def spending_shifts(valid: DataFrame, least_peak: int = LEAST_PEAK, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Stretches in which a sender's amounts stay above the sender's own mean.

    A score goes up by one for an amount above the mean and down by one, never below 0, for any
    other; a rise is a longest stretch with a score above 0, kept when it reaches ``least_peak``.
    Rows are numbered from 1 in the sender's order.

    The score is a running sum less its lowest value so far.  Both combine over consecutive chunks,
    so a long history is scored chunk by chunk, and only one row per chunk is put in sequence.
    """
    rows = valid.where("name_orig is not null")
    means = rows.groupBy("name_orig").agg(F.sum("amount").cast("decimal(28,2)").alias("_total"), F.count("amount").cast("decimal(10,0)").alias("_of"))
    step = F.when(F.col("amount") * F.col("_of") > F.col("_total"), 1).otherwise(-1)
    stepped = with_chunks(rows.join(means, "name_orig").withColumn("_step", step), chunk_rows)
    ordered = Window.partitionBy(*CHUNK_KEY).orderBy(*[F.col(c).asc_nulls_last() for c in SENDER_ORDER])
    before = Window.partitionBy(*SENDER_KEY).orderBy(*CHUNK_PLACE).rowsBetween(Window.unboundedPreceding, -1)

    def carried(total, default: int = 0):
        return F.coalesce(total.over(before), F.lit(default))

    stepped = stepped.select(
        "name_orig", "transaction_timestamp", "amount", *CHUNK_KEY, F.row_number().over(ordered).alias("_rn"),
        F.sum("_step").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_sum"),
    )
    so_far = Window.partitionBy(*CHUNK_KEY).orderBy("_rn").rowsBetween(Window.unboundedPreceding, 0)
    stepped = materialize(stepped.withColumn("_low", F.min("_sum").over(so_far)), valid.sparkSession, "shift-steps")
    chunks = stepped.groupBy(*CHUNK_KEY).agg(F.max("_rn").alias("_rows"), F.max_by("_sum", "_rn").alias("_sum"), F.min("_low").alias("_low"))
    chunks = chunks.select(*CHUNK_KEY, "_low", carried(F.sum("_rows")).alias("_rows_before"), carried(F.sum("_sum")).alias("_sum_before"))
    chunks = chunks.select(*CHUNK_KEY, "_rows_before", "_sum_before", F.least(F.lit(0), carried(F.min(F.col("_low") + F.col("_sum_before")))).alias("_low_before"))

    total = F.col("_sum") + F.col("_sum_before")
    scored = stepped.join(chunks, CHUNK_KEY).select(
        "name_orig", "transaction_timestamp", "amount", *CHUNK_KEY, (F.col("_rn") + F.col("_rows_before")).alias("row"),
        (total - F.least(F.col("_low_before"), F.col("_low") + F.col("_sum_before"))).alias("score"),
    )
    # A rise is named by the last row before it whose score is 0.
    last_zero = F.max(F.when(F.col("score") == 0, F.col("row")))
    by_row = Window.partitionBy(*CHUNK_KEY).orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    scored = materialize(scored.withColumn("_zero", last_zero.over(by_row)), valid.sparkSession, "shift-scores")
    zeros = scored.groupBy(*CHUNK_KEY).agg(F.max("_zero").alias("_zero")).select(*CHUNK_KEY, carried(F.max("_zero")).alias("_zero_before"))
    rises = scored.where("score > 0").join(zeros, CHUNK_KEY).groupBy("name_orig", F.coalesce("_zero", "_zero_before").alias("_rise")).agg(
        F.min("row").alias("first_row"),
        F.max("row").alias("last_row"),
        F.max("score").alias("peak"),
        F.min_by("transaction_timestamp", "row").alias("started_at"),
        F.max_by("transaction_timestamp", "row").alias("ended_at"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )
    return rises.where(F.col("peak") >= least_peak).drop("_rise")
