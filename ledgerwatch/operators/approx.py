"""Sketch-based distribution reports for charts at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def amount_percentiles_by_type(fact: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of the amount per type (rank error 0.01%)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        fact.where(F.col("type").isNotNull() & F.col("amount").isNotNull())
        .groupBy("type")
        .agg(F.count("amount").alias("rows"), q.alias("_q"))
        .select(
            "type",
            "rows",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def approx_distinct_accounts(typed: DataFrame) -> DataFrame:
    """Approximate distinct senders and receivers per type, plus an all-rows row.

    One pass: a rollup over type gives the per-type groups and the total;
    the group of rows whose type is NULL is dropped (they count in the total).
    """
    return (
        typed.rollup("type")
        .agg(
            F.approx_count_distinct("name_orig", DISTINCT_RSD).alias("senders"),
            F.approx_count_distinct("name_dest", DISTINCT_RSD).alias("receivers"),
            F.grouping_id().alias("_g"),
        )
        .where((F.col("_g") == 1) | F.col("type").isNotNull())
        .select("type", "senders", "receivers")
    )


def top_destinations(typed: DataFrame, min_share: float = 0.01, type_: str = "TRANSFER") -> DataFrame:
    """Receiving accounts that take at least ``min_share`` of all transfers.

    Counts are exact: a grouped count with map-side partial aggregation is as
    cheap as a sketch here and has no error; the total is a scalar subquery,
    computed once by its own global aggregate.
    """
    transfers = typed.where((F.col("type") == type_) & F.col("name_dest").isNotNull())
    total = transfers.agg(F.count(F.lit(1))).scalar()
    counts = transfers.groupBy("name_dest").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(min_share) * total).select("name_dest", "est_rows")
