"""Analyst reports over the scored fact table.

Every report aggregates the whole table on executors (partial aggregation
before the shuffle) and returns only the grouped result; no fact rows are
collected.  Group keys that are NULL are left out unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import div_round_half_up
from ..functions.rules import is_high_risk
from ..schema import DRAIN_LEVELS, REPORT_COLUMNS, RISK_LEVELS

SUM_MONEY = "decimal(28,2)"


def _sum_money(c: str | Column) -> Column:
    return F.sum(c).cast(SUM_MONEY)


def total_transactions() -> Column:
    """Aggregate: every row."""
    return F.count(F.lit(1))


def fraud_count() -> Column:
    """Aggregate: sum of the fraud label over non-null values, 0 when none."""
    return F.coalesce(F.sum("is_fraud").cast("bigint"), F.lit(0).cast("bigint"))


def fraud_pct() -> Column:
    """Aggregate: fraud count as a percentage of all rows, 0 on an empty table."""
    total = total_transactions()
    return F.when(total == 0, F.lit(0.0)).otherwise(fraud_count().cast("double") / total * 100.0)


def high_risk_count() -> Column:
    """Aggregate: rows whose level is one an analyst reviews first."""
    return F.count_if(is_high_risk())


def distinct_type_count() -> Column:
    """Aggregate: distinct non-null types, compared exactly."""
    return F.count_distinct("type")


def kpi_summary(fact: DataFrame) -> DataFrame:
    """The dashboard KPI row in one pass: totals, confirmed fraud and its share,
    high-risk rows and distinct types.  An empty table gives one row of zeros."""
    return fact.agg(
        total_transactions().alias("total_transactions"),
        fraud_count().alias("fraud_count"),
        fraud_pct().alias("fraud_pct"),
        high_risk_count().alias("high_risk_count"),
        distinct_type_count().alias("distinct_types"),
    )


def _pair_counts(fact: DataFrame, key: str, count_name: str) -> DataFrame:
    return (
        fact.where(F.col(key).isNotNull() & F.col("risk_level").isNotNull())
        .groupBy(key, "risk_level")
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def risk_by_type(fact: DataFrame) -> DataFrame:
    """Rows per (type, risk_level), values grouped exactly as stored."""
    return _pair_counts(fact, "type", "count")


def risk_by_hour(fact: DataFrame) -> DataFrame:
    """Rows per (hour_of_day, risk_level), pooled over all dates."""
    return _pair_counts(fact, "hour_of_day", "count")


def risk_by_weekday(fact: DataFrame) -> DataFrame:
    """Rows per (day_of_week, risk_level), pooled over all weeks."""
    return _pair_counts(fact, "day_of_week", "rows")


def dashboard_tiles(fact: DataFrame) -> DataFrame:
    """Both charts in display order: bars by type or hour, each from the most to the least severe level.

    Only the counted pairs are numbered, one small group per tile.
    """
    severity = F.array_position(F.array(*map(F.lit, RISK_LEVELS)), F.col("risk_level"))
    severity = F.when(severity > 0, severity).otherwise(len(RISK_LEVELS) + 1)

    def tile(counts: DataFrame, name: str, key: str) -> DataFrame:
        order = Window.orderBy(key, severity, "risk_level")
        return counts.select(
            F.lit(name).alias("tile"), F.row_number().over(order).alias("position"),
            F.col(key).cast("string").alias("category"), "risk_level", "count",
        )

    return tile(risk_by_type(fact), "type", "type").unionByName(tile(risk_by_hour(fact), "hour", "hour_of_day"))


def daily_risk_trend(fact: DataFrame) -> DataFrame:
    """Rows and amount per (transaction_date, risk_level)."""
    return (
        fact.where(F.col("transaction_date").isNotNull() & F.col("risk_level").isNotNull())
        .groupBy("transaction_date", "risk_level")
        .agg(F.count(F.lit(1)).alias("rows"), _sum_money("amount").alias("total_amount"))
    )


def fraud_rate_by_type(fact: DataFrame) -> DataFrame:
    """Confirmed fraud count and rate per stored type."""
    return (
        fact.where(F.col("type").isNotNull())
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"))
        .withColumn("fraud_rate", F.col("fraud_rows") / F.col("rows"))
    )


def level_fraud_precision(fact: DataFrame) -> DataFrame:
    """Per level: its fraud share, and its share of all labelled fraud."""
    per_level = fact.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("fraud_rows")
    )
    # The per-level table has one row per level, so a global window over it is tiny.
    all_fraud = F.sum("fraud_rows").over(Window.partitionBy(F.lit(1)))
    return (
        per_level.withColumn("_all_fraud", all_fraud)
        .where(F.col("risk_level").isNotNull())
        .select(
            "risk_level",
            "rows",
            "fraud_rows",
            (F.col("fraud_rows") / F.col("rows")).alias("fraud_share"),
            F.when(F.col("_all_fraud") > 0, F.col("fraud_rows") / F.col("_all_fraud")).alias("share_of_all_fraud"),
        )
    )


def amount_stats_by_level(fact: DataFrame) -> DataFrame:
    """Exact amount statistics per level; the mean is exact, rounded half-up."""
    agg = (
        fact.where(F.col("risk_level").isNotNull())
        .groupBy("risk_level")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("amount").alias("amount_rows"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            _sum_money("amount").alias("total_amount"),
        )
    )
    mean = div_round_half_up(F.col("total_amount"), F.col("amount_rows"), 6, "decimal(22,6)")
    return agg.withColumn("mean_amount", mean)


def sender_risk_profile(fact: DataFrame) -> DataFrame:
    """Per sender: activity, amount, fraud and high-risk rows, peak velocity, span."""
    return (
        fact.where(F.col("name_orig").isNotNull())
        .groupBy("name_orig")
        .agg(
            F.count(F.lit(1)).alias("txns"),
            _sum_money("amount").alias("total_amount"),
            F.count_if(F.col("is_fraud") == 1).alias("fraud_txns"),
            F.count_if(is_high_risk()).alias("high_risk_txns"),
            F.max("txn_count_last_hour").alias("max_count_last_hour"),
            F.min("transaction_timestamp").alias("first_ts"),
            F.max("transaction_timestamp").alias("last_ts"),
        )
    )


def top_risky_senders(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k senders with the most high-risk rows (a top-k report).

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by
    a merge of k rows per partition, so no full sort happens.
    """
    order = [
        F.col("high_risk_txns").desc(),
        F.col("total_amount").desc_nulls_last(),
        F.col("name_orig").asc(),
    ]
    top = sender_risk_profile(fact).where(F.col("high_risk_txns") > 0).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "name_orig", "high_risk_txns", "txns", "total_amount")


def _destination_aggs() -> list[Column]:
    drained = F.col("risk_level").isin(*DRAIN_LEVELS)
    return [
        F.count(F.lit(1)).alias("txns"),
        F.count_distinct("name_orig").alias("senders"),
        _sum_money("amount").alias("total_amount"),
        F.count_distinct(F.when(drained, F.col("name_orig"))).alias("drained_senders"),
    ]


def destination_inflow_summary(fact: DataFrame) -> DataFrame:
    """Per receiving account: rows, distinct senders, money in, drained senders."""
    return fact.where(F.col("name_dest").isNotNull()).groupBy("name_dest").agg(*_destination_aggs())


def mule_destination_candidates(fact: DataFrame, k: int = 3) -> DataFrame:
    """Receiving accounts fed by at least k drained or fraudulent senders."""
    drained = F.col("risk_level").isin(*DRAIN_LEVELS)
    return (
        fact.where(F.col("name_dest").isNotNull())
        .groupBy("name_dest")
        .agg(*_destination_aggs(), _sum_money(F.when(drained, F.col("amount"))).alias("drained_amount"))
        .where(F.col("drained_senders") >= k)
    )


def filtered_risk_report(fact: DataFrame, type_: str = "TRANSFER", is_fraud: int = 0) -> DataFrame:
    """Level counts and amounts for one type and fraud label.

    On a table laid out by type and is_fraud both filters become partition
    filters, so only one unit is read.
    """
    return (
        fact.where((F.col("type") == type_) & (F.col("is_fraud") == is_fraud) & F.col("risk_level").isNotNull())
        .groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("rows"), _sum_money("amount").alias("total_amount"))
    )


def report_frame(fact: DataFrame) -> DataFrame:
    """The dashboard input: six columns of every row, lower-case names."""
    return fact.select(*[F.col(c).alias(c.lower()) for c in REPORT_COLUMNS])


def limit_report_rows(fact: DataFrame, n: int = 50_000) -> DataFrame:
    """The first n rows by transaction id (NULL first), deterministically."""
    return fact.orderBy(F.col("transaction_id").asc_nulls_first()).limit(n).select(
        "transaction_id", *REPORT_COLUMNS
    )


def high_risk_transactions(fact: DataFrame) -> DataFrame:
    """Rows whose stored level is one an analyst reviews first."""
    return fact.where(is_high_risk())
