"""The scoring model: features, drain ratio, risk level and calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import balance_drain_ratio
from ..functions.rules import DEFAULT_RULES, RiskRules, risk_level
from ..functions.timefn import day_of_week, hour_of_day, transaction_date
from ..schema import FACT_COLUMNS, TYPED_COLUMNS
from .features import add_sender_features


def score_transactions(typed: DataFrame, rules: RiskRules = DEFAULT_RULES,
                       carry: tuple[str, ...] = (), ties: tuple[str, ...] = ()) -> DataFrame:
    """Score typed events into the 21 fact columns, one row per input row.

    Features use every input row as history.  The plan shuffles the rows once
    by chunks of a sender's history; see :mod:`ledgerwatch.operators.features`.  Columns in
    ``carry`` pass through after the 21 columns; those in ``ties``, also in
    ``carry``, order events that are equal in every event column.
    """
    featured = add_sender_features(
        typed.select(*TYPED_COLUMNS, *carry), rules.window_rows, rules.velocity_horizon_hours,
        ties=ties,
    )
    with_ratio = featured.withColumn(
        "balance_drain_ratio", balance_drain_ratio("old_balance_orig", "new_balance_orig")
    )
    ts = F.col("transaction_timestamp")
    return with_ratio.select(
        *TYPED_COLUMNS,
        "avg_last_10_txns",
        "txn_count_last_hour",
        "balance_drain_ratio",
        risk_level(rules).alias("risk_level"),
        hour_of_day(ts).alias("hour_of_day"),
        day_of_week(ts).alias("day_of_week"),
        transaction_date(ts).alias("transaction_date"),
        *carry,
    ).select(*FACT_COLUMNS, *carry)


def classify_stored(fact: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Re-apply the rules to each stored row's own stored features."""
    return fact.select(
        "transaction_id",
        F.col("risk_level").alias("stored_level"),
        risk_level(rules).alias("rule_level"),
    )
