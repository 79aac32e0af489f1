"""Audits of stored risk levels against the current rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES, RiskRules, is_suspicious_spike, risk_level, rule_conditions
from .scoring import classify_stored


def stale_risk_levels(fact: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose stored level differs from the rules on their stored features."""
    return (
        fact.select(
            "transaction_id",
            "name_orig",
            "transaction_date",
            F.col("risk_level").alias("stored_level"),
            risk_level(rules).alias("rule_level"),
        )
        .where(~F.col("stored_level").eqNullSafe(F.col("rule_level")))
    )


def rule_signal_counts(fact: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per rule: rows where it holds on its own, and rows where it decides."""
    conds = rule_conditions(rules)
    level = risk_level(rules)
    aggs = []
    for name, cond in conds:
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{name}_fired"))
        aggs.append(F.count_if(level == name).alias(f"{name}_decided"))
    counts = fact.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"{name}_fired").alias("fired"),
                F.col(f"{name}_decided").alias("decided"),
            )
            for name, _ in conds
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.rule", "r.fired", "r.decided")


SPIKE_FACTORS = (Decimal("1.5"), Decimal("2"), Decimal("2.5"), Decimal("3"), Decimal("4"))
SPIKE_FLOORS = (Decimal("0"), Decimal("50"), Decimal("500"))


def spike_threshold_calibration(scored: DataFrame, factors=SPIKE_FACTORS, floors=SPIKE_FLOORS) -> DataFrame:
    """Rows flagged, and flagged fraud, by the spike rule for each grid setting.

    The grid is a fixed handful of settings, so all counts come from one
    aggregate pass over the scored rows.
    """
    grid = [(f, fl) for f in factors for fl in floors]
    aggs = []
    for i, (f, fl) in enumerate(grid):
        cond = F.coalesce(is_suspicious_spike(factor=f, floor=fl), F.lit(False))
        aggs.append(F.count_if(cond).alias(f"f{i}"))
        aggs.append(F.count_if(cond & (F.col("is_fraud") == 1)).alias(f"ff{i}"))
    counts = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(f)).alias("factor"),
                F.lit(float(fl)).alias("floor"),
                F.col(f"f{i}").alias("flagged"),
                F.col(f"ff{i}").alias("flagged_fraud"),
            )
            for i, (f, fl) in enumerate(grid)
        ]
    )
    out = counts.select(F.explode(rows).alias("r")).select("r.*")
    return out.withColumn(
        "precision", F.when(F.col("flagged") > 0, F.col("flagged_fraud") / F.col("flagged"))
    )


__all__ = ["classify_stored", "stale_risk_levels", "rule_signal_counts", "spike_threshold_calibration"]
