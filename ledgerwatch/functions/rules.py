"""The six-level risk rules as Column predicates.

Rules are tried in order and the first that holds decides; a NULL condition
counts as false, so the level is never NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import HIGH_RISK_LEVELS, OUTBOUND_TYPES


@dataclass(frozen=True)
class RiskRules:
    """Thresholds of the scoring model; the defaults are the production rules."""

    window_rows: int = 10
    velocity_horizon_hours: int = 1
    drain_ratio: Decimal = Decimal("1.0")
    spike_factor: Decimal = Decimal("2")
    spike_floor: Decimal = Decimal("50")
    velocity_count: int = 5
    outbound_types: tuple[str, ...] = OUTBOUND_TYPES


DEFAULT_RULES = RiskRules()


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_confirmed_fraud(is_fraud="is_fraud") -> Column:
    return _c(is_fraud) == 1


def is_suspicious_drain(type_="type", ratio="balance_drain_ratio", amount="amount",
                        rules: RiskRules = DEFAULT_RULES) -> Column:
    return (_c(type_).isin(*rules.outbound_types)
            & (_c(ratio) >= F.lit(rules.drain_ratio))
            & (_c(amount) > 0))


def is_suspicious_spike(amount="amount", avg="avg_last_10_txns", rules: RiskRules = DEFAULT_RULES,
                        factor: Decimal | None = None, floor: Decimal | None = None) -> Column:
    """Any type: amount above factor times the rolling mean and above the floor."""
    f = rules.spike_factor if factor is None else factor
    fl = rules.spike_floor if floor is None else floor
    a = _c(amount)
    m = _c(avg)
    return (a > F.lit(Decimal(str(f))) * m) & (a > F.lit(Decimal(str(fl)))) & (m > 0)


def is_flagged(is_flagged_fraud="is_flagged_fraud") -> Column:
    return _c(is_flagged_fraud) == 1


def is_high_velocity(type_="type", count="txn_count_last_hour", rules: RiskRules = DEFAULT_RULES) -> Column:
    return (_c(count) > rules.velocity_count) & _c(type_).isin(*rules.outbound_types)


def rule_conditions(rules: RiskRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """(level, condition) pairs in precedence order, over the fact column names."""
    return [
        ("CONFIRMED_FRAUD", is_confirmed_fraud()),
        ("SUSPICIOUS_DRAIN", is_suspicious_drain(rules=rules)),
        ("SUSPICIOUS_SPIKE", is_suspicious_spike(rules=rules)),
        ("FLAGGED", is_flagged()),
        ("HIGH_VELOCITY", is_high_velocity(rules=rules)),
    ]


def risk_level(rules: RiskRules = DEFAULT_RULES) -> Column:
    """First matching level, else LOW."""
    expr = None
    for level, cond in rule_conditions(rules):
        expr = F.when(cond, level) if expr is None else expr.when(cond, level)
    return expr.otherwise("LOW")


def is_high_risk(level="risk_level") -> Column:
    return _c(level).isin(*HIGH_RISK_LEVELS)
