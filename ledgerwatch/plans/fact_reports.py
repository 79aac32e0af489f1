"""Reports and audits over the stored fact table ``fact_target``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, patterns, quality, reports, rule_audit, scoring
from ..sources.tables import read_table


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fact_target")


def dashboard_kpis(spark, tables_dir):
    return reports.kpi_summary(_fact(spark, tables_dir))


def risk_by_type(spark, tables_dir):
    return reports.risk_by_type(_fact(spark, tables_dir))


def risk_by_hour(spark, tables_dir):
    return reports.risk_by_hour(_fact(spark, tables_dir))


def dashboard_tiles(spark, tables_dir):
    return reports.dashboard_tiles(_fact(spark, tables_dir))


def risk_by_weekday(spark, tables_dir):
    return reports.risk_by_weekday(_fact(spark, tables_dir))


def daily_risk_trend(spark, tables_dir):
    return reports.daily_risk_trend(_fact(spark, tables_dir))


def fraud_rate_by_type(spark, tables_dir):
    return reports.fraud_rate_by_type(_fact(spark, tables_dir))


def level_fraud_precision(spark, tables_dir):
    return reports.level_fraud_precision(_fact(spark, tables_dir))


def amount_stats_by_level(spark, tables_dir):
    return reports.amount_stats_by_level(_fact(spark, tables_dir))


def sender_risk_profile(spark, tables_dir):
    return reports.sender_risk_profile(_fact(spark, tables_dir))


def top_risky_senders(spark, tables_dir):
    return reports.top_risky_senders(_fact(spark, tables_dir))


def destination_inflow_summary(spark, tables_dir):
    return reports.destination_inflow_summary(_fact(spark, tables_dir))


def mule_destination_candidates(spark, tables_dir):
    return reports.mule_destination_candidates(_fact(spark, tables_dir))


def filtered_risk_report(spark, tables_dir):
    return reports.filtered_risk_report(_fact(spark, tables_dir), "TRANSFER", 0)


def report_frame(spark, tables_dir):
    return reports.report_frame(_fact(spark, tables_dir))


def limit_report_rows(spark, tables_dir):
    return reports.limit_report_rows(_fact(spark, tables_dir), 50_000)


def high_risk_transactions(spark, tables_dir):
    return reports.high_risk_transactions(_fact(spark, tables_dir))


def classify_risk(spark, tables_dir):
    return scoring.classify_stored(_fact(spark, tables_dir))


def stale_risk_levels(spark, tables_dir):
    return rule_audit.stale_risk_levels(_fact(spark, tables_dir))


def rule_signal_counts(spark, tables_dir):
    return rule_audit.rule_signal_counts(_fact(spark, tables_dir))


def fact_quality_tests(spark, tables_dir):
    return quality.quality_report(_fact(spark, tables_dir))


def unique_violations(spark, tables_dir):
    return quality.check_unique(_fact(spark, tables_dir))


def null_violations(spark, tables_dir):
    return quality.check_not_null(_fact(spark, tables_dir))


def accepted_value_violations(spark, tables_dir):
    return quality.check_accepted_values(_fact(spark, tables_dir))


def amount_percentiles_by_type(spark, tables_dir):
    return approx.amount_percentiles_by_type(_fact(spark, tables_dir))


def sender_velocity_bursts(spark, tables_dir):
    return patterns.sender_velocity_bursts(_fact(spark, tables_dir))


def destination_fan_in_trend(spark, tables_dir):
    return patterns.destination_fan_in_trend(_fact(spark, tables_dir))


# Reference SQL (DuckDB dialect) over ``fact_target``: what each report returns.

HIGH_RISK = "('CONFIRMED_FRAUD', 'SUSPICIOUS_DRAIN', 'SUSPICIOUS_SPIKE')"

RISK_BY_TYPE_SQL = """
SELECT type, risk_level, count(*) AS count FROM fact_target
WHERE type IS NOT NULL AND risk_level IS NOT NULL GROUP BY ALL
"""

RISK_BY_HOUR_SQL = """
SELECT hour_of_day, risk_level, count(*) AS count FROM fact_target
WHERE hour_of_day IS NOT NULL AND risk_level IS NOT NULL GROUP BY ALL
"""

_TILE_ORDER = """coalesce(list_position(['CONFIRMED_FRAUD', 'SUSPICIOUS_DRAIN', 'SUSPICIOUS_SPIKE', 'FLAGGED',
                                        'HIGH_VELOCITY', 'LOW'], risk_level), 7), risk_level"""

DASHBOARD_TILES_SQL = f"""
SELECT 'type' AS tile, CAST(row_number() OVER (ORDER BY type, {_TILE_ORDER}) AS INTEGER) AS position,
       type AS category, risk_level, count
FROM ({RISK_BY_TYPE_SQL})
UNION ALL
SELECT 'hour', CAST(row_number() OVER (ORDER BY hour_of_day, {_TILE_ORDER}) AS INTEGER),
       CAST(hour_of_day AS VARCHAR), risk_level, count
FROM ({RISK_BY_HOUR_SQL})
"""

RISK_BY_WEEKDAY_SQL = """
SELECT day_of_week, risk_level, count(*) AS rows FROM fact_target
WHERE day_of_week IS NOT NULL AND risk_level IS NOT NULL GROUP BY ALL
"""

DAILY_RISK_TREND_SQL = """
SELECT transaction_date, risk_level, count(*) AS rows, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM fact_target WHERE transaction_date IS NOT NULL AND risk_level IS NOT NULL GROUP BY ALL
"""

FRAUD_RATE_BY_TYPE_SQL = """
SELECT type, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
       (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_rate
FROM fact_target WHERE type IS NOT NULL GROUP BY type
"""

DASHBOARD_KPIS_SQL = f"""
SELECT count(*) AS total_transactions,
       coalesce(sum(is_fraud), 0)::BIGINT AS fraud_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE coalesce(sum(is_fraud), 0)::DOUBLE / count(*) * 100 END AS fraud_pct,
       count(*) FILTER (WHERE risk_level IN {HIGH_RISK}) AS high_risk_count,
       count(DISTINCT type) AS distinct_types
FROM fact_target
"""

SENDER_RISK_PROFILE_SQL = f"""
SELECT name_orig, count(*) AS txns, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_txns,
       count(*) FILTER (WHERE risk_level IN {HIGH_RISK}) AS high_risk_txns,
       max(txn_count_last_hour) AS max_count_last_hour,
       min(transaction_timestamp) AS first_ts, max(transaction_timestamp) AS last_ts
FROM fact_target WHERE name_orig IS NOT NULL GROUP BY name_orig
"""

DESTINATION_INFLOW_SUMMARY_SQL = """
SELECT name_dest, count(*) AS txns, count(DISTINCT name_orig) AS senders,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT name_orig) FILTER (WHERE risk_level IN ('SUSPICIOUS_DRAIN', 'CONFIRMED_FRAUD')) AS drained_senders
FROM fact_target WHERE name_dest IS NOT NULL GROUP BY name_dest
"""

UNIQUE_VIOLATIONS_SQL = """
SELECT transaction_id, count(*) AS occurrences FROM fact_target
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

FILTERED_RISK_REPORT_SQL = """
SELECT risk_level, count(*) AS rows, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM fact_target WHERE type = 'TRANSFER' AND is_fraud = 0 AND risk_level IS NOT NULL GROUP BY risk_level
"""

HIGH_RISK_TRANSACTIONS_SQL = f"SELECT * FROM fact_target WHERE risk_level IN {HIGH_RISK}"

REPORT_FRAME_SQL = "SELECT type, risk_level, hour_of_day, amount, is_fraud, transaction_date FROM fact_target"


OUTBOUND = "('TRANSFER', 'CASH_OUT')"
DRAINED = "('SUSPICIOUS_DRAIN', 'CONFIRMED_FRAUD')"

# The first matching rule over a row's stored features.
RULE_LEVEL_SQL = f"""CASE
  WHEN is_fraud = 1 THEN 'CONFIRMED_FRAUD'
  WHEN type IN {OUTBOUND} AND balance_drain_ratio >= 1.0 AND amount > 0 THEN 'SUSPICIOUS_DRAIN'
  WHEN amount > 2 * avg_last_10_txns AND amount > 50 AND avg_last_10_txns > 0 THEN 'SUSPICIOUS_SPIKE'
  WHEN is_flagged_fraud = 1 THEN 'FLAGGED'
  WHEN txn_count_last_hour > 5 AND type IN {OUTBOUND} THEN 'HIGH_VELOCITY'
  ELSE 'LOW' END"""

CLASSIFY_RISK_SQL = f"""
SELECT transaction_id, risk_level AS stored_level, {RULE_LEVEL_SQL} AS rule_level FROM fact_target
"""

STALE_RISK_LEVELS_SQL = f"""
SELECT * FROM (
  SELECT transaction_id, name_orig, transaction_date, risk_level AS stored_level, {RULE_LEVEL_SQL} AS rule_level
  FROM fact_target)
WHERE stored_level IS DISTINCT FROM rule_level
"""

RULE_SIGNAL_COUNTS_SQL = f"""
WITH r AS (SELECT *, {RULE_LEVEL_SQL} AS lvl FROM fact_target)
SELECT 'CONFIRMED_FRAUD' AS rule, count(*) FILTER (WHERE is_fraud = 1) AS fired,
       count(*) FILTER (WHERE lvl = 'CONFIRMED_FRAUD') AS decided FROM r
UNION ALL
SELECT 'SUSPICIOUS_DRAIN', count(*) FILTER (WHERE type IN {OUTBOUND} AND balance_drain_ratio >= 1.0 AND amount > 0),
       count(*) FILTER (WHERE lvl = 'SUSPICIOUS_DRAIN') FROM r
UNION ALL
SELECT 'SUSPICIOUS_SPIKE', count(*) FILTER (WHERE amount > 2 * avg_last_10_txns AND amount > 50 AND avg_last_10_txns > 0),
       count(*) FILTER (WHERE lvl = 'SUSPICIOUS_SPIKE') FROM r
UNION ALL
SELECT 'FLAGGED', count(*) FILTER (WHERE is_flagged_fraud = 1), count(*) FILTER (WHERE lvl = 'FLAGGED') FROM r
UNION ALL
SELECT 'HIGH_VELOCITY', count(*) FILTER (WHERE txn_count_last_hour > 5 AND type IN {OUTBOUND}),
       count(*) FILTER (WHERE lvl = 'HIGH_VELOCITY') FROM r
"""

LEVEL_FRAUD_PRECISION_SQL = """
WITH g AS (SELECT risk_level, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows
           FROM fact_target GROUP BY risk_level),
     a AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS n FROM fact_target)
SELECT risk_level, rows, fraud_rows, fraud_rows::DOUBLE / rows AS fraud_share,
       CASE WHEN a.n > 0 THEN fraud_rows::DOUBLE / a.n END AS share_of_all_fraud
FROM g, a WHERE risk_level IS NOT NULL
"""

# The mean in integer cents, rounded half away from zero without floating point.
AMOUNT_STATS_BY_LEVEL_SQL = """
WITH g AS (SELECT risk_level, count(*) AS rows, count(amount) AS amount_rows, min(amount) AS min_amount,
                  max(amount) AS max_amount, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
           FROM fact_target WHERE risk_level IS NOT NULL GROUP BY risk_level)
SELECT risk_level, rows, amount_rows, min_amount, max_amount, total_amount,
       CASE WHEN amount_rows > 0 THEN
         CAST(CAST(sign(total_amount) * ((2 * abs(total_amount * 100)::HUGEINT * 10000 + amount_rows)
              // (2 * amount_rows)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(22,6)) END AS mean_amount
FROM g
"""

TOP_RISKY_SENDERS_SQL = f"""
WITH p AS ({SENDER_RISK_PROFILE_SQL})
SELECT CAST(row_number() OVER (ORDER BY high_risk_txns DESC, total_amount DESC NULLS LAST, name_orig) AS INTEGER) AS rank,
       name_orig, high_risk_txns, txns, total_amount
FROM p WHERE high_risk_txns > 0
ORDER BY high_risk_txns DESC, total_amount DESC NULLS LAST, name_orig LIMIT 20
"""

MULE_DESTINATION_CANDIDATES_SQL = f"""
SELECT name_dest, count(*) AS txns, count(DISTINCT name_orig) AS senders,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT name_orig) FILTER (WHERE risk_level IN {DRAINED}) AS drained_senders,
       CAST(sum(amount) FILTER (WHERE risk_level IN {DRAINED}) AS DECIMAL(28,2)) AS drained_amount
FROM fact_target WHERE name_dest IS NOT NULL GROUP BY name_dest
HAVING count(DISTINCT name_orig) FILTER (WHERE risk_level IN {DRAINED}) >= 3
"""

LIMIT_REPORT_ROWS_SQL = """
SELECT transaction_id, type, risk_level, hour_of_day, amount, is_fraud, transaction_date
FROM fact_target ORDER BY transaction_id NULLS FIRST LIMIT 50000
"""

NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", transaction_id, name_orig, ingested_at FROM fact_target WHERE {c} IS NULL"
    for c in ("transaction_id", "type", "amount", "is_fraud", "risk_level")
)

ACCEPTED_VALUE_VIOLATIONS_SQL = """
SELECT 'type' AS "column", type AS value, count(*) AS rows FROM fact_target
WHERE type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') GROUP BY type
UNION ALL
SELECT 'is_fraud', CAST(is_fraud AS VARCHAR), count(*) FROM fact_target WHERE is_fraud NOT IN (0, 1) GROUP BY is_fraud
UNION ALL
SELECT 'risk_level', risk_level, count(*) FROM fact_target
WHERE risk_level NOT IN ('CONFIRMED_FRAUD', 'SUSPICIOUS_DRAIN', 'SUSPICIOUS_SPIKE', 'FLAGGED', 'HIGH_VELOCITY', 'LOW')
GROUP BY risk_level
"""

FACT_QUALITY_TESTS_SQL = """
WITH t AS (
  SELECT 'unique' AS test, 'transaction_id' AS "column",
         (SELECT count(*) FROM (SELECT transaction_id FROM fact_target WHERE transaction_id IS NOT NULL
                                GROUP BY transaction_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM fact_target
  UNION ALL SELECT 'not_null', 'type', count(*) FILTER (WHERE type IS NULL) FROM fact_target
  UNION ALL SELECT 'not_null', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM fact_target
  UNION ALL SELECT 'not_null', 'is_fraud', count(*) FILTER (WHERE is_fraud IS NULL) FROM fact_target
  UNION ALL SELECT 'not_null', 'risk_level', count(*) FILTER (WHERE risk_level IS NULL) FROM fact_target
  UNION ALL SELECT 'accepted_values', 'type', count(DISTINCT type) FILTER (
      WHERE type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')) FROM fact_target
  UNION ALL SELECT 'accepted_values', 'is_fraud', count(DISTINCT is_fraud) FILTER (WHERE is_fraud NOT IN (0, 1))
      FROM fact_target
  UNION ALL SELECT 'accepted_values', 'risk_level', count(DISTINCT risk_level) FILTER (
      WHERE risk_level NOT IN ('CONFIRMED_FRAUD', 'SUSPICIOUS_DRAIN', 'SUSPICIOUS_SPIKE', 'FLAGGED',
                               'HIGH_VELOCITY', 'LOW')) FROM fact_target)
SELECT test, "column", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
"""

SENDER_VELOCITY_BURSTS_SQL = f"""
WITH h AS (
  SELECT name_orig, CAST(date_trunc('hour', transaction_timestamp) AS TIMESTAMP) AS hr, count(*) AS n,
         max(txn_count_last_hour) AS m
  FROM fact_target
  WHERE name_orig IS NOT NULL AND transaction_timestamp IS NOT NULL
    AND txn_count_last_hour > 5 AND type IN {OUTBOUND}
  GROUP BY ALL),
g AS (SELECT *, CAST(epoch(hr) AS BIGINT) // 3600 - row_number() OVER (PARTITION BY name_orig ORDER BY hr) AS run
      FROM h)
SELECT name_orig, min(hr) AS burst_start, max(hr) AS burst_end, count(*) AS hours,
       CAST(sum(n) AS BIGINT) AS firing_rows, max(m) AS max_count_last_hour
FROM g GROUP BY name_orig, run
"""

DESTINATION_FAN_IN_TREND_SQL = """
WITH r AS (SELECT * FROM fact_target WHERE name_dest IS NOT NULL AND transaction_date IS NOT NULL),
d AS (SELECT name_dest, transaction_date AS day, count(*) AS txns, count(DISTINCT name_orig) AS senders
      FROM r GROUP BY ALL),
f AS (SELECT name_dest, name_orig, min(transaction_date) AS day FROM r WHERE name_orig IS NOT NULL GROUP BY ALL),
n AS (SELECT name_dest, day, count(*) AS new_senders FROM f GROUP BY ALL)
SELECT d.name_dest, d.day, d.txns, d.senders, CAST(coalesce(n.new_senders, 0) AS BIGINT) AS new_senders,
       CAST(sum(coalesce(n.new_senders, 0)) OVER (PARTITION BY d.name_dest ORDER BY d.day) AS BIGINT)
         AS cumulative_senders
FROM d LEFT JOIN n ON d.name_dest = n.name_dest AND d.day = n.day
"""

REFERENCE_SQL = {
    "sender_velocity_bursts": SENDER_VELOCITY_BURSTS_SQL,
    "destination_fan_in_trend": DESTINATION_FAN_IN_TREND_SQL,
    "risk_by_type": RISK_BY_TYPE_SQL,
    "risk_by_hour": RISK_BY_HOUR_SQL,
    "dashboard_tiles": DASHBOARD_TILES_SQL,
    "risk_by_weekday": RISK_BY_WEEKDAY_SQL,
    "daily_risk_trend": DAILY_RISK_TREND_SQL,
    "fraud_rate_by_type": FRAUD_RATE_BY_TYPE_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "sender_risk_profile": SENDER_RISK_PROFILE_SQL,
    "destination_inflow_summary": DESTINATION_INFLOW_SUMMARY_SQL,
    "unique_violations": UNIQUE_VIOLATIONS_SQL,
    "filtered_risk_report": FILTERED_RISK_REPORT_SQL,
    "high_risk_transactions": HIGH_RISK_TRANSACTIONS_SQL,
    "report_frame": REPORT_FRAME_SQL,
    "classify_risk": CLASSIFY_RISK_SQL,
    "stale_risk_levels": STALE_RISK_LEVELS_SQL,
    "rule_signal_counts": RULE_SIGNAL_COUNTS_SQL,
    "level_fraud_precision": LEVEL_FRAUD_PRECISION_SQL,
    "amount_stats_by_level": AMOUNT_STATS_BY_LEVEL_SQL,
    "top_risky_senders": TOP_RISKY_SENDERS_SQL,
    "mule_destination_candidates": MULE_DESTINATION_CANDIDATES_SQL,
    "limit_report_rows": LIMIT_REPORT_ROWS_SQL,
    "null_violations": NULL_VIOLATIONS_SQL,
    "accepted_value_violations": ACCEPTED_VALUE_VIOLATIONS_SQL,
    "fact_quality_tests": FACT_QUALITY_TESTS_SQL,
}
