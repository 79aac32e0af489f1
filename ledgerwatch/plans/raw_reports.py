"""Reports over the raw event table ``raw_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.money import balance_drain_ratio as drain_ratio
from ..operators import approx, features, patterns, raw_profile
from ..operators.typing import parse_raw
from ..sources.tables import materialize, read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_transactions")


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_raw(_raw(spark, tables_dir))


def parse_raw_events(spark, tables_dir):
    return _typed(spark, tables_dir)


def raw_row_count(spark, tables_dir):
    return raw_profile.raw_row_count(_raw(spark, tables_dir))


def raw_field_completeness(spark, tables_dir):
    return raw_profile.raw_field_completeness(_raw(spark, tables_dir))


def raw_unexpected_keys(spark, tables_dir):
    return raw_profile.raw_unexpected_keys(_raw(spark, tables_dir))


def transaction_id_versions(spark, tables_dir):
    return raw_profile.transaction_id_versions(_typed(spark, tables_dir))


def dedupe_raw_loads(spark, tables_dir):
    return raw_profile.dedupe_raw_loads(_raw(spark, tables_dir))


def ingest_latency_summary(spark, tables_dir):
    return raw_profile.ingest_latency_summary(_raw(spark, tables_dir))


def hot_sender_skew_report(spark, tables_dir):
    return raw_profile.hot_sender_skew_report(_typed(spark, tables_dir))


def drain_ratio_distribution(spark, tables_dir):
    return raw_profile.drain_ratio_buckets(_typed(spark, tables_dir))


def sender_daily_activity(spark, tables_dir):
    return raw_profile.sender_daily_activity(_typed(spark, tables_dir))


def approx_distinct_senders(spark, tables_dir):
    return approx.approx_distinct_accounts(_typed(spark, tables_dir))


def approx_top_destinations(spark, tables_dir):
    return approx.top_destinations(_typed(spark, tables_dir))


def balance_drain_ratio(spark, tables_dir):
    t = _typed(spark, tables_dir)
    return t.select(
        "transaction_id",
        "old_balance_orig",
        "new_balance_orig",
        drain_ratio("old_balance_orig", "new_balance_orig").alias("balance_drain_ratio"),
    )


def rolling_avg_amount(spark, tables_dir):
    out = features.add_sender_features(materialize(_typed(spark, tables_dir), spark, "typed"))
    return out.select("transaction_id", "name_orig", "transaction_timestamp", "amount", "avg_last_10_txns")


def sender_balance_breaks(spark, tables_dir):
    return patterns.sender_balance_breaks(_typed(spark, tables_dir))


def hourly_velocity(spark, tables_dir):
    out = features.add_sender_features(materialize(_typed(spark, tables_dir), spark, "typed"))
    return out.select("transaction_id", "name_orig", "transaction_timestamp", "txn_count_last_hour")



# Reference SQL (DuckDB dialect) over ``raw_transactions``.

RAW_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM raw_transactions"

DEDUPE_RAW_LOADS_SQL = """
SELECT raw_json, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS load_count
FROM raw_transactions GROUP BY raw_json
"""

# The 14 keys of an event, in producer order.
EVENT_KEYS = (
    "transaction_id", "step", "type", "amount", "name_orig", "old_balance_orig", "new_balance_orig",
    "name_dest", "old_balance_dest", "new_balance_dest", "is_fraud", "is_flagged_fraud", "timestamp", "ingested_at",
)

RAW_FIELD_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{k}' AS field,
       count(*) FILTER (WHERE json_extract(raw_json, '$."{k}"') IS NULL) AS missing,
       count(*) FILTER (WHERE json_type(json_extract(raw_json, '$."{k}"')) = 'NULL') AS json_null
FROM raw_transactions"""
    for k in EVENT_KEYS
)

RAW_UNEXPECTED_KEYS_SQL = """
SELECT key, count(*) AS rows FROM (SELECT unnest(json_keys(raw_json)) AS key FROM raw_transactions)
WHERE key NOT IN ('transaction_id', 'step', 'type', 'amount', 'name_orig', 'old_balance_orig', 'new_balance_orig',
                  'name_dest', 'old_balance_dest', 'new_balance_dest', 'is_fraud', 'is_flagged_fraud',
                  'timestamp', 'ingested_at')
GROUP BY key
"""

# The ratio in integer cents, rounded half away from zero without floating point.
BALANCE_DRAIN_RATIO_SQL = """
WITH t AS (
  SELECT json_extract_string(raw_json, '$.transaction_id') AS transaction_id,
         json_extract_string(raw_json, '$.old_balance_orig')::DECIMAL(18,2) AS o,
         json_extract_string(raw_json, '$.new_balance_orig')::DECIMAL(18,2) AS n
  FROM raw_transactions)
SELECT transaction_id, o AS old_balance_orig, n AS new_balance_orig,
       CASE WHEN o = 0 THEN 0::DECIMAL(24,4)
            WHEN o IS NULL OR n IS NULL THEN NULL
            ELSE (sign((o - n) * o) * ((2 * abs((o - n) * 100)::HUGEINT * 10000 + abs(o * 100)::HUGEINT)
                  // (2 * abs(o * 100)::HUGEINT)))::DECIMAL(28,0) * 0.0001 END::DECIMAL(24,4) AS balance_drain_ratio
FROM t
"""

MONEY_SQL = "DECIMAL(18,2)"


def _field(key: str, sql_type: str | None = None, name: str | None = None) -> str:
    text = f"json_extract_string(raw_json, '$.{key}')"
    value = text if sql_type is None else f"CAST({text} AS {sql_type})"
    return f"{value} AS {name or key}"


PARSE_RAW_EVENTS_SQL = "SELECT " + ",\n       ".join(
    [
        _field("transaction_id"),
        _field("step", "INTEGER"),
        _field("type"),
        _field("amount", MONEY_SQL),
        _field("name_orig"),
        _field("old_balance_orig", MONEY_SQL),
        _field("new_balance_orig", MONEY_SQL),
        _field("name_dest"),
        _field("old_balance_dest", MONEY_SQL),
        _field("new_balance_dest", MONEY_SQL),
        _field("is_fraud", "INTEGER"),
        _field("is_flagged_fraud", "INTEGER"),
        _field("timestamp", "TIMESTAMP", "transaction_timestamp"),
        _field("ingested_at", "TIMESTAMP"),
    ]
) + "\nFROM raw_transactions"

# The drain ratio in integer cents, rounded half away from zero.
DRAIN_RATIO_EXPR_SQL = """CASE WHEN old_balance_orig = 0 THEN CAST(0 AS DECIMAL(24,4))
  WHEN old_balance_orig IS NULL OR new_balance_orig IS NULL THEN NULL
  ELSE CAST(CAST(sign((old_balance_orig - new_balance_orig) * old_balance_orig)
       * ((2 * abs((old_balance_orig - new_balance_orig) * 100)::HUGEINT * 10000 + abs(old_balance_orig * 100)::HUGEINT)
          // (2 * abs(old_balance_orig * 100)::HUGEINT)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(24,4)) END"""

SENDER_ORDER_SQL = "PARTITION BY name_orig ORDER BY " + ", ".join(
    f"{c} NULLS LAST" for c in (
        "transaction_timestamp", "ingested_at", "transaction_id", "step", "type", "amount", "old_balance_orig",
        "new_balance_orig", "name_dest", "old_balance_dest", "new_balance_dest", "is_fraud", "is_flagged_fraud",
    )
)


def scoring_sql(typed_sql: str) -> str:
    """SQL scoring the 14 typed columns of ``typed_sql`` into the 21 fact columns."""
    return f"""
WITH src AS ({typed_sql}),
w AS (
  SELECT *,
    sum(amount) OVER w10 AS s10, count(amount) OVER w10 AS n10,
    CASE WHEN transaction_timestamp IS NULL
         THEN count(transaction_id) OVER (PARTITION BY name_orig, transaction_timestamp IS NULL)
         ELSE count(transaction_id) OVER (PARTITION BY name_orig, transaction_timestamp IS NULL
              ORDER BY transaction_timestamp RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) END AS vel
  FROM src
  WINDOW w10 AS ({SENDER_ORDER_SQL} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
f AS (
  SELECT *,
    CASE WHEN n10 > 0 THEN CAST(CAST(sign(s10) * ((2 * abs(s10 * 100)::HUGEINT * 10000 + n10) // (2 * n10))
         AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(22,6)) END AS avg_last_10_txns,
    CAST(vel AS BIGINT) AS txn_count_last_hour,
    {DRAIN_RATIO_EXPR_SQL} AS balance_drain_ratio
  FROM w)
SELECT transaction_id, step, type, amount, name_orig, old_balance_orig, new_balance_orig, name_dest,
       old_balance_dest, new_balance_dest, is_fraud, is_flagged_fraud, transaction_timestamp, ingested_at,
       avg_last_10_txns, txn_count_last_hour, balance_drain_ratio,
       CASE
         WHEN is_fraud = 1 THEN 'CONFIRMED_FRAUD'
         WHEN type IN ('TRANSFER', 'CASH_OUT') AND balance_drain_ratio >= 1.0 AND amount > 0 THEN 'SUSPICIOUS_DRAIN'
         WHEN amount > 2 * avg_last_10_txns AND amount > 50 AND avg_last_10_txns > 0 THEN 'SUSPICIOUS_SPIKE'
         WHEN is_flagged_fraud = 1 THEN 'FLAGGED'
         WHEN txn_count_last_hour > 5 AND type IN ('TRANSFER', 'CASH_OUT') THEN 'HIGH_VELOCITY'
         ELSE 'LOW' END AS risk_level,
       CAST(hour(transaction_timestamp) AS INTEGER) AS hour_of_day,
       strftime(transaction_timestamp, '%a') AS day_of_week,
       CAST(transaction_timestamp AS DATE) AS transaction_date
FROM f"""


ROLLING_AVG_AMOUNT_SQL = f"""
SELECT transaction_id, name_orig, transaction_timestamp, amount, avg_last_10_txns
FROM ({scoring_sql(PARSE_RAW_EVENTS_SQL)})
"""

HOURLY_VELOCITY_SQL = f"""
SELECT transaction_id, name_orig, transaction_timestamp, txn_count_last_hour
FROM ({scoring_sql(PARSE_RAW_EVENTS_SQL)})
"""

DRAIN_RATIO_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT type, {DRAIN_RATIO_EXPR_SQL} AS ratio FROM ({PARSE_RAW_EVENTS_SQL}))
SELECT type,
       CASE WHEN ratio < 0 THEN 'negative' WHEN ratio = 0 THEN 'zero' WHEN ratio <= 0.25 THEN '(0,0.25]'
            WHEN ratio <= 0.5 THEN '(0.25,0.5]' WHEN ratio <= 0.75 THEN '(0.5,0.75]' WHEN ratio < 1 THEN '(0.75,1)'
            ELSE 'full' END AS bucket,
       count(*) AS rows
FROM r WHERE type IS NOT NULL AND ratio IS NOT NULL GROUP BY ALL
"""

SENDER_DAILY_ACTIVITY_SQL = f"""
WITH r AS (SELECT *, {DRAIN_RATIO_EXPR_SQL} AS ratio FROM ({PARSE_RAW_EVENTS_SQL}))
SELECT name_orig, CAST(transaction_timestamp AS DATE) AS day, count(*) AS txns,
       count(*) FILTER (WHERE type IN ('TRANSFER', 'CASH_OUT')) AS outbound_txns,
       CAST(coalesce(sum(amount) FILTER (WHERE type IN ('TRANSFER', 'CASH_OUT')), 0) AS DECIMAL(28,2)) AS outbound_amount,
       count(*) FILTER (WHERE ratio >= 1) AS drains
FROM r WHERE name_orig IS NOT NULL AND transaction_timestamp IS NOT NULL GROUP BY ALL
"""

HOT_SENDER_SKEW_REPORT_SQL = f"""
WITH p AS ({PARSE_RAW_EVENTS_SQL}),
s AS (SELECT name_orig, count(*) AS rows FROM p WHERE name_orig IS NOT NULL GROUP BY name_orig)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, name_orig) AS INTEGER) AS rank, name_orig, rows,
       rows::DOUBLE / (SELECT count(*) FROM p) AS share
FROM s ORDER BY rows DESC, name_orig LIMIT 10
"""

TRANSACTION_ID_VERSIONS_SQL = f"""
WITH p AS ({PARSE_RAW_EVENTS_SQL} ),
v AS (SELECT transaction_id, count(*) AS versions FROM (SELECT DISTINCT * FROM p WHERE transaction_id IS NOT NULL)
      GROUP BY transaction_id)
SELECT p.transaction_id, v.versions, count(*) AS raw_rows, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM p JOIN v USING (transaction_id) WHERE v.versions >= 2 GROUP BY p.transaction_id, v.versions
"""

SENDER_BALANCE_BREAKS_SQL = f"""
WITH p AS (SELECT *, lag(new_balance_orig) OVER ({SENDER_ORDER_SQL}) AS previous_new_balance
           FROM ({PARSE_RAW_EVENTS_SQL}))
SELECT transaction_id, name_orig, transaction_timestamp, ingested_at, old_balance_orig, previous_new_balance,
       old_balance_orig - previous_new_balance AS gap
FROM p
WHERE name_orig IS NOT NULL AND previous_new_balance IS NOT NULL AND old_balance_orig IS NOT NULL
  AND old_balance_orig <> previous_new_balance
"""

REFERENCE_SQL = {
    "sender_balance_breaks": SENDER_BALANCE_BREAKS_SQL,
    "parse_raw_events": PARSE_RAW_EVENTS_SQL,
    "raw_row_count": RAW_ROW_COUNT_SQL,
    "dedupe_raw_loads": DEDUPE_RAW_LOADS_SQL,
    "raw_field_completeness": RAW_FIELD_COMPLETENESS_SQL,
    "raw_unexpected_keys": RAW_UNEXPECTED_KEYS_SQL,
    "balance_drain_ratio": BALANCE_DRAIN_RATIO_SQL,
    "rolling_avg_amount": ROLLING_AVG_AMOUNT_SQL,
    "hourly_velocity": HOURLY_VELOCITY_SQL,
    "drain_ratio_distribution": DRAIN_RATIO_DISTRIBUTION_SQL,
    "sender_daily_activity": SENDER_DAILY_ACTIVITY_SQL,
    "hot_sender_skew_report": HOT_SENDER_SKEW_REPORT_SQL,
    "transaction_id_versions": TRANSACTION_ID_VERSIONS_SQL,
}
