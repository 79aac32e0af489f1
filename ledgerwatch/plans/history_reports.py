"""Reports over senders' histories, and stored forms of the fact table that answer look-ups quickly."""

from __future__ import annotations

from ..operators import sender_history, trailing
from ..schema import TYPED_COLUMNS
from ..sources.lookup import look_up, write_lookup_table
from ..sources.tables import materialize, read_table, scratch_path
from .maintenance import TESTED_FACT_BUILD_SQL, typed_table, valid_transactions


def _valid(spark, tables_dir):
    return materialize(valid_transactions(typed_table(spark, tables_dir)), spark, "valid")


def sender_sessions(spark, tables_dir):
    return sender_history.sender_sessions(_valid(spark, tables_dir))


def spending_shifts(spark, tables_dir):
    return sender_history.spending_shifts(_valid(spark, tables_dir))


def trailing_activity_summary(spark, tables_dir):
    path = scratch_path(spark, "day-summaries")
    trailing.store_summaries(read_table(spark, tables_dir, "fact_target"), path)
    return trailing.trailing_summary(spark, path)


def fact_lookup_layout(spark, tables_dir):
    path = scratch_path(spark, "fact-lookup")
    write_lookup_table(read_table(spark, tables_dir, "fact_target"), path)
    return look_up(spark, path)


# Reference SQL (DuckDB dialect) over ``raw_transactions`` and ``fact_target``.

SENDER_SESSIONS_SQL = f"""
WITH v AS (SELECT * FROM ({TESTED_FACT_BUILD_SQL}) WHERE name_orig IS NOT NULL AND transaction_timestamp IS NOT NULL),
g AS (SELECT *, coalesce(transaction_timestamp > INTERVAL 3 HOUR + lag(transaction_timestamp)
                         OVER (PARTITION BY name_orig ORDER BY transaction_timestamp), TRUE) AS starts FROM v),
s AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY name_orig ORDER BY transaction_timestamp, starts DESC
                                                    ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT name_orig, min(transaction_timestamp) AS started_at, max(transaction_timestamp) AS ended_at, count(*) AS txns,
       count(DISTINCT name_dest) AS receivers,
       CAST(coalesce(sum(amount) FILTER (WHERE type IN ('TRANSFER', 'CASH_OUT')), 0) AS DECIMAL(28,2)) AS outbound_amount,
       count(*) FILTER (WHERE balance_drain_ratio >= 1) AS drains
FROM s GROUP BY name_orig, session
"""

_ORDER = ", ".join(f"{c} NULLS LAST" for c in ("transaction_timestamp", "ingested_at", *(c for c in TYPED_COLUMNS if c not in ("transaction_timestamp", "ingested_at"))))

SPENDING_SHIFTS_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY name_orig ORDER BY {_ORDER}) AS i,
                  amount * count(*) OVER (PARTITION BY name_orig) > sum(amount) OVER (PARTITION BY name_orig) AS high
           FROM ({TESTED_FACT_BUILD_SQL}) WHERE name_orig IS NOT NULL),
p AS (SELECT *, sum(CASE WHEN high THEN 1 ELSE -1 END) OVER (PARTITION BY name_orig ORDER BY i) AS s FROM v),
c AS (SELECT *, s - least(0, min(s) OVER (PARTITION BY name_orig ORDER BY i)) AS score FROM p),
r AS (SELECT *, count(*) FILTER (WHERE score = 0) OVER (PARTITION BY name_orig ORDER BY i) AS rise FROM c)
SELECT name_orig, min(i) AS first_row, max(i) AS last_row, CAST(max(score) AS BIGINT) AS peak,
       arg_min_null(transaction_timestamp, i) AS started_at, arg_max_null(transaction_timestamp, i) AS ended_at,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM r WHERE score > 0 GROUP BY name_orig, rise HAVING max(score) >= 5
"""

REFERENCE_SQL = {
    "sender_sessions": SENDER_SESSIONS_SQL,
    "spending_shifts": SPENDING_SHIFTS_SQL,
    "fact_lookup_layout": "SELECT * FROM fact_target",
}
