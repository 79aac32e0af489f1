"""Building and maintaining the scored fact table.

The table is Parquet laid out by (type, is_fraud, transaction_date).  A refresh reads and
rewrites only the layout units it touches: the units of the incoming rows and the old units
of the rows they replace.  All of them are published in one step, so a refresh that stops
early changes nothing and its rerun, seeing the same high-water mark, does the whole work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES, RiskRules
from ..operators import incremental, quality
from ..operators.rule_audit import spike_threshold_calibration as calibrate
from ..operators.scoring import score_transactions
from ..operators.typing import parse_raw
from .raw_reports import PARSE_RAW_EVENTS_SQL, scoring_sql
from ..schema import FACT_COLUMNS, TYPED_COLUMNS
from ..sources.tables import (
    materialize, read_fact, read_table, remove_scratch, replace_units, scratch_path, touched_units, write_fact,
)


def _typed(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return parse_raw(read_table(spark, tables_dir, "raw_transactions"), keep=keep)


def typed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw events parsed once into a typed table in the work folder.

    Scoring reads its input twice (the rows, and the narrow per-chunk tails),
    so parsing JSON once and scanning typed Parquet twice is cheaper than
    parsing twice.
    """
    return materialize(_typed(spark, tables_dir), spark, "typed")


def build_fact_table(spark: SparkSession, typed: DataFrame, table_path: str,
                     rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Full build: score every typed row and overwrite the table."""
    write_fact(score_transactions(typed, rules), table_path)
    return read_fact(spark, table_path)


def build_tested_table(spark: SparkSession, typed: DataFrame, table_path: str, quarantine_path: str,
                       rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Full build of a table that passes its data tests: one valid row per transaction, its latest version.

    Invalid rows go to ``quarantine_path`` with the tests they fail.  The scored rows are tested
    before they are published; when a test fails, nothing is published and the job fails.
    """
    checked = typed.select("*", quality.failed_row_tests().alias("failed_tests"))
    checked.where(F.size("failed_tests") > 0).write.mode("overwrite").parquet(quarantine_path)
    valid = materialize(incremental.latest_versions(checked.where(F.size("failed_tests") == 0)), spark, "valid")
    scored = materialize(score_transactions(valid, rules), spark, "tested")
    failed = quality.quality_report(scored).where(~F.col("passed")).collect()  # at most nine rows
    if failed:
        raise ValueError("the fact table fails its tests: " + ", ".join(f"{r.test}({r.column})" for r in failed))
    write_fact(scored, table_path)
    return read_fact(spark, table_path)


def valid_transactions(typed: DataFrame) -> DataFrame:
    """The rows a tested table keeps: each transaction's latest valid version."""
    return incremental.latest_versions(typed.where(F.size(quality.failed_row_tests()) == 0))


def merge_into_table(spark: SparkSession, table_path: str, updates: DataFrame) -> DataFrame:
    """Merge scored ``updates`` into the table at ``table_path`` by id.

    Stored rows whose id matches an update are removed; all updates are inserted.
    """
    return _merge(spark, table_path, read_fact(spark, table_path), updates)


def _merge(spark: SparkSession, table_path: str, target: DataFrame, updates: DataFrame,
           senders: DataFrame | None = None, sender_units: set[tuple] = frozenset()) -> DataFrame:
    """Merge by id into the table, read as ``target``; every stored row of ``senders``, all in ``sender_units``, goes too."""
    made: list[str] = []
    updates = materialize(updates.select(*FACT_COLUMNS), spark, "merge-updates", made)
    ids = updates.select("transaction_id").where(F.col("transaction_id").isNotNull())
    touched = sender_units | touched_units(updates) | touched_units(target.join(ids, "transaction_id", "left_semi"))
    if touched:
        stored = read_fact(spark, table_path, touched)
        if senders is not None:
            stored = stored.join(senders, "name_orig", "left_anti")
        replace_units(spark, table_path, incremental.merge_upsert(stored.select(*FACT_COLUMNS), updates), touched)
    remove_scratch(spark, made)
    return read_fact(spark, table_path)


def refresh_table(spark: SparkSession, typed: DataFrame, table_path: str,
                  rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Incremental refresh: score rows newer than the mark, with only the new
    rows as history, and merge them by id.  A rerun with no new rows leaves
    the table unchanged."""
    made: list[str] = []
    target = read_fact(spark, table_path)
    new_rows = materialize(incremental.rows_after_target(typed, target), spark, "new-rows", made)
    refreshed = _merge(spark, table_path, target, score_transactions(new_rows, rules))
    remove_scratch(spark, made)
    return refreshed


def refresh_table_with_history(spark: SparkSession, typed: DataFrame, table_path: str,
                               rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Incremental refresh that rescores each affected sender with its stored
    history, so the new rows see what a full build would show them.

    Scoring reads its input twice, so the new rows and their senders' history
    are each found once and written; the history also tells which units it came from.
    """
    made: list[str] = []
    target = read_fact(spark, table_path)
    new_rows = materialize(incremental.rows_after_target(typed, target).select(*TYPED_COLUMNS), spark, "new-rows", made)
    senders = new_rows.select("name_orig").where(F.col("name_orig").isNotNull()).distinct()
    history = materialize(
        target.join(senders, "name_orig", "left_semi").select(*TYPED_COLUMNS, "transaction_date"), spark, "history", made
    )
    rescored = score_transactions(new_rows.unionByName(history.select(*TYPED_COLUMNS)), rules)
    refreshed = _merge(spark, table_path, target, rescored, senders, touched_units(history))
    remove_scratch(spark, made)
    return refreshed


def maintained_copy(spark: SparkSession, tables_dir: str) -> str:
    """Lay out the given fact table as a maintained table in the work folder."""
    path = scratch_path(spark, "fact")
    write_fact(read_table(spark, tables_dir, "fact_target"), path)
    return path


# Jobs over a folder of input tables.


def fact_full_build(spark, tables_dir):
    return build_fact_table(spark, typed_table(spark, tables_dir), scratch_path(spark, "fact"))


def tested_fact_build(spark, tables_dir):
    base = scratch_path(spark, "tested-fact")
    return build_tested_table(spark, typed_table(spark, tables_dir), base + "/fact", base + "/quarantine")


def recluster_fact_table(spark, tables_dir):
    return read_fact(spark, maintained_copy(spark, tables_dir))


def fact_incremental_refresh(spark, tables_dir):
    return refresh_table(spark, typed_table(spark, tables_dir), maintained_copy(spark, tables_dir))


def history_aware_refresh(spark, tables_dir):
    return refresh_table_with_history(spark, typed_table(spark, tables_dir), maintained_copy(spark, tables_dir))


def merge_upsert(spark, tables_dir):
    path = maintained_copy(spark, tables_dir)
    return merge_into_table(spark, path, score_transactions(typed_table(spark, tables_dir)))


def high_water_mark(spark, tables_dir):
    return incremental.high_water_mark(read_table(spark, tables_dir, "fact_target"))


def rows_after_target(spark, tables_dir):
    return incremental.rows_after_target(_typed(spark, tables_dir), read_table(spark, tables_dir, "fact_target"))


def late_row_report(spark, tables_dir):
    typed = _typed(spark, tables_dir, keep=("loaded_at",))
    return incremental.late_rows(typed, read_table(spark, tables_dir, "fact_target"))


def late_load_impact(spark, tables_dir):
    typed = _typed(spark, tables_dir, keep=("loaded_at",))
    return incremental.late_load_impact(typed, read_table(spark, tables_dir, "fact_target"))


def stored_level_drift(spark, tables_dir):
    target = read_table(spark, tables_dir, "fact_target")
    late = incremental.unstored_late_rows(_typed(spark, tables_dir, keep=("loaded_at",)), target)
    return incremental.level_drift(materialize(late, spark, "late"), target)


def daily_reconciliation(spark, tables_dir):
    return incremental.daily_reconciliation(_typed(spark, tables_dir), read_table(spark, tables_dir, "fact_target"))


def fraud_label_changes(spark, tables_dir):
    return incremental.fraud_label_changes(_typed(spark, tables_dir), read_table(spark, tables_dir, "fact_target"))


def spike_threshold_calibration(spark, tables_dir):
    return calibrate(score_transactions(typed_table(spark, tables_dir)))


SPLIT_CUT = "2025-03-16 00:00:00"


def incremental_vs_full_level_counts(spark, tables_dir, cut: str = SPLIT_CUT):
    """Level counts of one full build beside a build up to ``cut`` followed by
    one incremental run: how far incremental scoring drifts."""
    typed = typed_table(spark, tables_dir)
    full = score_transactions(typed)
    first = typed.where(F.col("ingested_at") <= F.lit(cut).cast("timestamp_ntz"))
    path = scratch_path(spark, "fact")
    build_fact_table(spark, first, path)
    split = refresh_table(spark, typed, path)
    f = full.groupBy("risk_level").agg(F.count(F.lit(1)).alias("full_rows"))
    s = split.groupBy("risk_level").agg(F.count(F.lit(1)).alias("split_rows"))
    return f.join(s, "risk_level", "full_outer").select(
        "risk_level",
        F.coalesce("full_rows", F.lit(0)).cast("bigint").alias("full_rows"),
        F.coalesce("split_rows", F.lit(0)).cast("bigint").alias("split_rows"),
    )


# Reference SQL (DuckDB dialect) over ``raw_transactions`` and ``fact_target``.

FACT_FULL_BUILD_SQL = scoring_sql(PARSE_RAW_EVENTS_SQL)

HIGH_WATER_MARK_SQL = "SELECT max(ingested_at) AS mark FROM fact_target"

RECLUSTER_FACT_TABLE_SQL = "SELECT * FROM fact_target"

_MARK = "(SELECT max(ingested_at) FROM fact_target)"
_NEW_ROWS = (f"SELECT * FROM ({PARSE_RAW_EVENTS_SQL}) "
             f"WHERE {_MARK} IS NULL OR ingested_at > {_MARK}")
_FACT_IDS = "(SELECT transaction_id FROM fact_target WHERE transaction_id IS NOT NULL)"

ROWS_AFTER_TARGET_SQL = _NEW_ROWS

LATE_ROW_REPORT_SQL = f"""
SELECT * FROM ({PARSE_RAW_EVENTS_SQL.replace(chr(10) + "FROM raw_transactions", ", loaded_at" + chr(10) + "FROM raw_transactions")})
WHERE ingested_at IS NOT NULL AND ingested_at <= {_MARK}
  AND (transaction_id IS NULL OR transaction_id NOT IN {_FACT_IDS})
"""

FRAUD_LABEL_CHANGES_SQL = f"""
SELECT t.transaction_id, t.is_fraud AS stored_is_fraud, p.is_fraud AS new_is_fraud,
       t.risk_level AS stored_level, p.ingested_at AS new_ingested_at
FROM fact_target t JOIN ({PARSE_RAW_EVENTS_SQL}) p ON t.transaction_id = p.transaction_id
WHERE p.ingested_at > {_MARK} AND t.is_fraud IS DISTINCT FROM p.is_fraud
"""


def _merge_sql(updates_sql: str) -> str:
    return f"""
WITH u AS ({updates_sql})
SELECT * FROM fact_target
WHERE transaction_id IS NULL
   OR transaction_id NOT IN (SELECT transaction_id FROM u WHERE transaction_id IS NOT NULL)
UNION ALL
SELECT * FROM u"""


MERGE_UPSERT_SQL = _merge_sql(FACT_FULL_BUILD_SQL)

FACT_INCREMENTAL_REFRESH_SQL = _merge_sql(scoring_sql(_NEW_ROWS))

_FACT_TYPED = ("SELECT transaction_id, step, type, amount, name_orig, old_balance_orig, new_balance_orig, "
               "name_dest, old_balance_dest, new_balance_dest, is_fraud, is_flagged_fraud, "
               "transaction_timestamp, ingested_at FROM fact_target")
_SENDERS = f"(SELECT DISTINCT name_orig FROM ({_NEW_ROWS}) WHERE name_orig IS NOT NULL)"
_RESCORE = f"{_NEW_ROWS} UNION ALL SELECT * FROM ({_FACT_TYPED}) WHERE name_orig IN {_SENDERS}"

HISTORY_AWARE_REFRESH_SQL = f"""
WITH r AS ({scoring_sql(_RESCORE)})
SELECT * FROM fact_target
WHERE (transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM r WHERE transaction_id IS NOT NULL))
  AND (name_orig IS NULL OR name_orig NOT IN {_SENDERS})
UNION ALL
SELECT * FROM r
"""

_VERSION_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ("ingested_at", *[c for c in TYPED_COLUMNS if c not in ("transaction_id", "ingested_at")])
)


def _latest_sql(typed_sql: str) -> str:
    return (f"SELECT * FROM ({typed_sql}) WHERE transaction_id IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {_VERSION_ORDER}) = 1")


TESTED_FACT_BUILD_SQL = scoring_sql(_latest_sql(f"""
SELECT * FROM ({PARSE_RAW_EVENTS_SQL})
WHERE type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') AND is_fraud IN (0, 1) AND amount IS NOT NULL"""))

DAILY_RECONCILIATION_SQL = f"""
WITH r AS ({_latest_sql(PARSE_RAW_EVENTS_SQL)}),
f AS ({_latest_sql(_FACT_TYPED)}),
b AS (
  SELECT r.transaction_id AS rid, f.transaction_id AS fid, r.amount AS ra, f.amount AS fa,
         CAST(CASE WHEN rid IS NULL THEN f.transaction_timestamp ELSE r.transaction_timestamp END AS DATE) AS day,
         coalesce({_MARK} IS NULL OR r.ingested_at > {_MARK}, FALSE) AS is_new,
         {" OR ".join(f"r.{c} IS DISTINCT FROM f.{c}" for c in TYPED_COLUMNS)} AS differs
  FROM r FULL JOIN f ON r.transaction_id = f.transaction_id)
SELECT day AS transaction_date, count(rid) AS raw_txns, count(fid) AS fact_txns,
       count(*) FILTER (WHERE fid IS NULL AND is_new) AS pending_txns,
       count(*) FILTER (WHERE fid IS NULL AND NOT is_new) AS lost_txns,
       count(*) FILTER (WHERE rid IS NULL) AS extra_txns,
       count(*) FILTER (WHERE rid IS NOT NULL AND fid IS NOT NULL AND differs) AS changed_txns,
       CAST(coalesce(sum(ra), 0) AS DECIMAL(28,2)) AS raw_amount,
       CAST(coalesce(sum(fa), 0) AS DECIMAL(28,2)) AS fact_amount
FROM b GROUP BY day
"""

SPIKE_THRESHOLD_CALIBRATION_SQL = f"""
WITH s AS ({FACT_FULL_BUILD_SQL}),
g AS (SELECT * FROM (VALUES (1.5), (2.0), (2.5), (3.0), (4.0)) f(factor),
                    (VALUES (0.0), (50.0), (500.0)) l(floor))
SELECT CAST(g.factor AS DOUBLE) AS factor, CAST(g.floor AS DOUBLE) AS floor,
       count(s.amount) FILTER (WHERE s.amount > g.factor * s.avg_last_10_txns AND s.amount > g.floor
                               AND s.avg_last_10_txns > 0) AS flagged,
       count(s.amount) FILTER (WHERE s.amount > g.factor * s.avg_last_10_txns AND s.amount > g.floor
                               AND s.avg_last_10_txns > 0 AND s.is_fraud = 1) AS flagged_fraud,
       CASE WHEN flagged > 0 THEN flagged_fraud::DOUBLE / flagged END AS precision
FROM g LEFT JOIN s ON TRUE GROUP BY g.factor, g.floor
"""

_CUT = f"TIMESTAMP '{SPLIT_CUT}'"
_FIRST = f"SELECT * FROM ({PARSE_RAW_EVENTS_SQL}) WHERE ingested_at <= {_CUT}"

INCREMENTAL_VS_FULL_LEVEL_COUNTS_SQL = f"""
WITH full_build AS ({FACT_FULL_BUILD_SQL}),
first_run AS ({scoring_sql(_FIRST)}),
mark AS (SELECT max(ingested_at) AS m FROM first_run),
new_rows AS (SELECT p.* FROM ({PARSE_RAW_EVENTS_SQL}) p, mark WHERE mark.m IS NULL OR p.ingested_at > mark.m),
second_run AS ({scoring_sql("SELECT * FROM new_rows")}),
split AS (
  SELECT * FROM first_run WHERE transaction_id IS NULL
     OR transaction_id NOT IN (SELECT transaction_id FROM second_run WHERE transaction_id IS NOT NULL)
  UNION ALL SELECT * FROM second_run),
f AS (SELECT risk_level, count(*) AS n FROM full_build GROUP BY risk_level),
s AS (SELECT risk_level, count(*) AS n FROM split GROUP BY risk_level)
SELECT coalesce(f.risk_level, s.risk_level) AS risk_level, CAST(coalesce(f.n, 0) AS BIGINT) AS full_rows,
       CAST(coalesce(s.n, 0) AS BIGINT) AS split_rows
FROM f FULL OUTER JOIN s ON f.risk_level = s.risk_level
"""

REFERENCE_SQL = {
    "tested_fact_build": TESTED_FACT_BUILD_SQL,
    "daily_reconciliation": DAILY_RECONCILIATION_SQL,
    "fact_full_build": FACT_FULL_BUILD_SQL,
    "high_water_mark": HIGH_WATER_MARK_SQL,
    "recluster_fact_table": RECLUSTER_FACT_TABLE_SQL,
    "rows_after_target": ROWS_AFTER_TARGET_SQL,
    "late_row_report": LATE_ROW_REPORT_SQL,
    "fraud_label_changes": FRAUD_LABEL_CHANGES_SQL,
    "merge_upsert": MERGE_UPSERT_SQL,
    "fact_incremental_refresh": FACT_INCREMENTAL_REFRESH_SQL,
    "history_aware_refresh": HISTORY_AWARE_REFRESH_SQL,
    "spike_threshold_calibration": SPIKE_THRESHOLD_CALIBRATION_SQL,
    "incremental_vs_full_level_counts": INCREMENTAL_VS_FULL_LEVEL_COUNTS_SQL,
}
