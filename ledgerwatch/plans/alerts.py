"""What a refresh of the fact table changed in the analyst's list of high-risk transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import is_high_risk
from ..schema import FACT_SCHEMA, RISK_LEVELS
from ..sources.tables import has_file, live_units, read_folders, scratch_path, table_version
from . import maintenance

CHANGES_SCHEMA = "transaction_id string, change string, before_level string, after_level string"


def levels(rows: DataFrame, name: str) -> DataFrame:
    """Each non-null transaction id with the most severe level among its rows."""
    known = F.array_position(F.array(*map(F.lit, RISK_LEVELS)), F.col("risk_level"))
    ranked = F.concat(F.when(known > 0, known).otherwise(len(RISK_LEVELS) + 1).cast("string"), F.col("risk_level"))
    worst = rows.where("transaction_id is not null").groupBy("transaction_id").agg(F.min(ranked).alias("_l"))
    return worst.select("transaction_id", F.substring("_l", F.lit(2), F.length("_l")).alias(name))


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Transactions that became an alert ('opened'), ceased to be one ('closed') or changed their level ('moved')."""
    both = levels(before, "before_level").join(levels(after, "after_level"), "transaction_id", "full_outer")
    was, is_ = (F.coalesce(is_high_risk(f"{side}_level"), F.lit(False)) for side in ("before", "after"))
    change = F.when(~was & is_, "opened").when(was & ~is_, "closed").when(was & is_ & (F.col("before_level") != F.col("after_level")), "moved")
    return both.select("transaction_id", change.alias("change"), "before_level", "after_level").where("change is not null")


def changes_of_version(spark: SparkSession, table_path: str, version: int) -> DataFrame:
    """The alert changes from one published version of the table to the next.

    Only folders that the two versions don't share are read whole; of the others, only rows with the same ids.
    """
    old, new = (set(live_units(spark, table_path, v) or []) for v in (version - 1, version))

    def rows(folders: set[str]) -> DataFrame:
        return read_folders(spark, table_path, FACT_SCHEMA, sorted(folders)).select("transaction_id", "risk_level")

    gone, come = rows(old - new), rows(new - old)
    ids = gone.unionByName(come).select("transaction_id").distinct()
    same = rows(old & new).join(ids, "transaction_id", "left_semi")
    return alert_changes(gone.unionByName(same), come.unionByName(same))


def report_changes(spark: SparkSession, table_path: str, report_path: str, since: int = 1) -> DataFrame:
    """Writes the alert changes of each version after ``since`` that has no report yet; returns all reports.

    Each version has one folder, which a repeated run replaces if it was left unfinished.  So a run
    that failed before or after the table was published still has each change reported once.
    """
    for version in range(since + 1, table_version(spark, table_path) + 1):
        folder = f"{report_path}/version={version}"
        if not has_file(spark, f"{folder}/_SUCCESS"):
            changes_of_version(spark, table_path, version).write.mode("overwrite").parquet(folder)
    if not has_file(spark, report_path):
        return spark.createDataFrame([], CHANGES_SCHEMA)
    return spark.read.schema(CHANGES_SCHEMA).parquet(report_path).select("transaction_id", "change", "before_level", "after_level")


def refresh_alert_changes(spark, tables_dir):
    """Refreshes the fact table with its senders' history and reports the changed alerts."""
    path = maintenance.maintained_copy(spark, tables_dir)
    maintenance.refresh_table_with_history(spark, maintenance.typed_table(spark, tables_dir), path)
    return report_changes(spark, path, scratch_path(spark, "alert-changes"))


REFRESH_ALERT_CHANGES_SQL = f"""
WITH lv AS (SELECT unnest({list(RISK_LEVELS)}) AS risk_level, unnest(range(1, {len(RISK_LEVELS) + 1})) AS place),
b AS (SELECT transaction_id, arg_min(risk_level, (coalesce(place, 9), risk_level)) AS before_level
      FROM fact_target LEFT JOIN lv USING (risk_level) WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
a AS (SELECT transaction_id, arg_min(risk_level, (coalesce(place, 9), risk_level)) AS after_level
      FROM ({maintenance.HISTORY_AWARE_REFRESH_SQL}) LEFT JOIN lv USING (risk_level) WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
c AS (SELECT *, coalesce(before_level IN ('CONFIRMED_FRAUD', 'SUSPICIOUS_DRAIN', 'SUSPICIOUS_SPIKE'), FALSE) AS was,
             coalesce(after_level IN ('CONFIRMED_FRAUD', 'SUSPICIOUS_DRAIN', 'SUSPICIOUS_SPIKE'), FALSE) AS now
      FROM b FULL JOIN a USING (transaction_id))
SELECT transaction_id, CASE WHEN now AND NOT was THEN 'opened' WHEN was AND NOT now THEN 'closed' ELSE 'moved' END AS change,
       before_level, after_level
FROM c WHERE was <> now OR (was AND now AND before_level <> after_level)
"""

REFERENCE_SQL = {"refresh_alert_changes": REFRESH_ALERT_CHANGES_SQL}
