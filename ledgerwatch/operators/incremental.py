"""Incremental maintenance of the scored fact table.

The high-water mark is the latest producer ingest time already in the table;
an incremental run scores the raw events strictly newer than it and merges
them by ``transaction_id``: matched rows are replaced, new rows inserted,
nothing is deleted.  A NULL mark (empty table) makes every row new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES, RiskRules
from ..schema import TYPED_COLUMNS
from .scoring import score_transactions


def high_water_mark(target: DataFrame, col: str = "ingested_at") -> DataFrame:
    """One row: the maximum non-null ``col``; NULL for an empty table."""
    return target.agg(F.max(col).alias("mark"))


def filter_new_rows(df: DataFrame, mark: Column, col: str = "ingested_at") -> DataFrame:
    """Rows strictly newer than ``mark`` (a row equal to it is dropped, as is a
    NULL time); every row when the mark is NULL."""
    return df.where(mark.isNull() | (F.col(col) > mark))


def rows_after_target(source: DataFrame, target: DataFrame, col: str = "ingested_at") -> DataFrame:
    """Source rows strictly newer than the target's mark; all rows if it is NULL.

    The mark is an uncorrelated scalar subquery, evaluated once.
    """
    return filter_new_rows(source, target.select(F.max(col)).scalar(), col)


def merge_upsert(target: DataFrame, updates: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Target rows whose key matches no update (NULL keys never match), plus
    every update row; repeated keys among the updates are all inserted."""
    keys = updates.select(key).where(F.col(key).isNotNull())
    kept = target.join(keys, on=key, how="left_anti")
    return kept.select(*target.columns).unionByName(updates.select(*target.columns))


def late_rows(typed_with_load: DataFrame, target: DataFrame) -> DataFrame:
    """Raw rows at or before the mark whose id the target lacks (or is NULL):
    rows an incremental run will never pick up."""
    mark = target.select(F.max("ingested_at")).scalar()
    ids = target.select("transaction_id").where(F.col("transaction_id").isNotNull())
    old = typed_with_load.where(F.col("ingested_at").isNotNull() & (F.col("ingested_at") <= mark))
    return old.join(ids, on="transaction_id", how="left_anti").select(*TYPED_COLUMNS, "loaded_at")


def late_load_impact(typed_with_load: DataFrame, target: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """(load_date, risk_level, late_rows): the rows a strict high-water mark
    skips (:func:`late_rows`), by the day they were loaded and the level a
    full build would give them.

    Each late row is scored together with every stored row of its sender, so
    its rolling mean and hourly velocity match a build over the target plus
    the late rows.  Only the senders that have late rows are read back from
    the target.  A late row identical in every event column to a stored row is
    interchangeable with it, so the two may trade levels.
    """
    late = late_rows(typed_with_load, target)
    senders = late.select(F.col("name_orig").alias("_sender")).distinct()  # rows without a sender share one history
    history = target.join(senders, target["name_orig"].eqNullSafe(senders["_sender"]), "left_semi").select(
        *TYPED_COLUMNS, F.lit(False).alias("_late"), F.lit(None).cast("timestamp_ntz").alias("loaded_at")
    )
    rows = late.select(*TYPED_COLUMNS, F.lit(True).alias("_late"), F.col("loaded_at").cast("timestamp_ntz"))
    scored = score_transactions(rows.unionByName(history), rules, carry=("_late", "loaded_at"))
    return (
        scored.where("_late")
        .groupBy(F.to_date("loaded_at").alias("load_date"), "risk_level")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )


def fraud_label_changes(typed: DataFrame, target: DataFrame) -> DataFrame:
    """Stored rows whose fraud label a newer raw version of the same id changes."""
    newer = rows_after_target(typed, target).where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", F.col("is_fraud").alias("new_is_fraud"), F.col("ingested_at").alias("new_ingested_at")
    )
    stored = target.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", F.col("is_fraud").alias("stored_is_fraud"), F.col("risk_level").alias("stored_level")
    )
    mark_is_null = target.select(F.max("ingested_at")).scalar().isNull()
    pairs = stored.join(newer, on="transaction_id", how="inner")
    return pairs.where(
        ~F.col("stored_is_fraud").eqNullSafe(F.col("new_is_fraud")) & ~mark_is_null
    ).select("transaction_id", "stored_is_fraud", "new_is_fraud", "stored_level", "new_ingested_at")


def unstored_late_rows(typed_with_load: DataFrame, target: DataFrame) -> DataFrame:
    """Late rows (:func:`late_rows`) that the target doesn't hold in every event column."""
    late = late_rows(typed_with_load, target)
    unnamed = target.where(F.col("transaction_id").isNull())  # a late row's id is NULL or not stored
    same = F.lit(True)
    for c in TYPED_COLUMNS:
        same = same & late[c].eqNullSafe(unnamed[c])
    return late.join(unnamed, same, "left_anti")


def stored_level_drift(typed_with_load: DataFrame, target: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per load day of late rows: how many stored rows of the same senders change level with them."""
    return level_drift(unstored_late_rows(typed_with_load, target), target, rules)


def level_drift(late: DataFrame, target: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """The level drift that late rows (:func:`unstored_late_rows`), read several times, bring to stored rows.

    Each load day stands alone.  Without late rows, a sender's stored rows score the same for every
    day, so they are scored once without any and once with each day's late rows.  One pass does all
    of it, by giving each of these cases its own copy of the sender.
    """
    late = late.withColumn("_day", F.to_date("loaded_at"))
    with_late = F.struct("_day", F.lit(True).alias("_after"))
    without = F.struct(F.lit(None).cast("date").alias("_day"), F.lit(False).alias("_after"))
    cases = late.select(F.col("name_orig").alias("_sender"), F.inline(F.array(with_late, without))).distinct()
    stored = target.select(
        *TYPED_COLUMNS, F.col("risk_level").alias("_stored_level"), F.monotonically_increasing_id().alias("_row")
    )
    stored = stored.join(cases, stored["name_orig"].eqNullSafe(cases["_sender"])).drop("_sender")
    # Late rows are numbered below zero, so that they spread over the tasks like the stored ones.
    added = late.select(
        *TYPED_COLUMNS, "_day", F.lit(True).alias("_after"), (-1 - F.monotonically_increasing_id()).alias("_row")
    )
    rows = stored.unionByName(added, allowMissingColumns=True)
    sender = F.coalesce(F.concat(F.lit("="), "name_orig"), F.lit(""))
    case = F.concat(F.coalesce(F.col("_day").cast("string"), F.lit("")), F.when(F.col("_after"), "+").otherwise("-"))
    alone = rows.withColumn("name_orig", F.concat(case, sender))
    scored = score_transactions(
        alone, rules, carry=("_day", "_after", "_row", "_stored_level"), ties=("_stored_level", "_row")
    )
    before = F.max(F.when(~F.col("_after"), F.col("risk_level"))).over(Window.partitionBy("_row"))
    compared = scored.select("_day", "_after", "_row", "_stored_level", "risk_level", before.alias("_before_level"))
    is_stored = F.col("_row") >= 0
    return compared.where("_after").groupBy(F.col("_day").alias("load_day")).agg(
        F.count_if(~is_stored).alias("late_rows"),
        F.count_if(is_stored).alias("stored_rows"),
        F.count_if(is_stored & ~F.col("risk_level").eqNullSafe(F.col("_before_level"))).alias("changed_rows"),
        F.count_if(is_stored & ~F.col("risk_level").eqNullSafe(F.col("_stored_level"))).alias("drifted_rows"),
    )


def latest_versions(typed: DataFrame) -> DataFrame:
    """One row per non-null transaction id: the version with the greatest ingest time, ties going to
    the greatest other columns in order (NULL lowest).  A grouped maximum, so no id's rows meet unreduced."""
    order = ["ingested_at", *[c for c in TYPED_COLUMNS if c not in ("transaction_id", "ingested_at")]]
    latest = typed.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.max(F.struct(*order)).alias("_v")
    )
    return latest.select(*[F.col(c) if c == "transaction_id" else F.col(f"_v.{c}") for c in TYPED_COLUMNS])


def daily_reconciliation(typed: DataFrame, target: DataFrame) -> DataFrame:
    """Per transaction day, the raw events' latest versions against the fact table's.

    An id that only the raw side has is pending when it is newer than the table's mark, else lost;
    one that only the table has is extra; one on both sides is changed when any event column differs.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return latest_versions(df).select("transaction_id", F.struct(*TYPED_COLUMNS).alias(name))

    both = side(typed, "_raw").join(side(target, "_fact"), "transaction_id", "full_outer")
    mark = target.select(F.max("ingested_at")).scalar()
    raw, fact = F.col("_raw").isNotNull(), F.col("_fact").isNotNull()
    pending = F.coalesce(mark.isNull() | (F.col("_raw.ingested_at") > mark), F.lit(False))
    day = F.to_date(F.when(raw, F.col("_raw.transaction_timestamp")).otherwise(F.col("_fact.transaction_timestamp")))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)")

    return both.groupBy(day.alias("transaction_date")).agg(
        F.count("_raw").alias("raw_txns"),
        F.count("_fact").alias("fact_txns"),
        F.count_if(raw & ~fact & pending).alias("pending_txns"),
        F.count_if(raw & ~fact & ~pending).alias("lost_txns"),
        F.count_if(fact & ~raw).alias("extra_txns"),
        F.count_if(raw & fact & ~F.col("_raw").eqNullSafe(F.col("_fact"))).alias("changed_txns"),
        total("_raw.amount").alias("raw_amount"),
        total("_fact.amount").alias("fact_amount"),
    )
