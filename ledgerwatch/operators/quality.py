"""Data tests for the fact table and validation of the source CSV.

A check returns its violations; the report turns each check into one row of
``failures`` and ``passed``.  All counts for one table come from a single
aggregate pass where possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import CSV_COLUMNS, MONEY_CSV_COLUMNS, RISK_LEVELS, TRANSACTION_TYPES

NOT_NULL_COLUMNS = ("transaction_id", "type", "amount", "is_fraud", "risk_level")
ACCEPTED_VALUES = (
    ("type", TRANSACTION_TYPES),
    ("is_fraud", (0, 1)),
    ("risk_level", RISK_LEVELS),
)


def check_unique(df: DataFrame, col: str = "transaction_id") -> DataFrame:
    """Non-null values that occur more than once, with their row counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, columns=NOT_NULL_COLUMNS) -> DataFrame:
    """One row per (row, checked column that is NULL in it)."""
    checks = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (
        df.where(F.exists(checks, lambda x: x.isNotNull()))
        .select(F.explode(checks).alias("column"), "transaction_id", "name_orig", "ingested_at")
        .where(F.col("column").isNotNull())
    )


def _outside(col: str, values) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*values)


def check_accepted_values(df: DataFrame, accepted=ACCEPTED_VALUES) -> DataFrame:
    """Distinct out-of-domain values per checked column, with row counts.

    The value is reported as text; comparison is exact, NULL is never a
    violation.
    """
    tagged = F.array(
        *[
            F.when(_outside(c, vals), F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")))
            for c, vals in accepted
        ]
    )
    return (
        df.select(F.explode(tagged).alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("v.column", "v.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def failed_row_tests(accepted=ACCEPTED_VALUES[:2]) -> Column:
    """The tests that a typed row breaks by itself, as ``test:column`` texts; empty for a valid row."""
    nulls = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL_COLUMNS if c != "risk_level"]
    values = [F.when(_outside(c, vals), F.lit(f"accepted_values:{c}")) for c, vals in accepted]
    return F.array_compact(F.array(*nulls, *values))


def quality_report(fact: DataFrame) -> DataFrame:
    """The nine data tests of the fact table: test, column, failures, passed.

    unique: distinct non-null ids occurring more than once; not_null: rows
    with a NULL; accepted_values: distinct non-null values outside the domain.
    """
    unique = check_unique(fact).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("test"), F.lit("transaction_id").alias("column"), "failures"
    )
    nulls = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_COLUMNS])
    not_null = nulls.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("failures")) for c in NOT_NULL_COLUMNS])
        ).alias("r")
    ).select(F.lit("not_null").alias("test"), "r.column", "r.failures")
    domain = fact.agg(
        *[F.count_distinct(F.when(_outside(c, vals), F.col(c))).alias(c) for c, vals in ACCEPTED_VALUES]
    )
    accepted = domain.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("failures")) for c, _ in ACCEPTED_VALUES])
        ).alias("r")
    ).select(F.lit("accepted_values").alias("test"), "r.column", "r.failures")
    report = unique.unionByName(not_null).unionByName(accepted)
    return report.select(
        "test", "column", F.col("failures").cast("bigint").alias("failures"), (F.col("failures") == 0).alias("passed")
    )


def _decimals_over_two(c: str) -> Column:
    # Counted in the shortest text of the double, such as 12.345 or 1.0E-12.
    text = F.col(c).cast("string")
    fraction = F.regexp_extract(text, r"\.(\d*?)0*(E|$)", 1)
    exponent = F.coalesce(F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int"), F.lit(0))
    return F.length(fraction) - exponent > 2


def csv_validation_report(csv: DataFrame, max_step: int = 743) -> DataFrame:
    """Seven checks of the source CSV before replay: check, failures, passed."""
    money = MONEY_CSV_COLUMNS
    counts = csv.agg(
        F.count_if(F.exists(F.array(*[F.col(c).isNull() for c in CSV_COLUMNS]), lambda x: x)).alias("null_any"),
        F.count_if(_outside("type", TRANSACTION_TYPES)).alias("type_domain"),
        F.count_if(_outside("isFraud", (0, 1)) | _outside("isFlaggedFraud", (0, 1))).alias("flag_domain"),
        F.count_if((F.col("step") < 0) | (F.col("step") > max_step)).alias("step_range"),
        F.count_if(F.exists(F.array(*[F.col(c) < 0 for c in money]), lambda x: x)).alias("negative_money"),
        F.count_if(F.exists(F.array(*[_decimals_over_two(c) for c in money]), lambda x: x)).alias("money_precision"),
    )
    names = ["null_any", "type_domain", "flag_domain", "step_range", "negative_money", "money_precision"]
    rows = counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("failures")) for n in names])).alias("r")
    ).select("r.check", "r.failures")
    dups = (
        csv.groupBy(*CSV_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("failures"))
        .select(F.lit("duplicate_rows").alias("check"), "failures")
    )
    out = rows.unionByName(dups)
    return out.select("check", F.col("failures").cast("bigint").alias("failures"), (F.col("failures") == 0).alias("passed"))
