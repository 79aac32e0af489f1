"""The transaction CSV export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..schema import CSV_SCHEMA


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed 11-column CSV with its declared schema.

    An empty field is NULL and a quoted empty one is empty text; a quote inside a quoted field is
    doubled.  The header must match the schema, a malformed row or a value that does not fit its
    column fails the job, and a missing path raises.  Quoted text may hold line breaks, so one task
    reads a whole file: a large export should be many files.
    """
    # Stands for an unquoted empty field while reading; no text can be equal to it.
    no_value = uuid.uuid4().hex
    return (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", no_value)
        .option("emptyValue", "")
        .csv(path)
    )


def write_transactions_csv(df: DataFrame, path: str) -> None:
    """Write rows as a headed CSV export that :func:`read_transactions_csv` reads back unchanged."""
    (
        df.select(*CSV_SCHEMA.fieldNames())
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
