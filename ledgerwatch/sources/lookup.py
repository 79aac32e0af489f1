"""A copy of the fact table for looking up a sender, a period, or both.

Senders and times are each cut into ranges of about equal size, and files follow a Hilbert curve
through the grid of both, on which neighbours stay close.  So every file covers few senders and a
short time, and a filter on either skips the others by their stored minimum and maximum.  A sender with very many rows fills
many ranges of time and thus many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import epoch_micros
from ..schema import FACT_COLUMNS, FACT_SCHEMA

#: The grid has 2**BITS ranges of senders and as many of times.
BITS = 6
#: Rows that sender ranges are fitted on, about.
SAMPLE = 20_000
ROWS_PER_FILE = 1_000_000
FEWEST_FILES = 16


def _cuts(values: list) -> list:
    """Distinct limits that deal sorted values into 2**BITS ranges."""
    n = 1 << BITS
    return sorted({values[i * len(values) // n] for i in range(1, n)}) if values else []


def _range_of(value: Column, cuts: list) -> Column:
    if not cuts:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= value)), F.lit(0))


def curve(bits: int) -> list[tuple[int, int]]:
    """The cells (x, y) of a square grid in the order in which a Hilbert curve visits them."""
    cells = [(0, 0)]
    for b in range(bits):
        n = 1 << b
        cells = (
            [(y, x) for x, y in cells] + [(x, y + n) for x, y in cells]
            + [(x + n, y + n) for x, y in cells] + [(2 * n - 1 - y, n - 1 - x) for x, y in cells]
        )
    return cells


def write_lookup_table(fact: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the fact rows to ``path``, laid out by sender and transaction time together."""
    rows = fact.select(*FACT_COLUMNS)
    count = rows.count()
    picked = F.pmod(F.xxhash64("transaction_id", "name_orig", "ingested_at"), F.lit(1_000_003)) < 1_000_003.0 * SAMPLE / max(count, 1)
    sample = rows.where(picked & F.col("name_orig").isNotNull()).select("name_orig", epoch_micros("transaction_timestamp").alias("at"))
    drawn = sample.limit(2 * SAMPLE).collect()
    senders, times = _cuts(sorted(r["name_orig"] for r in drawn)), _cuts(sorted(r["at"] for r in drawn if r["at"] is not None))
    at = epoch_micros("transaction_timestamp")
    cells = fact.sparkSession.createDataFrame([(*c, i) for i, c in enumerate(curve(BITS))], "_sender int, _time int, _place int")
    placed = rows.withColumns({"_sender": _range_of(F.col("name_orig"), senders), "_time": _range_of(at, times)})
    placed = placed.join(F.broadcast(cells), ["_sender", "_time"]).drop("_sender", "_time")
    files = max(FEWEST_FILES, count // rows_per_file)
    order = ["_place", "name_orig", "transaction_timestamp"]
    placed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_place").write.parquet(path)


ANY = object()


def look_up(spark: SparkSession, path: str, sender: str | None | object = ANY, since=None, until=None) -> DataFrame:
    """The rows of a sender (None: those without one) from ``since`` to ``until``, both included."""
    rows = spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)
    if sender is not ANY:
        rows = rows.where(F.col("name_orig").isNull() if sender is None else F.col("name_orig") == sender)
    if since is not None:
        rows = rows.where(F.col("transaction_timestamp") >= F.lit(str(since)).cast("timestamp_ntz"))
    if until is not None:
        rows = rows.where(F.col("transaction_timestamp") <= F.lit(str(until)).cast("timestamp_ntz"))
    return rows
