"""Per-sender behavioural features that stay balanced under sender skew.

A sender's history is a time series ordered by transaction time, then ingest
time, then id.  The textbook plan, a window partitioned by sender, sorts each
sender's whole history in one task; a sender that owns a third of all rows
then owns a third of the work.  Here a small table of row counts per sender
and transaction time cuts each long history into consecutive chunks of about
``chunk_rows`` rows, and the rows are windowed per chunk.  A single time with
more rows than that is cut further by ingest time, or by the first characters
of the id when all its rows share one ingest time.

What crosses a cut is small:

* the rolling average needs the last ``n - 1`` rows before a chunk (the
  "tails"), so about ``n - 1`` in ``chunk_rows`` rows of a long history;
  a history that fits one chunk has none;
* the hourly velocity is a range sum over the counts per time.

Transaction times are whole hours, so the count table has at most one row per
sender and hour, however many rows a sender has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import epoch_micros

# NULL senders and NULL times each form their own group, encoded as a flag plus
# a non-null value so that the keys work in plain equi-joins.
_S_NULL, _S_KEY, _T_NULL, _T_KEY = "_s_null", "_s_key", "_t_null", "_t_key"
SENDER_KEY = [_S_NULL, _S_KEY]
TIME_KEY = [*SENDER_KEY, _T_NULL, _T_KEY]
# A chunk's place in its sender's order: by range of times, then by ingest time, then by id.
CHUNK_PLACE = ["_range", "_piece", "_prefix"]
CHUNK_KEY = [*SENDER_KEY, *CHUNK_PLACE]
CHUNK_ROWS = 100_000
_HOUR_MICROS = 3_600_000_000

# After transaction time, ingest time and id, ties are broken on the other
# event columns, so that rows tied on the three keys but not identical always
# take the same order and reruns give the same result.
TIE_BREAKERS = (
    "step", "type", "amount", "old_balance_orig", "new_balance_orig", "name_dest",
    "old_balance_dest", "new_balance_dest", "is_fraud", "is_flagged_fraud",
)
SENDER_ORDER = ("transaction_timestamp", "ingested_at", "transaction_id", *TIE_BREAKERS)


def with_chunks(df: DataFrame, chunk_rows: int = CHUNK_ROWS, horizon_hours: int = 1) -> DataFrame:
    """Add each row's chunk (``CHUNK_KEY``), whether its sender has several (``_split``) and its ``_velocity``."""
    keyed = df.select(
        "*",
        F.col("name_orig").isNull().alias(_S_NULL),
        F.coalesce(F.col("name_orig"), F.lit("")).alias(_S_KEY),
        F.col("transaction_timestamp").isNull().alias(_T_NULL),
        F.coalesce(epoch_micros("transaction_timestamp"), F.lit(0)).alias(_T_KEY),
    )
    ingest = epoch_micros("ingested_at")
    counts = keyed.groupBy(*TIME_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("transaction_id").alias("_ids"),
        F.min(ingest).alias("_first_ingest"),
        F.max(ingest).alias("_last_ingest"),
    )
    sender = Window.partitionBy(*SENDER_KEY)
    earlier = sender.orderBy(_T_NULL, _T_KEY).rowsBetween(Window.unboundedPreceding, -1)
    # NULL times are a partition of their own, so they count only themselves.
    horizon = (
        Window.partitionBy(*SENDER_KEY, _T_NULL)
        .orderBy(_T_KEY)
        .rangeBetween(-horizon_hours * _HOUR_MICROS, 0)
    )
    times = counts.select(
        *TIME_KEY,
        F.sum("_ids").over(horizon).alias("_velocity"),
        (F.sum("_rows").over(sender) > chunk_rows).alias("_split"),
        F.coalesce(F.floor(F.sum("_rows").over(earlier) / chunk_rows), F.lit(0)).alias("_range"),
        F.ceil(F.col("_rows") / chunk_rows).alias("_pieces"),
        "_first_ingest",
        "_last_ingest",
    )
    span = F.col("_last_ingest") - F.col("_first_ingest") + 1
    piece = F.floor((ingest - F.col("_first_ingest")) / span * F.col("_pieces"))
    one_ingest = F.col("_first_ingest").eqNullSafe(F.col("_last_ingest"))
    prefix = F.coalesce(F.concat(F.lit("0"), F.substring("transaction_id", 1, 2)), F.lit("1"))  # NULL ids come last
    crowded = F.col("_pieces") > 1
    return keyed.join(times, TIME_KEY).select(
        *df.columns, *SENDER_KEY, "_velocity", "_split", "_range",
        F.when(crowded, F.coalesce(piece, F.col("_pieces") + 1, F.lit(0))).otherwise(F.lit(0)).alias("_piece"),
        F.when(crowded & one_ingest, prefix).otherwise(F.lit("")).alias("_prefix"),
    )


def _within_chunk_order(df: DataFrame, ties: tuple[str, ...] = ()) -> list[Column]:
    # Rows that still tie after SENDER_ORDER and ``ties`` are interchangeable, so
    # ordering by the rest changes nothing; it makes the tails read the same
    # columns as the rows do, so both share one shuffle instead of two.
    return [F.col(c).asc_nulls_last() for c in dict.fromkeys((*SENDER_ORDER, *ties, *df.columns, "_velocity", "_split"))]


def add_sender_features(df: DataFrame, window_rows: int = 10, horizon_hours: int = 1,
                        chunk_rows: int = CHUNK_ROWS, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``avg_last_10_txns`` and ``txn_count_last_hour`` to typed rows.

    ``avg_last_10_txns``: mean of the non-null amounts of the row and up to
    ``window_rows - 1`` rows directly before it in the sender's order
    (transaction_timestamp, ingested_at, transaction_id, then the other event
    columns, NULLs last), exact,
    rounded half-up to 6 places; NULL when every amount in the frame is NULL.

    ``txn_count_last_hour``: rows of the same sender with a non-null id whose
    time lies in the closed range [t - horizon, t], every tie at t included.
    Rows with a NULL time count the sender's NULL-time rows.

    One output row per input row; the result does not depend on row order or
    partitioning, because rows fully tied on the ordering keys are
    interchangeable; ``ties`` names more columns to order them by.
    """
    n = window_rows
    chunk = Window.partitionBy(*CHUNK_KEY)
    ordered = chunk.orderBy(*_within_chunk_order(df, ties))
    frame = ordered.rowsBetween(-(n - 1), Window.currentRow)
    rows = with_chunks(df, chunk_rows, horizon_hours).select(
        "*",
        F.row_number().over(ordered).alias("_rn"),
        F.count(F.lit(1)).over(chunk).alias("_n"),
        F.sum("amount").over(frame).alias("_lsum"),
        F.count("amount").over(frame).alias("_lcnt"),
    )
    carried_in = chunk_tails(rows, n - 1).select(
        *CHUNK_KEY,
        "_place",
        F.collect_list(F.struct(F.col("amount").alias("a"))).over(
            Window.partitionBy(*SENDER_KEY).orderBy(*CHUNK_PLACE, "_rn").rowsBetween(-(n - 1), -1)
        ).alias("_carry"),
    ).where("_place = 1").drop("_place")

    need = F.greatest(F.lit(n) - F.col("_rn"), F.lit(0))
    carried = F.slice(
        F.col("_carry"), F.greatest(F.size("_carry") - need + F.lit(1), F.lit(1)), need
    )
    carry_sum = F.aggregate(
        carried,
        F.lit(0).cast("decimal(28,2)"),
        lambda acc, x: (acc + F.coalesce(x["a"], F.lit(0))).cast("decimal(28,2)"),
    )
    carry_cnt = F.aggregate(
        carried, F.lit(0).cast("bigint"), lambda acc, x: acc + F.when(x["a"].isNull(), 0).otherwise(1)
    )
    no_money = F.lit(0).cast("decimal(28,2)")
    total = F.coalesce(F.col("_lsum"), no_money) + F.coalesce(carry_sum, no_money)
    cnt = F.col("_lcnt") + F.coalesce(carry_cnt, F.lit(0))
    avg = F.when(cnt > 0, (total / cnt).cast("decimal(22,6)"))

    return rows.join(carried_in, on=CHUNK_KEY, how="left").select(
        *df.columns,
        avg.alias("avg_last_10_txns"),
        F.col("_velocity").cast("bigint").alias("txn_count_last_hour"),
    )


def chunk_tails(rows: DataFrame, size: int) -> DataFrame:
    """The last ``size`` rows of each chunk of the senders that have several, numbered from 1 in ``_place``."""
    place = F.col("_rn") - F.greatest(F.col("_n") - size, F.lit(0))
    return rows.where(F.col("_split") & (place > 0)).withColumn("_place", place)


def add_previous_value(df: DataFrame, col: str, name: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``name``: the value of ``col`` on the sender's previous row.

    Previous means directly before in the sender's order (as for the rolling
    mean); NULL on a sender's first row.  Inside a chunk it is a lag; a
    chunk's first row takes the last row of the sender's previous chunk, found
    by a window over one row per chunk.
    """
    chunk = Window.partitionBy(*CHUNK_KEY)
    ordered = chunk.orderBy(*_within_chunk_order(df))
    rows = with_chunks(df, chunk_rows).select(
        "*",
        F.row_number().over(ordered).alias("_rn"),
        F.count(F.lit(1)).over(chunk).alias("_n"),
        F.lag(col).over(ordered).alias("_lag"),
    )
    by_chunk = Window.partitionBy(*SENDER_KEY).orderBy(*CHUNK_PLACE)
    before = chunk_tails(rows, 1).select(*CHUNK_KEY, F.lag(col).over(by_chunk).alias("_before"))
    previous = F.when(F.col("_rn") == 1, F.col("_before")).otherwise(F.col("_lag"))
    return rows.join(before, on=CHUNK_KEY, how="left").select(*df.columns, previous.alias(name))
