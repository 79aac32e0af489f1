"""The skew-safe sender features against the textbook per-sender windows."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwatch.functions.timefn import epoch_micros
from ledgerwatch.operators.features import (
    CHUNK_KEY, SENDER_ORDER, add_previous_value, add_sender_features, with_chunks,
)
from ledgerwatch.operators.typing import parse_raw
from ledgerwatch.sources.tables import read_table
from tests.helpers import typed_rows


def _naive(df):
    order = [F.col(c).asc_nulls_last() for c in SENDER_ORDER]
    rows = Window.partitionBy("name_orig").orderBy(*order).rowsBetween(-9, 0)
    hour = Window.partitionBy("name_orig").orderBy(epoch_micros("transaction_timestamp")).rangeBetween(
        -3_600_000_000, 0
    )
    return df.select(
        "*",
        F.avg("amount").over(rows).cast("decimal(22,6)").alias("avg_last_10_txns"),
        F.count("transaction_id").over(hour).alias("txn_count_last_hour"),
    )


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_textbook_windows_on_tables(spark, data_root, folder):
    typed = parse_raw(read_table(spark, f"{data_root}/{folder}", "raw_transactions"))
    assert _same(add_sender_features(typed), _naive(typed))


def _random_rows(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot sender holds about a third of the rows.
        sender = "HOT" if rnd.random() < 0.33 else rnd.choice([None, "A", "B", "C", "D"])
        step = rnd.choice([None] + list(range(40)))
        rows.append(
            dict(
                transaction_id=rnd.choice([None, f"id{rnd.randint(0, 2500)}"]),
                amount=rnd.choice([None, Decimal(rnd.randint(-500, 90000)) / 100]),
                new_balance_orig=rnd.choice([None, Decimal(rnd.randint(0, 900)) / 10]),
                name_orig=sender,
                transaction_timestamp=None if step is None else datetime(2024, 1, 1) + timedelta(hours=step),
                ingested_at=rnd.choice([None, datetime(2025, 3, 3) + timedelta(seconds=rnd.randint(0, 50))]),
            )
        )
    return rows


@pytest.mark.parametrize("chunk_rows", [7, 150, 100_000])
def test_previous_value_matches_lag(spark, chunk_rows):
    df = typed_rows(spark, _random_rows(11))
    order = Window.partitionBy("name_orig").orderBy(*[F.col(c).asc_nulls_last() for c in SENDER_ORDER])
    want = df.select("*", F.lag("new_balance_orig").over(order).alias("prev"))
    got = add_previous_value(df, "new_balance_orig", "prev", chunk_rows=chunk_rows)
    assert _same(got, want)


@pytest.mark.parametrize("chunk_rows", [7, 150, 100_000])
@pytest.mark.parametrize("one_ingest_time", [False, True])
def test_matches_textbook_windows_on_random_rows(spark, chunk_rows, one_ingest_time):
    df = typed_rows(spark, _random_rows())
    if one_ingest_time:
        df = df.withColumn("ingested_at", F.when(F.col("ingested_at").isNotNull(), F.lit(datetime(2025, 3, 3)).cast("timestamp_ntz")))
    assert _same(add_sender_features(df, chunk_rows=chunk_rows), _naive(df))


def test_few_rows_of_the_busiest_sender_cross_a_cut(spark, data_root):
    typed = parse_raw(read_table(spark, f"{data_root}/sf0.1", "raw_transactions"))
    busiest = typed.groupBy("name_orig").count().orderBy(F.desc("count")).first()
    chunks = with_chunks(typed, 500).where(F.col("name_orig") == busiest["name_orig"]).groupBy(*CHUNK_KEY).count()
    sizes = [r["count"] for r in chunks.collect()]
    assert sum(sizes) == busiest["count"] and max(sizes) < 1500
    assert sum(min(n, 9) for n in sizes) < 0.05 * busiest["count"]
