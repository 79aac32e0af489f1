"""Continuous scoring over many shuffled micro-batches equals a full build after each."""

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwatch.functions.timefn import iso_timestamp
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.operators.typing import parse_raw
from ledgerwatch.streaming import scoring, sender_days
from ledgerwatch.streaming.sender_days import needed_units
from tests.helpers import typed_rows


def _events(typed, *extra):
    """Typed rows as raw events."""
    event = F.struct(
        "transaction_id", "step", "type", "amount", "name_orig", "old_balance_orig", "new_balance_orig",
        "name_dest", "old_balance_dest", "new_balance_dest", "is_fraud", "is_flagged_fraud",
        iso_timestamp("transaction_timestamp").alias("timestamp"), iso_timestamp("ingested_at").alias("ingested_at"),
    )
    return typed.select(F.to_json(event).alias("raw_json"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"), *extra)


def _raw(spark, seed=5, n=1200):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sender = "HOT" if rnd.random() < 0.35 else rnd.choice([None, "A", "B", "C"])
        step = rnd.choice([None] + list(range(30)))
        rows.append(
            dict(
                transaction_id=f"id{i % 1100}",
                step=step,
                type=rnd.choice(["TRANSFER", "CASH_OUT", "PAYMENT", "CASH_IN", None]),
                amount=rnd.choice([None, Decimal(rnd.randint(1, 900000)) / 100]),
                name_orig=sender,
                old_balance_orig=Decimal(rnd.randint(0, 5000)),
                new_balance_orig=rnd.choice([None, Decimal(0), Decimal(rnd.randint(0, 5000))]),
                is_fraud=rnd.choice([0, 0, 0, 1, None]),
                is_flagged_fraud=0,
                transaction_timestamp=None if step is None else datetime(2024, 1, 1) + timedelta(hours=step),
                ingested_at=datetime(2025, 3, 3) + timedelta(seconds=rnd.randint(0, 400)),
            )
        )
    typed = typed_rows(spark, rows)
    # Batches arrive in random order, so later batches often carry earlier times.
    return _events(typed, (F.xxhash64("transaction_id", "amount", "step") % 6).alias("batch"))


def test_every_batch_matches_a_full_build(spark, tmp_dir):
    raw = _raw(spark)
    table = os.path.join(tmp_dir, "fact")
    loaded = None
    for b, k in enumerate([3, 0, 5, 1, 4, 2]):
        batch = raw.where(F.abs(F.col("batch")) == k).drop("batch")
        scoring.apply_batch(spark, batch, b, table)
        loaded = batch if loaded is None else loaded.unionByName(batch)
        full = score_transactions(parse_raw(loaded))
        got = scoring.read_scored_table(spark, table)
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0, f"batch {b}"


def test_a_batch_of_one_day_reads_only_the_days_it_needs(spark, tmp_dir):
    """Two senders over ten days, twelve rows a day; new rows of the last day need that day and the one before."""
    def rows(days, senders):
        return [
            dict(
                transaction_id=f"{s}-{d}-{h}", step=24 * d + h, type="TRANSFER", amount=Decimal(h + 1), name_orig=s,
                is_fraud=0, transaction_timestamp=datetime(2024, 1, 1) + timedelta(hours=24 * d + h),
                ingested_at=datetime(2025, 3, 3) + timedelta(hours=24 * d + h),
            )
            for d in days for s in senders for h in range(12)
        ]

    table = os.path.join(tmp_dir, "fact")
    first, last = typed_rows(spark, rows(range(9), "AB")), typed_rows(spark, rows([9], "A"))
    scoring.apply_batch(spark, _events(first), 0, table)
    days = {u[2] for u in needed_units(spark, table, last, 1)}
    assert days == {"2024-01-09"}
    scoring.apply_batch(spark, _events(last), 1, table)
    late = typed_rows(spark, rows([4], "B"))
    assert {u[2] for u in needed_units(spark, table, late, 2)} == {f"2024-01-0{d}" for d in range(4, 10)}
    got, full = scoring.read_scored_table(spark, table), score_transactions(first.unionByName(last))
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_a_batch_reads_its_stored_rows_once_for_scoring(spark, tmp_dir, monkeypatch):
    """Rescoring and the level counts use one copy of the rows that the batch changes or needs."""
    table, counts = os.path.join(tmp_dir, "fact"), os.path.join(tmp_dir, "counts")
    raw = _raw(spark, n=300)
    first, second = raw.where("batch >= 0").drop("batch"), raw.where("batch < 0").drop("batch")
    scoring.apply_batch(spark, first, 0, table, counts)
    reads, store = {}, scoring.materialize

    def stored(df, session, label, made=None):
        reads[label] = any("/fact/" in f for f in df.inputFiles())
        return store(df, session, label, made)

    monkeypatch.setattr(scoring, "materialize", stored)
    scoring.apply_batch(spark, second, 1, table, counts)
    assert not reads["stream-rescored"] and reads["stream-needed"]
    levels = score_transactions(parse_raw(first.unionByName(second))).groupBy("risk_level").count()
    assert sorted(map(tuple, scoring.read_level_counts(spark, counts).collect())) == sorted(map(tuple, levels.collect()))


def test_the_list_of_senders_is_read_once_to_find_days(spark, tmp_dir, monkeypatch):
    """Senders and days may be NULL, and a day may lie in several units."""
    table = os.path.join(tmp_dir, "fact")
    start = datetime(2024, 1, 1)

    def row(i, day, sender, kind="TRANSFER"):
        return dict(
            transaction_id=f"t{i}", type=kind, amount=Decimal(5), name_orig=sender, is_fraud=0, ingested_at=start,
            transaction_timestamp=None if day is None else start + timedelta(days=day, hours=5),
        )

    # Sender NULL: five rows on each of four days, in two types, and one without a time; A: one row a day before those.
    rows = [row(f"{d}-{i}", d, None, "TRANSFER" if i % 2 else "PAYMENT") for d in range(10, 14) for i in range(5)]
    rows += [row("none", None, None), *[row(f"a{d}", d, "A") for d in range(5)]]
    scoring.apply_batch(spark, _events(typed_rows(spark, rows)), 0, table)
    plans, units = [], sender_days.touched_units

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return units(df)

    monkeypatch.setattr(sender_days, "touched_units", noted)
    found = needed_units(spark, table, typed_rows(spark, [row("new", 14, None)]), 1)
    days = [(kind, f"2024-01-{d}") for d in (13, 14) for kind in ("PAYMENT", "TRANSFER")]
    assert found == {(kind, "0", day) for kind, day in [*days, ("TRANSFER", None)]}
    assert [p.count("FileScan parquet") for p in plans] == [1, 1]
