"""Sender histories, stored summaries, look-ups and alert reports over small made-up rows."""

import glob
import os
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerwatch.operators import sender_history, trailing
from ledgerwatch.plans import alerts, maintenance
from ledgerwatch.schema import FACT_SCHEMA
from ledgerwatch.sources import lookup
from ledgerwatch.sources.tables import read_table, table_version, write_fact

from .helpers import as_sorted, sender_case, typed_rows


def plain_shifts(amounts):
    """(first row, last row, peak) of each rise that reaches 5, row by row."""
    mean = sum(amounts) / len(amounts)
    found, score, first, peak = [], 0, 0, 0
    for i, a in enumerate([*amounts, None], 1):
        new = 0 if a is None else score + 1 if a > mean else max(score - 1, 0)
        if score and not new and peak >= 5:
            found.append((first, i - 1, peak))
        if new and not score:
            first, peak = i, 0
        score, peak = new, max(peak, new)
    return found


@pytest.mark.parametrize("chunk_rows", [7, 40, 100_000])
def test_spending_shifts_equal_a_row_by_row_score(spark, chunk_rows):
    r, rows, want = random.Random(chunk_rows), [], {}
    for s in range(6):
        level = [r.choice([1, 9]) for _ in range(12)]
        amounts = [max(1, level[i // 10] + r.randint(-2, 2)) for i in range(120)]
        steps = sorted(r.randrange(50) for _ in amounts)
        rows += sender_case(amounts, steps, sender=f"C{s}")
        want[f"C{s}"] = plain_shifts(amounts)
    rows += sender_case([5], [1], sender=None)
    got = {}
    for x in sender_history.spending_shifts(typed_rows(spark, rows), chunk_rows=chunk_rows).orderBy("name_orig", "first_row").collect():
        got.setdefault(x["name_orig"], []).append((x["first_row"], x["last_row"], x["peak"]))
    assert got == {k: v for k, v in want.items() if v} and got


def test_sessions_end_after_more_than_three_hours(spark):
    rows = typed_rows(spark, sender_case([1, 2, 3, 4, 5], [0, 3, 3, 7, 10], type_="TRANSFER", old=5, new=0))
    found = [(r["txns"], r["receivers"], r["outbound_amount"], r["drains"]) for r in sender_history.sender_sessions(rows).orderBy("started_at").collect()]
    assert found == [(3, 1, Decimal("6.00"), 3), (2, 1, Decimal("9.00"), 2)]


def test_trailing_summary_is_near_exact_and_redoes_only_changed_days(spark, small_dir, tmp_dir):
    fact = read_table(spark, small_dir, "fact_target")
    path = f"{tmp_dir}/days"
    trailing.store_summaries(fact, path)
    rows = [(r["transaction_date"], r["name_orig"], r["amount"]) for r in fact.select("transaction_date", "name_orig", "amount").collect() if r["transaction_date"]]

    def check(found, rows):
        assert {(r["day"], r["span"]) for r in found} == {(d, s) for d in {x[0] for x in rows} for s in (1, 7, 28)}
        for r in found:
            own = [x for x in rows if r["day"] - timedelta(days=r["span"] - 1) <= x[0] <= r["day"]]
            senders, amounts = len({x[1] for x in own} - {None}), sorted(x[2] for x in own if x[2] is not None)
            assert r["txns"] == len(own) and abs(r["senders"] - senders) <= max(0.05 * senders, 1)
            for q, got in ((0.5, r["median_amount"]), (0.99, r["p99_amount"])):
                ranks = [i for i, a in enumerate(amounts, 1) if a == got]
                assert min(abs(i - -(-len(amounts) * q // 1)) for i in ranks) <= 0.01 * len(amounts)

    check(trailing.trailing_summary(spark, path).collect(), rows)
    gone, before = date(2024, 1, 5), {f: os.path.getmtime(f) for f in glob.glob(f"{path}/day=*/*.parquet")}
    trailing.store_summaries(fact.where(f"transaction_date <> '{gone}'"), path, [gone])
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/day=*/*.parquet")}
    assert {f for f in before.items() ^ after.items()} and all(f"day={gone}" in f for f, _ in before.items() ^ after.items())
    check(trailing.trailing_summary(spark, path).collect(), [x for x in rows if x[0] != gone])


def test_lookups_are_right_and_skip_most_files(spark, data_root, tmp_dir):
    fact = read_table(spark, os.path.join(data_root, "sf0.01"), "fact_target")
    path = f"{tmp_dir}/lookup"
    lookup.write_lookup_table(fact, path, rows_per_file=100)
    busy, since, until = "C2000000017", datetime(2024, 1, 9), datetime(2024, 1, 10)
    period = f"transaction_timestamp between '{since}' and '{until}'"
    for args, where in (((busy,), f"name_orig = '{busy}'"), ((None,), "name_orig is null"), ((lookup.ANY, since, until), period), ((busy, since, until), f"name_orig = '{busy}' and {period}")):
        got, want = lookup.look_up(spark, path, *args), fact.where(where)
        assert as_sorted(got.collect()) == as_sorted(want.select(*got.columns).collect())
    ranges = []
    for f in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(f).metadata
        stats = {meta.schema.column(i).name: meta.row_group(0).column(i).statistics for i in range(meta.num_columns)} if meta.num_row_groups else {}
        if stats and stats["name_orig"].has_min_max:
            ranges.append((stats["name_orig"].min, stats["name_orig"].max, stats["transaction_timestamp"].min, stats["transaction_timestamp"].max))
    one = fact.where(f"name_orig is not null and name_orig not like 'C20000%'").first()["name_orig"]
    assert sum(a <= one <= b for a, b, _, _ in ranges) < 0.35 * len(ranges)
    assert sum(c <= until and d >= since for _, _, c, d in ranges) < 0.5 * len(ranges)
    assert sum(a <= busy <= b for a, b, _, _ in ranges) > 1


def fact_rows(spark, *rows):
    names = FACT_SCHEMA.fieldNames()
    full = [{"transaction_id": i, "type": t, "is_fraud": 0, "risk_level": level, "transaction_date": date(2024, 1, d)} for i, t, level, d in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], FACT_SCHEMA)


def test_each_alert_change_is_reported_once(spark, tmp_dir):
    table, report = f"{tmp_dir}/fact", f"{tmp_dir}/report"
    write_fact(fact_rows(spark, ("a", "DEBIT", "LOW", 1), ("b", "DEBIT", "SUSPICIOUS_SPIKE", 1), ("c", "DEBIT", "SUSPICIOUS_DRAIN", 2), ("d", "TRANSFER", "LOW", 3), ("d", "DEBIT", "SUSPICIOUS_DRAIN", 4)), table)
    assert alerts.report_changes(spark, table, report).count() == 0
    new = fact_rows(spark, ("a", "DEBIT", "CONFIRMED_FRAUD", 1), ("b", "DEBIT", "FLAGGED", 1), ("c", "DEBIT", "SUSPICIOUS_SPIKE", 2), ("e", "DEBIT", "SUSPICIOUS_SPIKE", 2), ("f", "DEBIT", "LOW", 2))
    maintenance.merge_into_table(spark, table, new)
    want = [("a", "opened", "LOW", "CONFIRMED_FRAUD"), ("b", "closed", "SUSPICIOUS_SPIKE", "FLAGGED"), ("c", "moved", "SUSPICIOUS_DRAIN", "SUSPICIOUS_SPIKE"), ("e", "opened", None, "SUSPICIOUS_SPIKE")]
    for _ in range(2):  # a repeated run adds nothing
        assert as_sorted(alerts.report_changes(spark, table, report).collect()) == as_sorted(want)
    assert table_version(spark, table) == 2
