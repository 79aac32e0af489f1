"""Money followed through a ledger, against plain searches over small made-up rows."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import pytest

from ledgerwatch.operators import money_flow
from ledgerwatch.plans import ledger_reports
from ledgerwatch.schema import TYPED_SCHEMA
from ledgerwatch.sources.tables import read_table

OUT = ("TRANSFER", "CASH_OUT")


def made_up_ledger(seed, n=400):
    """Few accounts and amounts near 90% steps, so chains, ties and round trips are common."""
    r = random.Random(seed)
    names = ["C1", "C1", "C1", "C2", "C3", "C4", "C5", "M1", None]
    rows = []
    for i in range(n):
        step = r.randrange(60)
        amount = r.choice(["100.00", "90.00", "95.00", "89.99", "81.00", "0.00", "0.01", "100000000.00", "90000000.00"])
        money = [None if r.random() < 0.1 else Decimal(r.randrange(1000)) for _ in range(4)]
        rows.append((
            f"t{i:04d}", step, r.choice(["TRANSFER", "TRANSFER", "CASH_OUT", "CASH_IN", "transfer", None]), Decimal(amount), r.choice(names), money[0], money[1],
            r.choice(names), money[2], money[3], int(r.random() < 0.01), 0, datetime(2024, 1, 1) + timedelta(hours=step),
            None if r.random() < 0.2 else datetime(2025, 3, 3, r.randrange(3)),
        ))
    return rows


def trail(rows):
    rows = [r for r in rows if r["type"] in OUT and r["amount"] > 0 and r["name_orig"] and r["name_dest"]]
    steps = {r["transaction_id"]: 0 for r in rows if r["is_fraud"] == 1}
    newest = [r for r in rows if r["is_fraud"] == 1]
    while newest:
        found = []
        for a in newest:
            for b in rows:
                wait = b["transaction_timestamp"] - a["transaction_timestamp"]
                if b["transaction_id"] not in steps and b["name_orig"] == a["name_dest"] and timedelta(0) <= wait <= timedelta(hours=24) and a["amount"] * Decimal("0.9") <= b["amount"] <= a["amount"]:
                    steps[b["transaction_id"]] = steps[a["transaction_id"]] + 1
                    found.append(b)
        newest = found
    return steps


def closeness(rows):
    rows = [r for r in rows if r["type"] in OUT and r["name_orig"] and r["name_dest"] and r["name_orig"] != r["name_dest"]]
    accounts = {r[c] for r in rows for c in ("name_orig", "name_dest")}
    seeds = {r[c] for r in rows if r["is_fraud"] == 1 for c in ("name_orig", "name_dest")}
    start = {a: (a in seeds) / len(seeds) for a in accounts} if seeds else {}
    total = {a: sum(a in (r["name_orig"], r["name_dest"]) for r in rows) for a in accounts}
    rank = dict(start)
    for _ in range(10 if seeds else 0):
        new = {a: 0.15 * start[a] for a in accounts}
        for r in rows:
            for u, v in ((r["name_orig"], r["name_dest"]), (r["name_dest"], r["name_orig"])):
                new[v] += 0.85 * rank[u] / total[u]
        rank = new
    return rank, seeds


def check(ledger):
    rows = ledger.collect()
    found = money_flow.fraud_money_trail(ledger).collect()
    assert {r["transaction_id"]: r["steps"] for r in found} == trail(rows) and len({r["transaction_id"] for r in found}) == len(found)
    rank, seeds = closeness(rows)
    near = {r["account"]: r for r in money_flow.fraud_closeness(ledger).collect()}
    assert near.keys() == rank.keys() and {a for a, r in near.items() if r["is_seed"]} == seeds
    assert all(r["closeness"] == pytest.approx(rank[a], abs=1e-12) for a, r in near.items())


def test_trail_and_closeness_of_given_rows(spark, small_dir):
    check(read_table(spark, small_dir, "account_ledger"))


@pytest.mark.parametrize("seed", range(2))
def test_made_up_ledgers(spark, tmp_dir, seed):
    ledger = spark.createDataFrame(made_up_ledger(seed), TYPED_SCHEMA)
    check(ledger)
    ledger.write.parquet(f"{tmp_dir}/account_ledger.parquet")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW account_ledger AS SELECT * FROM read_parquet('{tmp_dir}/account_ledger.parquet/*.parquet')")
    for name, sql in ledger_reports.REFERENCE_SQL.items():
        got = sorted(map(tuple, getattr(ledger_reports, name)(spark, tmp_dir).collect()), key=repr)
        assert got == sorted(con.sql(sql).fetchall(), key=repr), name


def test_no_fraud_gives_no_rows(spark):
    ledger = spark.createDataFrame(made_up_ledger(5), TYPED_SCHEMA).where("is_fraud = 0")
    assert money_flow.fraud_closeness(ledger).count() == 0 and money_flow.fraud_money_trail(ledger).count() == 0
