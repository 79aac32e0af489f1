"""Jobs without exact SQL: sketch error bounds, file order and held-out accuracy."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import classifier
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.operators.typing import parse_raw
from ledgerwatch.plans import fact_reports, raw_reports
from ledgerwatch.sources.tables import materialize, read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_percentiles_within_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.type: r for r in fact_reports.amount_percentiles_by_type(spark, d).collect()}
    fact = read_table(spark, d, "fact_target").where("type IS NOT NULL AND amount IS NOT NULL")
    amounts = {}
    for r in fact.select("type", "amount").collect():
        amounts.setdefault(r.type, []).append(r.amount)
    assert set(got) == set(amounts)
    for t, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[t].rows == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            lo, hi = max(1, math.floor(exact_rank - 0.01 * n)), min(n, math.ceil(exact_rank + 0.01 * n))
            assert got[t][col] in values[lo - 1: hi]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_accounts_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.type: (r.senders, r.receivers) for r in raw_reports.approx_distinct_senders(spark, d).collect()}
    typed = parse_raw(read_table(spark, d, "raw_transactions"))
    exact = {r.type: (r.s, r.r) for r in typed.groupBy("type").agg(
        F.count_distinct("name_orig").alias("s"), F.count_distinct("name_dest").alias("r")).collect()
        if r.type is not None}
    total = typed.agg(F.count_distinct("name_orig"), F.count_distinct("name_dest")).first()
    exact[None] = (total[0], total[1])
    assert set(got) == set(exact)
    for t, (s, r) in exact.items():
        assert abs(got[t][0] - s) <= 0.05 * s and abs(got[t][1] - r) <= 0.05 * r


def test_top_destinations_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.name_dest: r.est_rows for r in raw_reports.approx_top_destinations(spark, d).collect()}
    transfers = parse_raw(read_table(spark, d, "raw_transactions")).where(
        "type = 'TRANSFER' AND name_dest IS NOT NULL")
    n = transfers.count()
    exact = {r.name_dest: r["count"] for r in transfers.groupBy("name_dest").count().collect()}
    for dest, c in exact.items():
        if c >= 0.01 * n:
            assert dest in got
        if c < 0.009 * n:
            assert dest not in got
    for dest, est in got.items():
        assert abs(est - exact[dest]) <= 0.001 * n


def test_classifier_beats_chance_on_held_out_rows(spark, data_root):
    typed = parse_raw(read_table(spark, f"{data_root}/sf0.01", "raw_transactions"))
    scored = materialize(score_transactions(typed), spark, "scored")
    scores, auc = classifier.train_and_score(scored)
    assert scores.count() == scored.count()
    assert scores.where("fraud_probability < 0 OR fraud_probability > 1").count() == 0
    assert auc > 0.8
