"""Quality tests with injected violations; graph components against union-find."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwatch.operators import graph, quality, reports
from ledgerwatch.operators.scoring import score_transactions
from tests.helpers import sender_case, typed_rows


def _fact(spark):
    rows = sender_case([10, 20, 30, 40], [0, 1, 2, 3], "TRANSFER")
    return score_transactions(typed_rows(spark, rows))


def test_clean_table_passes_all_nine(spark):
    report = quality.quality_report(_fact(spark)).collect()
    assert len(report) == 9 and all(r.passed for r in report)


def test_each_check_fails_once_on_injected_rows(spark):
    fact = _fact(spark)
    first = fact.limit(1)
    # Made-up bad rows for the test: a repeated id, one NULL per checked
    # column, and one out-of-domain value per checked domain.
    bad = [
        first,
        first.withColumn("transaction_id", F.lit(None).cast("string")),
        first.withColumn("transaction_id", F.lit("n1")).withColumn("type", F.lit(None).cast("string")),
        first.withColumn("transaction_id", F.lit("n2")).withColumn("amount", F.lit(None).cast("decimal(18,2)")),
        first.withColumn("transaction_id", F.lit("n3")).withColumn("is_fraud", F.lit(None).cast("int")),
        first.withColumn("transaction_id", F.lit("n4")).withColumn("risk_level", F.lit(None).cast("string")),
        first.withColumn("transaction_id", F.lit("n5")).withColumn("type", F.lit("WIRE")),
        first.withColumn("transaction_id", F.lit("n6")).withColumn("is_fraud", F.lit(2)),
        first.withColumn("transaction_id", F.lit("n7")).withColumn("risk_level", F.lit("UNKNOWN")),
    ]
    dirty = fact
    for b in bad:
        dirty = dirty.unionByName(b)
    report = {(r.test, r.column): r.failures for r in quality.quality_report(dirty).collect()}
    assert set(report.values()) == {1} and len(report) == 9
    values = {(r.column, r.value): r.rows for r in quality.check_accepted_values(dirty).collect()}
    assert values == {("type", "WIRE"): 1, ("is_fraud", "2"): 1, ("risk_level", "UNKNOWN"): 1}


def test_negative_amount_passes(spark):
    fact = _fact(spark).withColumn("amount", F.lit(Decimal("-5")).cast("decimal(18,2)"))
    assert all(r.passed for r in quality.quality_report(fact).collect())


def test_empty_table_gives_zero_kpis(spark):
    row = reports.kpi_summary(_fact(spark).where(F.lit(False))).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0.0, 0, 0)]


def test_null_type_counted_in_total_but_not_in_tile(spark):
    fact = _fact(spark).withColumn("type", F.lit(None).cast("string"))
    assert reports.kpi_summary(fact).first().total_transactions == 4
    assert reports.risk_by_type(fact).count() == 0


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    names = [f"C{i:03d}" for i in range(300)]
    # A long chain, a hub with many spokes, random pairs and a self-loop.
    pairs = [(names[i], names[i + 1]) for i in range(60)]
    pairs += [("C299", names[i]) for i in range(100, 160)]
    pairs += [(rnd.choice(names), rnd.choice(names)) for _ in range(80)]
    pairs += [("C250", "C250")]
    edges = spark.createDataFrame(pairs, "a string, b string")
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    got = {r.account: (r.component, r.component_size) for r in graph.connected_components(edges).collect()}
    assert got == _union_find(pairs)
