"""Laws the jobs promise, checked on the odd tables."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import incremental, quality, reports
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.operators.typing import parse_raw
from ledgerwatch.plans import raw_reports
from ledgerwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_twice_equals_merge_once(spark, odd):
    target = read_table(spark, odd, "fact_target")
    updates = score_transactions(parse_raw(read_table(spark, odd, "raw_transactions")).limit(500))
    once = incremental.merge_upsert(target, updates)
    assert _same(incremental.merge_upsert(once, updates), once)


def test_tiles_sum_to_rows_with_both_keys(spark, odd):
    fact = read_table(spark, odd, "fact_target")
    by_type = reports.risk_by_type(fact).agg(F.sum("count")).first()[0]
    by_hour = reports.risk_by_hour(fact).agg(F.sum("count")).first()[0]
    assert by_type == fact.where("type IS NOT NULL AND risk_level IS NOT NULL").count()
    assert by_hour == fact.where("hour_of_day IS NOT NULL AND risk_level IS NOT NULL").count()


def test_dedupe_keeps_every_load(spark, odd):
    raw = read_table(spark, odd, "raw_transactions")
    out = raw_reports.dedupe_raw_loads(spark, odd)
    assert out.agg(F.sum("load_count")).first()[0] == raw.count()
    assert out.select("raw_json").distinct().count() == out.count()


def test_decided_never_exceeds_fired(spark, odd):
    from ledgerwatch.operators.rule_audit import rule_signal_counts

    for r in rule_signal_counts(read_table(spark, odd, "fact_target")).collect():
        assert r.decided <= r.fired


def test_scoring_keeps_row_count(spark, odd):
    raw = read_table(spark, odd, "raw_transactions")
    assert score_transactions(parse_raw(raw)).count() == raw.count()


def test_quality_report_has_nine_rows(spark, odd):
    assert quality.quality_report(read_table(spark, odd, "fact_target")).count() == 9
