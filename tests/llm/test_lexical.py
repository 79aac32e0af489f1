import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgerwatch.llm import lexical
from ledgerwatch.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, k=50):
    """Every document scored for every item."""
    counts = {i: Counter(split(t)) for i, t in docs}
    n_docs, total = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in counts.items():
            m = 50 + 50 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(split(text)) if t in c)
            if score > 0:
                found.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_given_documents(spark, small_dir):
    docs, items = read_table(spark, small_dir, "documents"), read_table(spark, small_dir, "benchmark")
    want = plain(docs.select("doc_id", "text").collect(), items.select("item_id", "text").distinct().collect())
    for rows in (20_000, 60):
        assert sorted(map(tuple, lexical.best_documents(docs, items, shard_rows=rows).collect())) == want


# Made-up texts; many are equal, so that scores tie.
@pytest.mark.parametrize("seed", range(3))
def test_few_words_and_many_ties(spark, monkeypatch, seed):
    monkeypatch.setattr(lexical, "QUERY_TEXT", 1)
    r = np.random.default_rng(seed)
    words = np.array(["Ab", "ab", "é", "É", "x1", "the", "the", "of", "日本", "q\x7fz", "_", "K"])
    texts = [None, "", " .,", "the " * 9000] + [" ".join(r.choice(words, r.integers(1, 9))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n int, score int")
    asked = [(1, "the ab É"), (2, "日本 K k"), (3, "unknown words"), (4, None), (5, "_"), (1, "the ab É")]
    items = spark.createDataFrame(asked, "item_id int, text string")
    got = sorted(map(tuple, lexical.best_documents(docs, items, k=7, shard_rows=150).collect()))
    assert got == plain(list(enumerate(texts)), sorted(set(asked[:3] + asked[4:5])), 7)
    assert lexical.best_documents(docs.limit(0), items).count() == 0 and lexical.best_documents(docs, items.limit(0)).count() == 0


def test_groups_are_passed_over_only_when_they_cannot_help():
    r = np.random.default_rng(1)
    sizes = r.integers(1, 9, 3000)
    found = np.concatenate([r.choice(40, s, replace=False) for s in sizes])
    shard = lexical.Shard(sizes, found, r.integers(1, 1000, len(found)) ** 2, 40)
    scored, exact = [], shard.scores
    shard.scores = lambda docs, query: scored.append(len(docs)) or exact(docs, query)
    queries = [r.choice(40, 5, replace=False) for _ in range(20)]
    for q, (docs, scores) in zip(queries, shard.search(queries, 10)):
        mark = np.isin(np.arange(40), q)
        every = exact(np.arange(3000), mark)
        order = np.lexsort((np.arange(3000), -every))[:10]
        assert docs.tolist() == order.tolist() and scores.tolist() == every[order].tolist()
    assert sum(scored) < 20 * 1500
