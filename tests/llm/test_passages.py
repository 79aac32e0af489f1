import hashlib
import random
import re

import numpy as np
import pytest

from ledgerwatch.llm import passages
from ledgerwatch.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, words):
    """Per doc_id what stays, by looking every window up in every smaller document."""
    texts = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - words + 1):
            first.setdefault(tuple(texts[i][p : p + words]), i)
    out = {}
    for i, t in texts.items():
        gone = [False] * len(t)
        for p in range(len(t) - words + 1):
            if first[tuple(t[p : p + words])] < i:
                gone[p : p + words] = [True] * words
        kept = " ".join(w for w, g in zip(t, gone) if not g)
        out[i] = (len(t), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_up_texts(seed, n=120):
    """Texts of few words, so short windows repeat by chance, with shared passages of many lengths."""
    r = random.Random(seed)
    shared = [[r.choice("abcdefgh") * r.randint(1, 3) for _ in range(k)] for k in (9, 10, 11, 25, 60, 200)]
    texts = [None, "", " \t\n", "one", "é è " * 40, "é è " * 40, "x" * 50_000, "the\x00 the " * 30]
    for _ in range(n):
        t = []
        for _ in range(r.randint(0, 5)):
            t += r.choice(shared) if r.random() < 0.5 else [r.choice("abcdefgh") * r.randint(1, 3) for _ in range(r.randint(0, 30))]
        texts.append(r.choice([" ", "\n", "  ", "\t"]).join(t))
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words,shortest", [(10, 20), (10, 3), (25, 3), (50, 20)])
def test_equals_looking_every_window_up(spark, monkeypatch, words, shortest):
    monkeypatch.setattr(passages, "lengths", lambda w, f=passages.lengths: f(w, shortest))
    rows = made_up_texts(words)
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, number string, part int")
    got = {r["doc_id"]: tuple(r)[1:] for r in passages.kept_words(table, words).collect()}
    assert got == plain(rows, words)


def test_given_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in passages.kept_words(docs).collect()}
    assert got == plain(rows, 50) and sum(n for _, n, _ in got.values()) > 0


def test_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (3, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages.kept_words(rows).collect()) == [(0, 0), (1, 0), (1, 0), (2, 60), (3, 0)]
    assert passages.kept_words(rows.limit(0)).count() == 0


def test_lengths_double_and_smallest_values_slide():
    assert passages.lengths(50) == [25, 50] and passages.lengths(200) == [25, 50, 100, 200] and passages.lengths(7) == [7]
    x = np.random.default_rng(1).integers(0, 99, 40).astype(np.uint64)
    for width in (1, 2, 3, 8, 13, 40):
        assert passages.smallest_in_each(x, width).tolist() == [min(x[i : i + width]) for i in range(41 - width)]
