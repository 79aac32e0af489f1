import numpy as np
import pytest

from ledgerwatch.llm import whitening
from ledgerwatch.sources.tables import read_table


def plain(rows, components=4):
    """Everything from the whole covariance matrix, per vector id."""
    size = max(len(v) for _, v in rows)
    x = {i: np.floor(np.array(list(v) + [0.0] * (size - len(v))) * 256).astype(int) for i, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), [int(s) for s in fit.sum(0)]
    centred = fit - fit.mean(0)
    e, u = np.linalg.eigh(centred.T @ centred / n)
    e, u = e[::-1][:components], u[:, ::-1][:, :components]
    deviation = {i: sum((n * int(a) - s) ** 2 for a, s in zip(v, sums)) for i, v in x.items()}
    white = {i: (v - fit.mean(0)) @ u / np.sqrt(e) for i, v in x.items()}
    return n, deviation, white, e / np.trace(centred.T @ centred / n)


def check(found, rows):
    n, deviation, white, explained = plain(rows)
    assert len(found) == 4 * len(rows)
    signs = {}
    for r in found:
        c = r["component"] - 1
        want = white[r["vec_id"]][c]
        signs.setdefault(c, np.sign(want * r["whitened"]) if abs(want) > 1e-3 else None)
        signs[c] = signs[c] or np.sign(want * r["whitened"])
        assert (r["n"], r["deviation"]) == (n, deviation[r["vec_id"]])
        assert r["whitened"] * signs[c] == pytest.approx(want, abs=1e-7) and r["explained"] == pytest.approx(explained[c])
        assert r["identity_error"] < 1e-9


def test_equals_the_whole_covariance_matrix(spark, small_dir):
    table = read_table(spark, small_dir, "embeddings")
    rows = [(r["vec_id"], r["embedding"]) for r in table.select("vec_id", "embedding").collect()]
    check(whitening.whitened_components(table).collect(), rows)


def test_repeated_short_and_unusable_vectors(spark):
    r = np.random.default_rng(3)
    rows = [(i, (r.normal(size=6) * [9, 5, 3, 2, 1, 1]).tolist()) for i in range(60)]
    rows += [(i, rows[0][1]) for i in range(60, 90)] + [(90, [1.0, -2.0]), (91, []), (92, [-0.0] * 6)]
    bad = [(100, None), (101, [None] * 6), (102, [1.0, float("nan")]), (103, [float("inf")])]
    table = spark.createDataFrame([(*row, 1, "a") for row in rows + bad], "vec_id long, embedding array<double>, n int, x string")
    check(whitening.whitened_components(table).collect(), rows)


def test_few_or_equal_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 4.0])], "vec_id int, embedding array<float>")
    assert [(r["component"], abs(round(r["whitened"], 9))) for r in whitening.whitened_components(table).collect()] == [(1, 1.0)] * 3
    assert whitening.whitened_components(table.where("vec_id < 3")).count() == 0
    assert whitening.whitened_components(table.limit(0)).count() == 0


def test_packing_is_exact():
    x = np.array([[0, 127], [0, 128], [-129, 5], [70_000, 1], [2**40, -1]])
    assert sorted(whitening.unpack(whitening.pack(x), 2).tolist()) == sorted(x.tolist())
    assert len({*whitening.pack(np.repeat(x, 2, 0))}) == len(x)
