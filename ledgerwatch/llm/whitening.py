"""Whitening of embeddings by their strongest principal components.

The covariance matrix is never built.  Each pass over the distinct vectors
multiplies it with a narrow block: every task adds up its own share of
X'(X Q), X being centred, and Spark adds the tasks' shares.  Between two
Rayleigh-Ritz steps a Chebyshev recurrence of such passes damps everything
below the block's smallest value, so the wanted directions grow fastest.  It
ends when the residuals certify the components.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize

#: An entry counts in steps of one over this.
STEPS = 256
_WIDTHS = (np.dtype("<i1"), np.dtype("<i2"), np.dtype("<i4"), np.dtype("<i8"))


@dataclass(frozen=True)
class Whitening:
    """n distinct vectors with `sums` per dimension; `directions` has one unit column for each of the `variances`."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose embedding has only finite entries."""
    return vectors.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def in_steps(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as whole numbers of steps, shorter ones filled up with zeros."""
    flat, lengths = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    x = np.zeros((len(column), size))
    x[np.arange(size) < lengths[:, None]] = flat
    return np.clip(np.floor(x * STEPS), -(2.0**62), 2.0**62).astype(np.int64)


def pack(x: np.ndarray) -> list[bytes]:
    """Each row in the fewest bytes per entry that hold it, so equal rows have equal bytes."""
    low, high = x.min(1, initial=0), x.max(1, initial=0)
    width = sum(((low < np.iinfo(t).min) | (high > np.iinfo(t).max)).astype(int) for t in _WIDTHS[:-1])
    out = np.empty(len(x), object)
    for w in np.unique(width):
        at = np.flatnonzero(width == w)
        out[at] = [r.tobytes() for r in x[at].astype(_WIDTHS[w])]
    return out.tolist()


def unpack(rows: list[bytes], size: int) -> np.ndarray:
    """The vectors of :func:`pack`, in any order."""
    parts = [np.frombuffer(b"".join(r for r in rows if len(r) == size * t.itemsize), t).reshape(-1, size) for t in _WIDTHS]
    return np.concatenate(parts).astype(np.int64)


def distinct_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """The distinct vectors in steps, packed in the column `x`."""

    def cut(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(pack(in_steps(b.column(0), size)), pa.binary())], ["x"])

    return vectors.select(F.col("embedding").cast("array<double>")).mapInArrow(cut, "x binary").distinct()


def _sums(fit: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of vectors and their sum per dimension, exactly."""

    def add(batches):
        n, sums = 0, [0] * size
        for b in batches:
            x = unpack(b.column(0).to_pylist(), size)
            n += len(x)
            exact = x if np.abs(x).max(initial=0) < 2**40 else x.astype(object)
            sums = [s + int(t) for s, t in zip(sums, exact.sum(0))]
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([n] * size, pa.int64()), pa.array([Decimal(s) for s in sums], pa.decimal128(38))], ["i", "n", "s"])

    rows = fit.mapInArrow(add, "i int, n long, s decimal(38,0)").groupBy("i").agg(F.sum("n").alias("n"), F.sum("s").cast("decimal(38,0)").alias("s")).collect()
    rows.sort(key=lambda r: r["i"])
    return (rows[0]["n"], [int(r["s"]) for r in rows]) if rows else (0, [0] * size)


def covariance_times(fit: DataFrame, n: int, mean: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance matrix times a block of columns, and its trace, in one pass."""
    size, columns = block.shape
    names = [f"y{j}" for j in range(columns)] + ["square"]

    def multiply(batches):
        total = np.zeros((size, columns + 1))
        for b in batches:
            x = unpack(b.column(0).to_pylist(), size) - mean
            total[:, :-1] += x.T @ (x @ block)
            total[:, -1] += (x**2).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), *map(pa.array, total.T.copy())], ["i", *names])

    shares = fit.mapInArrow(multiply, "i int, " + ", ".join(f"{c} double" for c in names))
    rows = shares.groupBy("i").agg(*(F.sum(c).alias(c) for c in names)).collect()  # one row per dimension
    found = np.array([tuple(r)[1:] for r in sorted(rows)]) / n
    return found[:, :-1], float(found[:, -1].sum())


def fit_whitening(vectors: DataFrame, components: int = 4, block: int = 32, degree: int = 12, tolerance: float = 1e-13, most_cycles: int = 200) -> Whitening | None:
    """The strongest principal components of the distinct vectors; None if there are no vectors.

    `block` directions are carried along; the more there are, the fewer passes
    it takes.  The result is certified: each component's residual is at most
    `tolerance` times the largest variance.  Directions without any variance are
    left out, so equal vectors have no component.
    """
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    if not size:
        return None
    fit = materialize(distinct_vectors(vectors, size), vectors.sparkSession, "distinct-vectors")
    n, sums = _sums(fit, size)
    mean = np.array([s / n for s in sums])
    q = np.linalg.qr(np.random.default_rng(11).normal(size=(size, min(block, size))))[0]
    for _ in range(most_cycles):
        w, trace = covariance_times(fit, n, mean, q)
        e, turn = np.linalg.eigh((q.T @ w + w.T @ q) / 2)
        e, turn = e[::-1], turn[:, ::-1]
        q, w = q @ turn, w @ turn
        found = int((e[:components] > max(e[0], 0) * 1e-12).sum())
        residual = np.linalg.norm(w[:, :components] - q[:, :components] * e[:components], axis=0).max()
        if residual <= tolerance * max(e[0], 0):
            scale = np.sqrt(e[:found])
            off = q[:, :found].T @ w[:, :found] / scale / scale[:, None] - np.eye(found)
            return Whitening(n, sums, e[:found], q[:, :found], trace, float(np.abs(off).max(initial=0)))
        half = max(e[-1], e[0] * 1e-6) / 2  # damps values from 0 to twice this
        before, now = q, w / half - q
        for _ in range(degree - 1):
            before, now = now, 2 * (covariance_times(fit, n, mean, now)[0] / half - now) - before
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    raise ArithmeticError(f"components not certified after {most_cycles} cycles")


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, `deviation` and `whitened` (one entry per component) of every row.

    deviation is the exact sum over dimensions of (n * x - sum of all x) squared.
    """
    size, mean, square = len(model.sums), model.mean, sum(s * s for s in model.sums)
    turn = model.directions / np.sqrt(model.variances)

    def project(batches):
        for b in batches:
            x = in_steps(b.column(1), size)
            small = np.abs(x).max(initial=0) * max(map(abs, model.sums)) * size < 2**62 and np.abs(x).max(initial=0) < 2**25
            exact = x if small else x.astype(object)
            own, cross = (exact * exact).sum(1).tolist(), (exact * np.array(model.sums, exact.dtype)).sum(1).tolist()
            deviation = [Decimal(model.n**2 * a - 2 * model.n * c + square) for a, c in zip(own, cross)]
            fits = [d if d < 10**38 else None for d in deviation]
            values = (x - mean) @ turn
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * turn.shape[1], values.ravel())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fits, pa.decimal128(38)), lists], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per usable vector and component, with how much the component explains and how white the result is.

    A deviation beyond the range of a long is null.  No usable vectors, or only
    equal ones, give no rows.
    """
    sound = usable(vectors)
    model = fit_whitening(sound, components)
    if model is None or not len(model.variances):
        return sound.sparkSession.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    rows = whiten(sound, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", shares[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
