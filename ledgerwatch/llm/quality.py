"""Text quality by a regularised quadratic discriminant.

Each document becomes a short vector of transformed statistics of its whole
text.  Good and bad training documents get a mean and a covariance each; the
covariances are shrunk towards the diagonal of what both share, so statistics
that barely vary in one class stay usable.  The score compares the two Gaussian
log densities through inverse Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .bpe import text_slices

STATISTICS = (
    "words", "word_length", "upper", "digit", "mark", "sentence_mark", "other_sign",
    "distinct_words", "top_word", "repeated_neighbour", "repeated_lines", "marked_words",
)
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SENTENCE = np.isin(_BYTES, list(b".,;:?'\"()-"))
_OTHER = (_BYTES > 32) & ~_LETTER & ~_DIGIT & ~_SENTENCE


def share(part: float, whole: float) -> float:
    """A share as log odds, drawn towards even odds of one in fifty where there is little to count."""
    return float(np.log((part + 0.5) / (max(whole - part, 0) + 25)))


def statistics(text: str | None) -> list[float]:
    """The STATISTICS of a text; a null text counts as empty."""
    raw = (text or "").encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.lower().split()
    seen = Counter(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n, letters, signs = len(words), counts[_LETTER].sum(), counts[33:].sum()
    return [
        float(np.log1p(n)),
        float(np.log((signs + 5) / (n + 1))),
        share(counts[_UPPER].sum(), letters),
        share(counts[_DIGIT].sum(), signs),
        share(signs - letters, signs),
        share(counts[_SENTENCE].sum(), signs),
        share(counts[_OTHER].sum(), signs),
        float(np.log((len(seen) + 5) / (n + 5) ** 0.85)),  # distinct words grow more slowly than words
        share(max(seen.values(), default=0), n),
        share(sum(map(bytes.__eq__, words, words[1:])), n),
        share(len(lines) - len(set(lines)), len(lines)),
        share(sum(1 for w in words if w[-1] in b"!#$%&*|<>{}~^=+"), n),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussians (bad, good) with the inverse Cholesky factors of their covariances."""

    means: np.ndarray
    factors: np.ndarray
    offset: float  # log prior odds and determinants

    @classmethod
    def fit(cls, counts, sums, products, shrinkage: float = 0.1) -> Discriminant:
        """From each class's number of rows, sums and sums of products of the statistics."""
        n = np.asarray(counts, float)
        means = np.asarray(sums) / n[:, None]
        covariances = np.asarray(products) / n[:, None, None] - means[:, :, None] * means[:, None, :]
        common = np.diag(np.diag(np.tensordot(n / n.sum(), covariances, 1))) + 1e-6 * np.eye(means.shape[1])
        roots = np.linalg.cholesky((1 - shrinkage) * covariances + shrinkage * common)
        logs = np.log(np.diagonal(roots, axis1=1, axis2=2)).sum(1)
        return cls(means, np.linalg.inv(roots), float(np.log(n[1] / n[0]) + logs[0] - logs[1]))

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, above one half where good is likelier: the log odds per statistic, squashed."""
        far = [(((x - m) @ f.T) ** 2).sum(1) for m, f in zip(self.means, self.factors)]
        odds = (self.offset + (far[0] - far[1]) / 2) / x.shape[1]
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the array `stats` of every row."""

    def measure(batches):
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, stats array<double>")


def fit(stats: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> Discriminant | None:
    """The discriminant of all labelled rows (doc_id, quality 0 or 1); None unless both classes have some.

    A document labelled both good and bad counts as bad.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    d = len(STATISTICS)
    x = [F.col("stats")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    moments = stats.join(known, "doc_id").groupBy("quality").agg(F.count(F.lit(1)), *(F.sum(v) for v in x), *(F.sum(x[i] * x[j]) for i, j in pairs))
    rows = sorted(tuple(r) for r in moments.collect())  # two at most
    if len(rows) < 2:
        return None
    products = np.zeros((2, d, d))
    for k, r in enumerate(rows):
        for (i, j), v in zip(pairs, r[2 + d :]):
            products[k, i, j] = products[k, j, i] = v
    return Discriminant.fit([r[1] for r in rows], [r[2 : 2 + d] for r in rows], products, shrinkage)


def score_documents(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> DataFrame:
    """doc_id, score and predicted (1: good) of every row; every score is 0.5 if the labels lack a class."""
    stats = materialize(document_statistics(docs), docs.sparkSession, "quality")
    model = fit(stats, labels, shrinkage)

    def score(frames):
        for f in frames:
            s = model.score(np.stack(f["stats"].to_numpy())) if model and len(f) else np.full(len(f), 0.5)
            yield pd.DataFrame({"doc_id": f["doc_id"], "score": s, "predicted": (s >= 0.5).astype(np.int32)})

    return stats.mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, predicted int")


def held_out(parts: int, part: int):
    """Whether a doc_id belongs to the fold kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def scored_with_fold(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores learned from two thirds of the labels, with the fold that was held out marked."""
    return score_documents(docs, labels.where(~held_out(3, 1))).select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score as good."""
    good = score_documents(docs, labels.where(~held_out(3, 1))).where("predicted = 1")
    return docs.join(good.select("doc_id"), "doc_id", "left_semi")
