"""Nearest neighbours through a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again at the median
of a random projection; then every vector is filed under its leaf in every
tree.  A query goes down all trees at once: one priority queue holds the
branches of all of them and gives the least distant one next, until the stated
share of leaves is reached.  The vectors there are ranked by their exact
distance.  Leaves with many vectors are split into blocks, so equal vectors
don't meet in one task.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize

#: Vectors that the trees are fitted on, at most about twice as many.
SAMPLE = 20_000


@dataclass(frozen=True)
class Forest:
    """directions[t, i] and cuts[t, i] split node i of tree t; its children are 2i + 1 and 2i + 2."""

    directions: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, leaves: int, trees: int, seed: int = 5) -> Forest:
        """Trees with `leaves` leaves each, a power of two."""
        r = np.random.default_rng(seed)
        directions = r.normal(size=(trees, leaves - 1, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        cuts = np.zeros((trees, leaves - 1))
        for t in range(trees):
            inside = {0: np.arange(len(sample))}
            for i in range(leaves - 1):
                rows = inside.pop(i)
                at = sample[rows] @ directions[t, i]
                cuts[t, i] = np.median(at) if len(rows) else 0.0
                inside[2 * i + 1], inside[2 * i + 2] = rows[at < cuts[t, i]], rows[at >= cuts[t, i]]
        return cls(directions, cuts)

    @property
    def leaves(self) -> int:
        return self.cuts.shape[1] + 1

    def file(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through all trees."""
        found = np.zeros((len(x), len(self.cuts)), np.int64)
        for t in range(len(self.cuts)):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.leaves.bit_length() - 1):
                node = 2 * node + 1 + ((x * self.directions[t, node]).sum(1) >= self.cuts[t, node])
            found[:, t] = node - (self.leaves - 1) + t * self.leaves
        return found

    def search(self, query: np.ndarray, share: float) -> list[int]:
        """The nearest leaves of all trees, by the farthest cut that had to be crossed to reach them."""
        side = np.einsum("tid,d->ti", self.directions, query) - self.cuts
        wanted, queue, found = -(-len(self.cuts) * self.leaves * share // 1), [(0.0, t, 0) for t in range(len(self.cuts))], []
        while queue and len(found) < wanted:
            crossed, t, node = heapq.heappop(queue)
            while node < self.leaves - 1:
                at = float(side[t, node])
                near, far = (2 * node + 2, 2 * node + 1) if at >= 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(crossed, abs(at)), t, far))
                node = near
            found.append(node - (self.leaves - 1) + t * self.leaves)
        return found


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of finite, non-zero vectors; shorter ones are filled up with zeros to the longest length."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    kept = vectors.where("vec_id is not null").where(sound).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    size = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    return kept.withColumn("embedding", F.concat("embedding", F.array_repeat(F.lit(0.0), size - F.size("embedding"))))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, trees: int = 4, share: float = 0.4, leaf: int = 500, block: int | None = None) -> DataFrame:
    """query_id, rank, vec_id and score: each query's k nearest other vectors by Euclidean distance.

    Both tables have vec_id and a sound embedding.  `share` of all leaves is
    searched for each query; evenly spread vectors need most of that for a recall
    over 0.9, clustered ones far less.  A tree has a leaf for every `leaf`
    vectors and four at least, unless they would hold under a quarter of that.
    `block` vectors at most are ranked by one call of a task; it changes no result.
    Rows with the same id and vector are one candidate, and no vectors give no rows.
    """
    spark, n = vectors.sparkSession, vectors.count()
    leaves = 1 << max(0, min(max(n // leaf, min(4 * n // leaf, 4)), SAMPLE // 10).bit_length() - 1)
    block = block or min(max(n // 200, 2000), 50_000)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < 1_000_003.0 * SAMPLE / max(n, 1)).limit(2 * SAMPLE).collect() if leaves > 1 else vectors.limit(1).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = spark.sparkContext.broadcast(Forest.fit(np.array([r["embedding"] for r in sorted(sample)]), leaves, trees if leaves > 1 else 1))

    def file(frames):
        for f in frames:
            if len(f):
                yield f.assign(leaf=list(forest.value.file(np.stack(f["embedding"].to_numpy()))))

    def search(frames):
        for f in frames:
            yield f.assign(leaf=[forest.value.search(q, share) for q in f["embedding"]])

    schema = "vec_id long, embedding array<double>, leaf array<long>"
    filed = vectors.mapInPandas(file, schema).withColumn("leaf", F.explode("leaf"))
    blocks = materialize(filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")), spark, "leaves")
    filed = filed.join(F.broadcast(blocks), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    asked = queries.mapInPandas(search, schema).withColumn("leaf", F.explode("leaf")).join(F.broadcast(blocks), "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    filed, asked = (side.select("vec_id", "embedding", F.col("leaf").alias("at"), F.col("block").alias("part")) for side in (filed, asked))

    def rank(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(there):
            there = there.sort_values("vec_id", kind="stable")
            ids, x = there["vec_id"].to_numpy(), np.stack(there["embedding"].to_numpy())
            for own, q in zip(wanted["vec_id"], wanted["embedding"]):
                far = np.sqrt(((x - q) ** 2).sum(1))
                far[ids == own] = np.inf
                best = np.argsort(far, kind="stable")[:k]
                best = best[np.isfinite(far[best])]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[best], "score": far[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = asked.groupBy("at", "part").cogroup(filed.groupBy("at", "part")).applyInPandas(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_hundredth(vectors: DataFrame) -> DataFrame:
    """The ten nearest vectors of each whose id is divisible by 100."""
    sound = usable(vectors)
    return nearest(sound.where("vec_id % 100 = 0"), sound)
