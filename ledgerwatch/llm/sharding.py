"""Shards of near-equal size whose groups of equal texts are never split.

Groups enter best-fit decreasing: the largest first, each into the shard with
the least room that still holds it, found in a balanced search tree of the free
room.  The capacity is the smallest at which the asked number of shards is
enough.  Small groups are first joined into bundles by hash, so what one task
packs is bounded by the number of shards and not by the number of documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize

#: Bundles of small groups for each shard.
BUNDLES = 256


class RoomTree:
    """A balanced search tree of (room, bin), as an AA tree."""

    def __init__(self):
        self.root = None

    def add(self, key: tuple[int, int]) -> None:
        self.root = self._add(self.root, key)

    def _add(self, node, key):
        if node is None:
            return [key, 1, None, None]  # key, level, left, right
        side = 2 if key < node[0] else 3
        node[side] = self._add(node[side], key)
        return self._split(self._skew(node))

    @staticmethod
    def _skew(node):
        left = node and node[2]
        if left and left[1] == node[1]:
            node[2], left[3] = left[3], node
            return left
        return node

    @staticmethod
    def _split(node):
        right = node and node[3]
        if right and right[3] and right[3][1] == node[1]:
            node[3], right[2] = right[2], node
            right[1] += 1
            return right
        return node

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the smallest key with room for `size`."""
        node, best = self.root, None
        while node:
            if node[0][0] >= size:
                best, node = node[0], node[2]
            else:
                node = node[3]
        if best:
            self.root = self._remove(self.root, best)
        return best

    def _remove(self, node, key):
        if key < node[0]:
            node[2] = self._remove(node[2], key)
        elif key > node[0]:
            node[3] = self._remove(node[3], key)
        elif node[2] is None:
            return node[3]
        else:
            last = node[2]
            while last[3]:
                last = last[3]
            node[0] = last[0]
            node[2] = self._remove(node[2], last[0])
        low = min(n[1] if n else 0 for n in node[2:])
        if low < node[1] - 1:
            node[1] -= 1
            if node[3] and node[3][1] > node[1]:
                node[3][1] = node[1]
            node = self._skew(node)
            node[3] = self._skew(node[3])
            if node[3]:
                node[3][3] = self._skew(node[3][3])
            node = self._split(node)
            node[3] = self._split(node[3])
        return node


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item; an item larger than the capacity gets a bin of its own."""
    bins, rooms, made = np.empty(len(sizes), np.int64), RoomTree(), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        room, b = rooms.take_tightest(size) or (max(capacity, size), made)
        made += b == made
        bins[i] = b
        rooms.add((room - size, b))
    return bins


def even_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item at the smallest capacity for which `shards` bins suffice."""
    low, high = max(int(sizes.max(initial=0)), -(-int(sizes.sum()) // shards)), int(sizes.sum())
    best = np.zeros(len(sizes), np.int64)
    while low <= high:
        middle = (low + high) // 2
        bins = best_fit_decreasing(sizes, middle)
        if bins.max(initial=0) < shards:
            best, high = bins, middle - 1
        else:
            low = middle + 1
    return best


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row.

    A document's size is its bytes in UTF-8 and one more; a null text counts as
    empty.  Slots number each shard's rows without gaps.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), spark, "sized")
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    total = groups.agg(F.sum("size")).collect()[0][0] or 0
    bundles = shards * BUNDLES
    bundle = F.pmod("text_hash", F.lit(bundles))
    # At most `bundles` groups are as large as this; the others share the bundles.
    items = groups.withColumn("own", F.col("size") * bundles >= total).groupBy("own", F.when(F.col("own"), F.col("text_hash")).otherwise(bundle).alias("item")).agg(F.sum("size").alias("size"))

    def pack(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values(["own", "item"])
        return f[["own", "item"]].assign(shard=even_shards(f["size"].to_numpy(), shards).astype(np.int32))

    placed = materialize(items.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(pack, "own boolean, item long, shard int"), spark, "shards")
    own = F.broadcast(placed.where("own").select(F.col("item").alias("text_hash"), F.col("shard").alias("own_shard")))  # twice `bundles` rows at most
    rest = F.broadcast(placed.where("not own").select(F.col("item").alias("bundle"), F.col("shard").alias("bundle_shard")))
    sharded = rows.join(own, "text_hash", "left").withColumn("bundle", bundle).join(rest, "bundle", "left").withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
    return number_slots(sharded.select("doc_id", "size", "text_crc32", "shard"))


def number_slots(rows: DataFrame, parts: int = 1024) -> DataFrame:
    """Adds `slot`, from 0 without gaps in each shard, counting in many parts of a shard at once."""
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    counts = dealt.groupBy("shard", "_part").count()  # parts rows for each shard
    before = counts.withColumn("_before", F.coalesce(F.sum("count").over(Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id")) - 1
    numbered = dealt.withColumn("_place", place).join(before.drop("count"), ["shard", "_part"])
    return numbered.withColumn("slot", (F.col("_before") + F.col("_place")).cast("long")).drop("_part", "_place", "_before")


def shards_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The placement by near-equal bytes; adding a shard would move any document, so grown_shard stays null."""
    return shard_documents(docs, shards).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
