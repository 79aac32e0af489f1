"""Near-duplicate groups by SimHash and tiled exact comparison.

Two 64-bit fingerprints that differ in at most three bits agree on at least one
of their four quarters.  So distinct fingerprints meet under each of their
quarters, and there tiles of them are compared whole: exclusive or, then bit
counts, leaving out tile pairs whose population counts are too far apart.
A quarter shared by very many fingerprints is cut into cells whose pairs are
spread over tasks.  Tasks pass on one link per fingerprint and root, not all
pairs, and the links' connected components are the groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..sources.tables import materialize
from .bpe import text_slices

SEED = 42
TILE = 256
#: Fingerprints under one quarter value that one task compares with each other.
CELL = 20_000
#: Rows compared by one call of a task.
BUCKET = 40_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Each bit is set where over half the hashes of the text's word shingles have it.

    Letters A to Z count as lower case.  A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    grams = list(map(b" ".join, zip(*(words[i:] for i in range(shingle))))) or [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(grams), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams[start : start + (1 << 16)]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(grams), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and simhash (a signed 64-bit integer) of every row; a null text counts as empty."""

    def hash_texts(batches):
        for rows, texts in text_slices(batches):
            found = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], ["doc_id", "simhash"])

    return docs.select("doc_id", "text").mapInArrow(hash_texts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, simhash long")


def tile_roots(group: np.ndarray, prints: np.ndarray, distance: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint, the position of one that stands for all it is linked with, directly or in steps.

    Only fingerprints of the same group are compared.
    """
    counts = np.bitwise_count(prints)
    order = np.lexsort((counts, group))
    group, prints, counts = group[order], prints[order], counts[order].astype(np.int16)
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = int(root[i])
        return i

    for a in range(0, len(prints), tile):
        one = slice(a, min(a + tile, len(prints)))
        for b in range(a, len(prints), tile):
            two = slice(b, min(b + tile, len(prints)))
            if group[b] > group[one.stop - 1]:
                break
            if group[a] == group[two.stop - 1] and counts[b] - counts[one.stop - 1] > distance:
                break  # sorted: every later tile of the group is further away still
            near = np.bitwise_count(prints[one, None] ^ prints[None, two]) <= distance
            i, j = np.nonzero(near & (group[one, None] == group[None, two]))
            i, j = i + a, j + b
            i, j = i[i < j], j[i < j]
            while len(i):
                first = np.flatnonzero(np.r_[True, i[1:] != i[:-1]])
                for x, y in zip(i[first].tolist(), j[first].tolist()):
                    x, y = find(x), find(y)
                    root[max(x, y)] = min(x, y)
                while not np.array_equal(up := root[root], root):
                    root = up
                apart = root[i] != root[j]
                i, j = i[apart], j[apart]
    result = np.empty(len(prints), np.int64)
    result[order] = order[[find(i) for i in range(len(prints))]]
    return result


def near_links(prints: DataFrame, distance: int = 3, cell: int = CELL) -> DataFrame:
    """Links (a, b) that join all fingerprints, given once each in `simhash`, that differ in at most `distance` bits.

    Groups hold the fingerprints that agree on one of distance + 1 bit ranges.
    """
    if not 0 <= distance < 16:
        raise ValueError("distance must be from 0 to 15")
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    ranges = [F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("simhash", a).bitwiseAND(F.lit((1 << (b - a)) - 1 if b - a < 64 else -1)).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    keyed = prints.select("simhash", F.explode(F.array(*ranges)).alias("r")).select("simhash", "r.band", "r.bits")
    crowded = materialize(keyed.groupBy("band", "bits").count().where(F.col("count") > cell).select("band", "bits", "count", F.ceil(F.col("count") / cell).cast("int").alias("cells")), prints.sparkSession, "crowded")
    copies = crowded.agg(F.coalesce(F.sum(F.col("count") * (F.col("cells") - 1)), F.lit(0))).first()[0]
    dealt = keyed.join(crowded.drop("count"), ["band", "bits"], "left").withColumn("cells", F.coalesce("cells", F.lit(1)))
    own = F.pmod(F.xxhash64("simhash"), F.col("cells")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    dealt = dealt.select("simhash", F.xxhash64("band", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    buckets = max(1, (prints.count() * (distance + 1) + copies) // BUCKET)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["simhash"].to_numpy()
        roots = own[tile_roots(rows["key"].to_numpy(), own.view(np.uint64), distance)]
        return pd.DataFrame({"a": roots, "b": own})[roots != own]

    return dealt.groupBy(F.pmod("key", F.lit(buckets)).alias("bucket")).applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, simhash and component_id of every row.

    component_id is the smallest doc_id that can be reached over links between
    fingerprints at most `distance` bits apart.  Rows without a doc_id stay and
    can be reached, but don't name a component unless it has no other rows.
    """
    spark = docs.sparkSession
    hashed = materialize(fingerprints(docs, shingle), spark, "simhash")
    prints = materialize(hashed.groupBy("simhash").agg(F.min("doc_id").alias("first")), spark, "simhash-first")
    labels = component_labels(materialize(near_links(prints.select("simhash"), distance), spark, "simhash-links"))
    rooted = prints.join(labels, prints["simhash"] == labels["v"], "left").select("simhash", "first", F.coalesce("label", "simhash").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return hashed.join(rooted.join(named, "root").select("simhash", "component_id"), "simhash").select("doc_id", "simhash", "component_id")


def duplicate_components(docs: DataFrame) -> DataFrame:
    """The groups with their fingerprints as 16 hexadecimal digits."""
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents that name their group: every other near copy goes."""
    groups = near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(groups, "doc_id", "left_semi")
