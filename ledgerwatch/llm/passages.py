"""Removal of long passages that earlier documents already hold.

A passage of `words` words is repeated only if its shorter parts are.  So the
search starts with short windows, and only what is repeated at one length is
looked at again at twice that length, until the wanted length is reached or no
candidate is left.  Of each wanted window, one part stands for it: the one with
the smallest hash, which every copy of the window picks too.  That leaves a few
of a hundred places to compare at the first length, and loses no repeat.

Windows meet by hash in grouped minimums that combine before they shuffle, so a
passage that a third of all documents share costs one row per task.  What goes
back to a document are the parts that nothing else holds.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .bpe import text_slices

#: Windows shorter than this repeat by chance too often to start with.
SHORTEST = 20
#: Two odd multipliers for bytes and words; a second hash with others settles the last length.
MULTIPLIERS = ((0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93), (0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F))


def lengths(words: int, shortest: int = SHORTEST) -> list[int]:
    """The window lengths that lead to `words`, each at most twice the one before."""
    found = [words]
    while found[0] >= 2 * shortest:
        found.insert(0, -(-found[0] // 2))
    return found


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of a 64-bit value spread over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown as longer texts come."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            self.tables = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64) for b in self.bases]
        return [t[:n] for t in self.tables]


_POWERS = [[_Powers(b) for b in pair] for pair in MULTIPLIERS]


def _stretch_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, powers: _Powers) -> np.ndarray:
    """A hash of values[start:stop] for each start and stop, whatever stands around it."""
    up, down = powers.upto(len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])
    return _mixed((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))


class Words:
    """A text's words and the hashes of their windows."""

    def __init__(self, text: str):
        self.words = text.encode().split()  # bytes: only ASCII white space separates words

    def __len__(self) -> int:
        return len(self.words)

    def word_hashes(self, which: int = 0) -> np.ndarray:
        joined = np.frombuffer(b" ".join(self.words), np.uint8)
        stops = np.append(np.flatnonzero(joined == 32), len(joined))
        starts = np.r_[0, stops[:-1] + 1]
        return _stretch_hashes(joined.astype(np.uint64) + np.uint64(1), starts, stops, _POWERS[which][0])

    def windows(self, hashes: np.ndarray, length: int, which: int = 0) -> np.ndarray:
        at = np.arange(len(hashes) - length + 1)
        return _stretch_hashes(hashes, at, at + length, _POWERS[which][1])


def smallest_in_each(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` values in a row, by joining stretches of doubled length."""
    size, found = 1, values
    while 2 * size <= width:
        found, size = np.minimum(found[:-size], found[size:]), 2 * size
    rest = width - size
    return np.minimum(found[: len(found) - rest], found[rest:]) if rest else found


class Search:
    """The windows of one text that are still candidates, length after length."""

    def __init__(self, text: str, words: int):
        self.text, self.length = Words(text), words
        self.places = np.arange(max(len(self.text) - words + 1, 0))
        self.hashes = self.text.word_hashes() if len(self.places) else None

    def parts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct part of `length` words that stands for a candidate, and the number of every candidate's part."""
        least = smallest_in_each(self.text.windows(self.hashes, length), self.length - length + 1)
        return np.unique(least[self.places], return_inverse=True)

    def drop(self, length: int, alone: list[int] | None) -> None:
        """Ends the candidates whose part was found nowhere else."""
        if len(self.places) and alone:
            self.places = self.places[~np.isin(self.parts(length)[1], alone)]

    def checks(self, length: int) -> np.ndarray:
        """A second hash for each of the distinct windows of the last length."""
        second = self.text.windows(self.text.word_hashes(1), length, 1)
        _, first = np.unique(self.text.windows(self.hashes, length)[self.places], return_index=True)
        return second[self.places[first]]


def _parts_table(docs: DataFrame, words: int, steps: list[int]) -> DataFrame:
    """One row per document and distinct part of the newest length: its hashes, the document and the part's number.

    `docs` has an array `alone<i>` for each earlier length.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    length, names = steps[-1], ["part", "check", "doc_id", "row", "number"]

    def cut(batches):
        for rows, texts in text_slices(batches):
            ids, marks = rows.column("doc_id").to_pylist(), rows.column("row").to_numpy(zero_copy_only=False)
            known = [rows.column(f"alone{i}").to_pylist() for i in range(len(steps) - 1)]
            found = []
            for i, text in enumerate(texts):
                if ids[i] is None:
                    continue
                search = Search(text, words)
                for step, alone in zip(steps, known):
                    search.drop(step, alone[i])
                if len(search.places):
                    parts = search.parts(length)[0]
                    check = search.checks(length) if length == words else np.zeros(len(parts), np.uint64)
                    found.append((parts, check, np.full(len(parts), i), np.arange(len(parts))))
            if found:
                part, check, at, number = map(np.concatenate, zip(*found))
                owner = pa.array(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.view(np.int64)), pa.array(check.view(np.int64)), rows.column("doc_id").take(owner), pa.array(marks[at].astype(np.int32)), pa.array(number.astype(np.int32))], names
                )

    return docs.mapInArrow(cut, f"part long, check long, doc_id {kind}, row int, number int")


def _with_lists(left: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Adds the arrays in `lists` to the rows of the same document."""
    right = lists.withColumnsRenamed({"doc_id": "_id", "row": "_row"})
    joined = left.join(right, (left["doc_id"] == right["_id"]) & (left["row"] == right["_row"]), how)
    keys = [F.coalesce("doc_id", "_id").alias("doc_id"), F.coalesce("row", "_row").alias("row")] if how == "full" else [left["doc_id"], left["row"]]
    return joined.select(*keys, *(c for c in joined.columns if c not in ("doc_id", "row", "_id", "_row")))


def _per_document(parts: DataFrame, name: str) -> DataFrame:
    """The numbers of each document's parts as an array."""
    return parts.groupBy("doc_id", "row").agg(F.collect_set("number").alias(name))


def without_repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and the `kept` words of every row, joined by one space.

    A word goes if a window of `words` words covers it that also starts in a
    document with a smaller doc_id; all windows are judged on the given texts.  A
    null text has no words, and a row without doc_id is never compared.  Of
    different texts with one doc_id, either may count as the earlier; equal rows
    don't repeat each other.  An empty table gives no rows.
    """
    steps, lists = lengths(words), None
    # A few bits of a hash tell different texts with one doc_id apart.
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").bitwiseAND(F.lit(0xFFFF)).cast("int").alias("row"))
    for i, _ in enumerate(steps[:-1]):
        parts = _parts_table(_with_lists(rows, lists, "left") if lists else rows, words, steps[: i + 1]).groupBy("part").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("_last"), F.min("row").alias("row"), F.max("row").alias("_last_row"), F.min("number").alias("number")
        )
        single = _per_document(parts.where((F.col("doc_id") == F.col("_last")) & (F.col("row") == F.col("_last_row"))), f"alone{i}")
        lists = materialize(_with_lists(lists, single, "full") if lists else single, docs.sparkSession, "passages")
    # Both joins with the texts are by the same keys, so the texts are shuffled once.
    first = _parts_table(_with_lists(rows, lists, "left") if lists else rows, words, steps).groupBy("part", "check").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("row", "doc_id").alias("row"), F.min_by("number", "doc_id").alias("number")
    )
    first = _per_document(first, "first")
    rows = _with_lists(rows, _with_lists(lists, first, "full") if lists else first, "left")

    names = [f"alone{i}" for i in range(len(steps) - 1)] + ["first"]

    def keep(batches):
        for batch, texts in text_slices(batches):
            ids, lists = batch.column("doc_id").to_pylist(), [batch.column(n).to_pylist() for n in names]
            sizes, removed, kept = [], [], []
            for i, text in enumerate(texts):
                search = Search(text, words)
                gone = np.zeros(len(search.text) + 1, np.int64)
                if ids[i] is not None:
                    for step, known in zip(steps, lists):
                        search.drop(step, known[i])
                    np.add.at(gone, search.places, 1)
                    np.add.at(gone, search.places + words, -1)
                stay = np.cumsum(gone)[:-1] == 0
                sizes.append(len(stay))
                removed.append(len(stay) - int(stay.sum()))
                kept.append(b" ".join(compress(search.text.words, stay.tolist()) if removed[-1] else search.text.words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(keep, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def kept_words(docs: DataFrame, words: int = 50) -> DataFrame:
    """What stays of each document, as a digest of its words joined by one space."""
    return without_repeated_passages(docs, words).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
