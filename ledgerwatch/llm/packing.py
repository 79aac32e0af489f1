"""Packing of documents into fixed-length token sequences by vector best fit.

Every open sequence has three residual capacities: tokens, documents and
attention cost (the sum of squared piece lengths).  A piece goes to the open
sequence that has room in all three and fits it best, by the smallest weighted
norm of what is left or by the largest weighted dot product with its own
demands.  Pieces are dealt at random into lots of bounded size, each packed by
one task, longest first; a lot wastes less than one sequence in its last bins.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .bpe import task_encoder, text_slices

#: The id that ends each document.
END_ID = 1


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence and the weight of each in choosing where a piece goes."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None  # sum of squared lengths
    weights: tuple[float, float, float] = (1.0, 0.5, 0.5)
    rule: str = "norm"  # or "dot"

    def limits(self) -> np.ndarray:
        # A sequence of n tokens holds at most n pieces and costs at most n * n.
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece, and its offset there.

    Pieces enter longest first.  Ties go to the oldest bin.  A piece that no
    empty sequence could hold raises an error.
    """
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits
    demands = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1)
    if len(lengths) and (demands.max(0) > limits).any():
        raise ValueError("a piece is larger than a whole sequence")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free = np.empty((max(16, len(lengths)), 3))  # residual capacities of open bins
    number = np.empty(len(free), np.int64)
    n_open = made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, left = demands[i], free[:n_open]
        fits = np.flatnonzero((left[:, 0] >= need[0]) & (left[:, 1] >= 1) & (left[:, 2] >= need[2]))
        if len(fits):
            if capacity.rule == "dot":
                score = -(left[fits] / limits) @ (weights * need)
            else:
                score = (((left[fits] - need) * weights) ** 2).sum(1)
            at = int(fits[np.argmin(score)])
        else:
            at, n_open = n_open, n_open + 1
            free[at], number[at] = limits, made
            made += 1
        bins[i], offsets[i] = number[at], limits[0] - free[at, 0]
        free[at] -= need
        if free[at].min() < 1:  # full: no piece is smaller
            n_open -= 1
            free[at:n_open], number[at:n_open] = free[at + 1 : n_open + 1].copy(), number[at + 1 : n_open + 1].copy()
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_path: str, most: int) -> DataFrame:
    """Every document's tokens with its end id, cut into pieces of at most `most`, with their checksums.

    A null text counts as empty and is one piece that holds the end id.
    """
    worker_encoder = task_encoder(docs.sparkSession, tokenizer_path)

    def cut(batches):
        encoder = worker_encoder()
        for rows, texts in text_slices(batches):
            found = []
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids = np.append(ids, END_ID).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), most)):
                    part = ids[start : start + most]
                    found.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            kinds = [rows.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), lot: int = 20_000) -> DataFrame:
    """Adds sequence_id and offset to rows with a `length`, about `lot` rows at a time.

    The rows are read twice; rows that are costly to make should be stored first.
    """
    lots = max(1, round(pieces.count() / lot))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="_lot").assign(sequence_id=key[0] + lots * bins, offset=offsets)

    dealt = pieces.withColumn("_lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_lot").applyInPandas(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Places every token of every document; only documents longer than a sequence are cut."""
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity.tokens), docs.sparkSession, "pieces")
    return pack_pieces(pieces, capacity)
