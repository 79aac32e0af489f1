"""Token shards as wavelet matrices: one compressed file that can be searched.

A shard is a file with the ids of whole documents, as many matrices and a
directory of them at its end.  Each bit plane of a matrix stores one bit of
every id, highest bit first, with the ids reordered stably by the bits before.
Counts of ones per 512 bits make rank a lookup and a few popcounts, so a token
is read, counted or located without unpacking the rest.

Files go to the cluster's shared folder under names of their own; only files
named in the returned manifest count, so a repeated task leaves no wrong data.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize, scratch_path
from .bpe import task_encoder, text_slices
from .packing import END_ID

BLOCK = 64  # bytes of a plane between two stored counts
#: Tokens after which a task begins the next matrix of its file; planes of this size fit in cache.
MATRIX_TOKENS = 1_000_000


class WaveletMatrix:
    """Rank, select and access over a sequence of non-negative integers."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size  # packed bits, highest first
        self.counts = [np.r_[0, np.cumsum(np.add.reduceat(np.bitwise_count(p), np.arange(0, len(p), BLOCK), dtype=np.int64))] if len(p) else np.zeros(1, np.int64) for p in planes]
        self.zeros = [size - int(c[-1]) for c in self.counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max(initial=0)).bit_length())
        values = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = []
        for shift in range(levels - 1, -1, -1):
            bits = (values & values.dtype.type(1 << shift)) != 0
            planes.append(np.packbits(bits))
            if shift:
                values = np.concatenate([np.compress(~bits, values), np.compress(bits, values)])
        return cls(planes, len(ids))

    def _ones(self, level: int, at: int) -> int:
        """Ones before position `at` of a plane."""
        byte, plane = at >> 3, self.planes[level]
        n = int(self.counts[level][byte // BLOCK]) + int(np.bitwise_count(plane[byte // BLOCK * BLOCK : byte]).sum())
        return n + ((int(plane[byte]) >> (8 - (at & 7))).bit_count() if at & 7 else 0)

    def _step(self, level: int, bit: int, at: int) -> int:
        ones = self._ones(level, at)
        return self.zeros[level] + ones if bit else at - ones

    def access(self, at: int) -> int:
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at >> 3]) >> (7 - (at & 7)) & 1
            value, at = value << 1 | bit, self._step(level, bit, at)
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        if value < 0 or value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            bit = value >> (len(self.planes) - 1 - level) & 1
            start, stop = self._step(level, bit, start), self._step(level, bit, stop)
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often the value occurs from start up to stop."""
        a, b = self._range(value, start, self.size if stop is None else stop)
        return b - a

    def select(self, value: int, k: int) -> int:
        """Position of the value's k-th occurrence, from 0."""
        a, b = self._range(value, 0, self.size)
        if not 0 <= k < b - a:
            raise IndexError(k)
        at = a + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self._find(level, bit, at - self.zeros[level] * bit)
        return at

    def _find(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th one or zero of a plane."""
        counts = self.counts[level]
        before = counts if bit else np.minimum(np.arange(len(counts)) * BLOCK * 8, self.size) - counts
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK : (block + 1) * BLOCK])
        return block * BLOCK * 8 + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def locate(self, value: int) -> list[int]:
        return [self.select(value, k) for k in range(self.count(value))]

    def values(self) -> np.ndarray:
        """The whole sequence at once, from the lowest plane up."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.size).view(bool)
            if shift:
                zeros = self.size - np.count_nonzero(bits)
                back = np.empty_like(values)
                back[np.flatnonzero(~bits)], back[np.flatnonzero(bits)] = values[:zeros], values[zeros:]
                values = back
            values |= bits.astype(values.dtype) << shift
        return values


def matrix_bytes(doc_ids: list, lengths: list[int], ids: np.ndarray) -> bytes:
    """One matrix as it stands in a file: a JSON head, then its compressed parts."""
    matrix = WaveletMatrix.build(ids)
    plain = [json.dumps([doc_ids, lengths]).encode(), *(p.tobytes() for p in matrix.planes)]
    parts = [pa.compress(p, codec="zstd", asbytes=True) for p in plain]
    head = json.dumps({"size": len(ids), "parts": [[len(p), len(q)] for p, q in zip(parts, plain)]}).encode()
    return len(head).to_bytes(8, "little") + head + b"".join(parts)


def _stretch(uri: str, at: int, n: int) -> bytes:
    """`n` bytes of a file from `at`, or from its end if `at` is negative."""
    store, path = pafs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as f:
        f.seek(at if at >= 0 else f.size() + at)
        return f.read(n)


def read_matrix(uri: str, at: int, n: int) -> tuple[list, list[int], WaveletMatrix]:
    """Document ids, their lengths and the matrix that take up `n` bytes of a file from `at`."""
    data = _stretch(uri, at, n)
    n = int.from_bytes(data[:8], "little")
    head, at, parts = json.loads(data[8 : 8 + n]), 8 + n, []
    for size, plain in head["parts"]:
        parts.append(pa.decompress(data[at : at + size], plain, codec="zstd", asbytes=True))
        at += size
    doc_ids, lengths = json.loads(parts[0])
    return doc_ids, lengths, WaveletMatrix([np.frombuffer(p, np.uint8) for p in parts[1:]], head["size"])


class TokenFile:
    """Looks up tokens in one file; only the matrices that an answer needs are read, one at a time."""

    def __init__(self, uri: str):
        n = int.from_bytes(_stretch(uri, -8, 8), "little")
        self.uri, self.directory = uri, json.loads(_stretch(uri, -8 - n, n))  # place, bytes and tokens of each matrix
        self.starts = np.cumsum([0, *(tokens for _, _, tokens in self.directory)]).tolist()
        self.last: tuple[int, WaveletMatrix] | None = None

    def __len__(self) -> int:
        return self.starts[-1]

    def _matrix(self, i: int) -> WaveletMatrix:
        if self.last is None or self.last[0] != i:
            self.last = i, read_matrix(self.uri, *self.directory[i][:2])[2]
        return self.last[1]

    def access(self, at: int) -> int:
        if not 0 <= at < len(self):
            raise IndexError(at)
        i = bisect_right(self.starts, at) - 1
        return self._matrix(i).access(at - self.starts[i])

    def count(self, value: int) -> int:
        return sum(self._matrix(i).count(value) for i in range(len(self.directory)))

    def locate(self, value: int) -> Iterator[int]:
        """The value's positions in the file, in order."""
        for i in range(len(self.directory)):
            yield from (self.starts[i] + at for at in self._matrix(i).locate(value))


def write_shards(docs: DataFrame, tokenizer_path: str, matrix_tokens: int = MATRIX_TOKENS) -> DataFrame:
    """Writes every document's ids and end id in ascending doc_id order; returns the manifest.

    Each task writes one file.  The manifest has a row per matrix: the path of
    its file, the place `at` and `bytes` there, its documents and tokens, and
    `start`, the tokens of all documents before.  A null text counts as empty;
    rows without a doc_id come first.  An empty table gives no file and no row.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "shards")
    worker_encoder = task_encoder(spark, tokenizer_path)

    def write(batches):
        slices = text_slices(batches)
        first = next(slices, None)
        if first is None:
            return
        encoder, part = worker_encoder(), first[0].column("part")[0].as_py()
        store, path = pafs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, directory = f"{uuid.uuid4().hex}.wavelet", []
        doc_ids, ids, held, at, earlier = [], [], 0, 0, 0

        with store.open_output_stream(os.path.join(path, name)) as out:

            def matrix():
                data = matrix_bytes(doc_ids, [len(i) for i in ids], np.concatenate(ids))
                out.write(data)
                directory.append((at, len(data), held))
                row = {"path": f"{folder}/{name}", "part": part, "at": at, "bytes": len(data), "documents": len(ids), "tokens": held, "earlier": earlier}
                return pa.RecordBatch.from_pylist([row], manifest)

            for rows, texts in chain([first], slices):
                for doc_id, own in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    ids.append(np.append(own, END_ID).astype(np.uint32))
                    held += len(ids[-1])
                    if held >= matrix_tokens:
                        yield matrix()
                        at, earlier = at + directory[-1][1], earlier + held
                        doc_ids, ids, held = [], [], 0
            if ids:
                yield matrix()
            end = json.dumps(directory).encode()
            out.write(end + len(end).to_bytes(8, "little"))

    numbers = ["at", "bytes", "documents", "tokens", "earlier"]
    manifest = pa.schema([("path", pa.string()), ("part", pa.int32()), *((c, pa.int64()) for c in numbers)])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    matrices = materialize(ordered.mapInArrow(write, "path string, part int, " + ", ".join(f"{c} long" for c in numbers)), spark, "manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = matrices.groupBy("part").agg(F.sum("tokens").alias("held")).select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first"))
    return matrices.join(files, "part").select("path", "at", "bytes", "documents", "tokens", (F.col("first") + F.col("earlier")).alias("start"))


def read_documents(manifest: DataFrame, id_type: str = "long") -> DataFrame:
    """Per document of the files: start, n_tokens and the checksum of its ids.  `id_type` is the type of doc_id."""

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths, matrix = read_matrix(row["path"], row["at"], row["bytes"])
                ids = matrix.values().astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths)]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids).cast(pa.string()), pa.array(row["start"] + ends - lengths), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = manifest.select("path", "at", "bytes", "start").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "path", "at")
    found = spread.mapInArrow(read, "doc_id string, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))
