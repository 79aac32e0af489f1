"""Byte-pair encoding and decoding of a document table.

`frequent_words` counts the corpus's words, `publish_lexicon` compiles them
into one memory-mapped automaton file that every task shares, and
`encode_documents` turns each whole text into token ids and, if wanted, back
into text.  A null text counts as empty and has no ids.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, shared_work_dir
from .lexicon import TextDecoder, TextEncoder, compile_words

#: Characters of text that a task holds encoded at a time.
TEXT_AT_A_TIME = 300_000
_MADE: dict[tuple, object] = {}


def once(key: tuple, make: Callable[[], object]):
    """An object that a Python worker makes once and keeps for its later tasks."""
    if key not in _MADE:
        for old in [k for k in _MADE if k[0] == key[0]]:
            del _MADE[old]
        _MADE[key] = make()
    return _MADE[key]


def tokenizer_json(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as f:
        return f.read()


def task_encoder(spark: SparkSession, tokenizer_path: str, lexicon: str | None = None) -> Callable[[], TextEncoder]:
    """A function for tasks that gives the worker's encoder for a tokenizer file on the driver."""
    spec = tokenizer_json(tokenizer_path)
    key, shared = ("encoder", hashlib.sha256(spec.encode()).hexdigest(), lexicon), spark.sparkContext.broadcast(spec)
    return lambda: once(key, lambda: TextEncoder(shared.value, SparkFiles.get(lexicon) if lexicon else None))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = TEXT_AT_A_TIME) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows with their texts (null: empty), a bounded amount of text at a time."""
    for batch in batches:
        texts = [t or "" for t in batch.column(column).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            size += len(t)
            if size >= most or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0


def frequent_words(docs: DataFrame, tokenizer_path: str, share: float = 1e-5, most: int = 50_000) -> dict[bytes, list[int]]:
    """The `most` commonest words of all texts with their ids.

    Tasks count every word and pass on those that make up at least `share` of
    some stretch of text, so no word that common in the whole corpus is missed.
    Of the sums, only words with that share of all text reach the driver: at
    most 1 / share of them, however many tasks there were.
    """
    worker_encoder = task_encoder(docs.sparkSession, tokenizer_path)

    def count(batches):
        encoder = worker_encoder()
        for _, texts in text_slices(batches, most=16_000_000):
            strings = Counter()
            for t in texts:
                strings.update(encoder.spaced(t).split())
            words, owner = encoder.split_words([s.decode() for s in strings]) if strings else ([], [])
            times = list(strings.values())
            counts = Counter()
            for w, o in zip(words, owner):
                counts[w] += times[o]
            least = share * counts.total()
            kept = [(None, counts.total()), *((w, n) for w, n in counts.items() if n >= least)]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(counted, docs.sparkSession, "word-counts")
    least = share * (counted.where("word is null").agg(F.sum("n")).first()[0] or 0)
    common = counted.where(F.col("word").isNotNull() & (F.col("n") >= least))
    words = [bytes(r["word"]) for r in common.orderBy(F.desc("n"), "word").limit(most).collect()]
    ids, sizes = TextEncoder(tokenizer_json(tokenizer_path)).merges.merge(words)
    return dict(zip(words, (part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1]))))


def publish_lexicon(spark: SparkSession, words: dict[bytes, list[int]]) -> str:
    """Writes the compiled words to the shared folder and has Spark hand the file to every task; returns its name."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    uri = f"{shared_work_dir(spark)}/{name}"
    store, path = pafs.FileSystem.from_uri(uri)
    store.create_dir(os.path.dirname(path))
    with store.open_output_stream(path) as out:
        out.write(compile_words(words, words))
    spark.sparkContext.addFile(uri)
    return name


def encode_documents(docs: DataFrame, tokenizer_path: str, lexicon: str | None = None, decode: bool = False) -> DataFrame:
    """doc_id and `ids` of every row, in row order; with decode, also the `decoded` text of those ids."""
    worker_encoder = task_encoder(docs.sparkSession, tokenizer_path, lexicon)

    def encode(batches):
        encoder = worker_encoder()
        decoder = TextDecoder(encoder.spec) if decode else None
        for rows, texts in text_slices(batches):
            ids = encoder.encode(texts)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            columns = [rows.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))]
            if decoder:
                columns.append(pa.array([decoder.decode(i) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>" + ", decoded string" * decode)


def token_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of each document's ids and of the text they decode to."""
    lexicon = publish_lexicon(docs.sparkSession, frequent_words(docs, tokenizer_path))
    coded = encode_documents(docs, tokenizer_path, lexicon, decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
