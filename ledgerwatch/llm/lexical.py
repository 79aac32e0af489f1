"""Ranked search for the documents that share the most telling words with a query.

Documents are dealt into shards.  In a shard, each query term has a posting
list whose documents are grouped by likeness: every group has a centre and takes
the documents most like it.  A group's summary holds, for each term, the largest
share that any of its documents gets from it.  The summary's sum over a query's
terms is then a true upper bound, and the group is passed over only if that
can't reach the worst of the best documents found so far.  The terms that can
add most come first, and a query leaves out all lists that can't help it any
more.  So the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .bpe import text_slices

#: Lower-cases A to Z and turns every ASCII sign but letters and digits into a space.
TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Characters of query text that are searched for at a time.
QUERY_TEXT = 400_000
SKETCH = 16


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_TERMS).split()


def query_blocks(items: DataFrame, most: int = QUERY_TEXT) -> Iterator[list[tuple]]:
    """The distinct (item_id, text) rows in blocks with a bounded amount of text."""
    block, size = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        block.append(tuple(row))
        size += len(row["text"] or "")
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def document_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, the count `n` of all its terms, and the numbers of those in `numbers` with how often they occur."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        number = shared.value.get
        for rows, texts in text_slices(batches):
            sizes, found, times, ends = [], [], [], [0]
            for t in texts:
                words = terms(t)
                own, n = np.unique([i for i in map(number, words) if i is not None], return_counts=True)
                sizes.append(len(words))
                found.append(own.astype(np.int32))
                times.append(n.astype(np.int32))
                ends.append(ends[-1] + len(own))
            lists = (pa.ListArray.from_arrays(np.array(ends, np.int32), np.concatenate(x)) for x in (found, times))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, times array<int>")


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1 and so on of every stretch, one stretch after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """The documents of one shard, numbered in the order that settles equal scores."""

    def __init__(self, sizes: np.ndarray, found: np.ndarray, gains: np.ndarray, n_terms: int):
        """Document i has the next sizes[i] entries of `found` terms and their positive gains."""
        self.terms, self.gains = found, gains
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(found, kind="stable")
        self.postings, self.ends = owner[order], np.cumsum(np.bincount(found, minlength=n_terms))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, found, gains)
        axes = np.random.default_rng(12).normal(size=(n_terms, SKETCH))
        sketch = np.stack([np.bincount(owner, gains * axes[found, j], len(sizes)) for j in range(SKETCH)], 1)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)

    def posting_groups(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold a term, group after group, and the groups' sizes."""
        docs = self.postings[self.ends[term - 1] if term else 0 : self.ends[term]]
        centres = docs[:: max(1, math.isqrt(len(docs)))]
        group = (self.sketch[docs] @ self.sketch[centres].T).argmax(1)
        sizes = np.bincount(group)
        return docs[np.argsort(group, kind="stable")], sizes[sizes > 0]

    def summaries(self, docs: np.ndarray, groups: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """For each group and wanted term, the largest gain of a document."""
        at = _places(self.starts[docs], self.sizes[docs])
        group = np.repeat(np.repeat(np.arange(len(groups)), groups), self.sizes[docs])
        column = np.full(len(self.most), -1)
        column[wanted] = np.arange(len(wanted))
        column = column[self.terms[at]]
        most = np.zeros((len(groups), len(wanted)), np.int64)
        np.maximum.at(most, (group[column >= 0], column[column >= 0]), self.gains[at[column >= 0]])
        return most

    def scores(self, docs: np.ndarray, query: np.ndarray) -> np.ndarray:
        """The exact scores of documents with at least one term each; `query` marks its terms."""
        at = _places(self.starts[docs], self.sizes[docs])
        return np.add.reduceat(np.where(query[self.terms[at]], self.gains[at], 0), np.cumsum(self.sizes[docs]) - self.sizes[docs])

    def search(self, queries: list[np.ndarray], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, its k best documents with a score above 0 and their scores, best first."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        seen = [np.zeros(len(self.sizes), bool) for _ in queries]
        holders: dict[int, list[int]] = {}
        for i, q in enumerate(queries):
            for t in q.tolist():
                holders.setdefault(t, []).append(i)
        left = [int(self.most[q].sum()) for q in queries]  # what the lists not yet visited can add up to

        def least(i: int) -> int:
            return int(best[i][1][-1]) if len(best[i][1]) == k else 1

        for term in sorted(holders, key=lambda t: (-self.most[t], t)):
            if not self.most[term]:
                break
            open_ = [i for i in holders[term] if left[i] >= least(i)]
            for i in holders[term]:
                left[i] -= int(self.most[term])
            if not open_:
                continue
            docs, groups = self.posting_groups(term)
            wanted = np.unique(np.concatenate([queries[i] for i in open_]))
            summary, starts = self.summaries(docs, groups, wanted), np.cumsum(groups) - groups
            for i in open_:
                bound = summary[:, np.searchsorted(wanted, queries[i])].sum(1)
                order = np.argsort(-bound, kind="stable")
                query = np.zeros(len(self.most), bool)
                query[queries[i]] = True
                done, step = 0, 1
                while done < len(order) and bound[order[done]] >= least(i):
                    some = order[done : done + step]
                    some = some[bound[some] >= least(i)]
                    done, step = done + step, 2 * step
                    new = docs[_places(starts[some], groups[some])]
                    new = new[~seen[i][new]]
                    if len(new):
                        seen[i][new] = True
                        both, scores = np.r_[best[i][0], new], np.r_[best[i][1], self.scores(new, query)]
                        top = np.lexsort((both, -scores))[:k]
                        best[i] = both[top], scores[top]
        return best


def _search_block(docs: DataFrame, items: list[tuple], k: int, shard_rows: int) -> DataFrame:
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    numbers: dict[bytes, int] = {}
    queries = [np.unique([numbers.setdefault(t, len(numbers)) for t in terms(text)]).astype(np.int64) for _, text in items]
    vectors = materialize(document_vectors(docs, numbers), spark, "term-counts")
    rows, n_docs, all_terms = vectors.agg(F.count(F.lit(1)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(max(len(numbers), 1), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # at most one row per query term
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    shared = spark.sparkContext.broadcast((queries, weights))

    def search(table: pa.Table) -> pa.Table:
        queries, weights = shared.value
        table = table.sort_by([("doc_id", "ascending")]).combine_chunks()
        found, times = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        sizes = np.diff(table["terms"].combine_chunks().offsets.to_numpy())
        length = 50 + 50 * table["n"].to_numpy() * n_docs // max(all_terms, 1)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        gains = weights[found] * (10**9 * times // (1000 * times + 20 * length[owner]))
        some = gains > 0
        shard = Shard(np.bincount(owner[some], minlength=len(sizes)), found[some], gains[some], len(weights))
        best = shard.search(queries, k)
        item = np.repeat(np.arange(len(best)), [len(d) for d, _ in best])
        doc, score = (np.concatenate([b[j] for b in best]) for j in (0, 1))
        return pa.table({"item": item.astype(np.int32), "doc_id": table["doc_id"].take(pa.array(doc)), "score": score})

    shards = max(1, -(-rows // shard_rows))
    dealt = vectors.where("size(terms) > 0").groupBy(F.pmod(F.xxhash64("doc_id", "n", "terms"), F.lit(shards)).alias("shard"))
    near = dealt.applyInArrow(search, f"item int, doc_id {id_type}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, shard_rows: int = 20_000) -> DataFrame:
    """item_id, rank, doc_id and score of each item's k best documents with a score above 0.

    A document's score adds up, over the item's distinct terms, the term's
    weight (more for rarer terms) times a share that grows with its occurrences
    and falls with the document's length.  Equal scores go by doc_id.  A null
    text has no terms.  Repeated items count once; different texts with one
    item_id are ranked each by itself.  No items or no documents give no rows.
    """
    spark, id_type = docs.sparkSession, items.schema["item_id"].dataType
    result = spark.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    for block in query_blocks(items):
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item int, item_id {id_type.simpleString()}")
        found = _search_block(docs, block, k, shard_rows).join(names, "item")
        result = result.union(found.select("item_id", "rank", "doc_id", "score"))
    return result
