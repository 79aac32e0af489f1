"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over a window of lower-cased bytes, each keeps
its strongest response, and a softmax layer turns those into languages.  The
network is trained with numpy on a bounded sample of labelled windows.  A text
is predicted from all its windows: their probabilities are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import text_slices

#: Answer for a text that is null or has no letter.
UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)


def windows(text: str, width: int = WINDOW) -> np.ndarray:
    """The lower-cased text as rows of `width` bytes, the last one filled up with spaces."""
    raw = text.lower().encode()
    return np.frombuffer(raw.ljust(-(-max(len(raw), 1) // width) * width), np.uint8).reshape(-1, width)


@dataclass
class ByteNetwork:
    """Per width, `filters[w]` has a response for each place in the filter and byte; `dense` and `bias` end in classes."""

    languages: list[str]
    filters: dict[int, np.ndarray]  # width: (width, 256, responses)
    shifts: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def pooled(self, x: np.ndarray) -> np.ndarray:
        """Each filter's strongest response in each window."""
        found = []
        for w, table in self.filters.items():
            n = x.shape[1] - w + 1
            response = table[0][x[:, :n]]
            for j in range(1, w):
                response += table[j][x[:, j : j + n]]
            found.append(response.max(1) + self.shifts[w])
        return np.maximum(np.concatenate(found, 1), 0)

    def probabilities(self, x: np.ndarray, at_once: int = 512) -> np.ndarray:
        parts = []
        for i in range(0, len(x), at_once):
            z = self.pooled(x[i : i + at_once]) @ self.dense + self.bias
            e = np.exp(z - z.max(1, keepdims=True))
            parts.append(e / e.sum(1, keepdims=True))
        return np.concatenate(parts)


def train(x: np.ndarray, labels: list[str], responses: int = 16, embedding: int = 8, steps: int = 600, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fits the network to windows (n, width) and their languages by Adam steps on small batches."""
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    r = np.random.default_rng(seed)
    p = {"bytes": r.normal(0, 0.5, (256, embedding)), "dense": r.normal(0, 0.1, (len(WIDTHS) * responses, len(languages))), "bias": np.zeros(len(languages))}
    for w in WIDTHS:
        p[f"filter{w}"], p[f"shift{w}"] = r.normal(0, (w * embedding) ** -0.5, (w * embedding, responses)), np.zeros(responses)
    p = {k: v.astype(np.float32) for k, v in p.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    share = 1 / np.bincount(y)[y]
    share /= share.sum()
    for step in range(1, steps + 1):
        rows = r.choice(len(x), batch, p=share)  # languages equally often
        b, pooled, kept = x[rows], [], []
        for w in WIDTHS:
            grams = np.lib.stride_tricks.sliding_window_view(b, w, 1)  # batch, places, w
            z = p["bytes"][grams].reshape(batch, -1, w * embedding) @ p[f"filter{w}"]
            at = z.argmax(1)
            pooled.append(np.take_along_axis(z, at[:, None], 1)[:, 0] + p[f"shift{w}"])
            kept.append(np.take_along_axis(grams, at[:, :, None], 1))  # batch, responses, w
        h = np.maximum(np.concatenate(pooled, 1), 0)
        z = h @ p["dense"] + p["bias"]
        e = np.exp(z - z.max(1, keepdims=True))
        d = e / e.sum(1, keepdims=True)
        d[np.arange(batch), y[rows]] -= 1
        d /= batch
        g = {"dense": h.T @ d, "bias": d.sum(0), "bytes": np.zeros_like(p["bytes"])}
        up = (d @ p["dense"].T) * (h > 0)
        for i, w in enumerate(WIDTHS):
            own = up[:, i * responses : (i + 1) * responses]
            seen = p["bytes"][kept[i]].reshape(batch, responses, -1)
            g[f"filter{w}"], g[f"shift{w}"] = np.einsum("brk,br->kr", seen, own), own.sum(0)
            back = (own[:, :, None] * p[f"filter{w}"].T).reshape(-1, embedding)
            np.add.at(g["bytes"], kept[i].reshape(-1), back)
        for k in p:
            first[k] += 0.1 * (g[k] - first[k])
            second[k] += 0.001 * (g[k] ** 2 - second[k])
            p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    filters = {w: np.stack([p["bytes"] @ f for f in p[f"filter{w}"].reshape(w, embedding, responses)]) for w in WIDTHS}
    return ByteNetwork(languages, filters, {w: p[f"shift{w}"] for w in WIDTHS}, p["dense"], p["bias"])


def training_windows(docs: DataFrame, per_language: int = 1000, per_text: int = 4) -> tuple[np.ndarray, list[str]]:
    """About `per_language` documents of each `lang`, at most twice as many, with up to `per_text` windows spread over each."""
    known = docs.where("lang is not null").select("doc_id", "text", "lang")
    counts = F.broadcast(known.groupBy("lang").count())  # one row per language
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.lit(1_000_003.0 * per_language) / F.col("count")

    def cut(batches):
        for rows, texts in text_slices(batches):
            found = [(w.tobytes(), lang) for t, lang in zip(texts, rows.column("lang").to_pylist()) if any(map(str.isalpha, t)) for all_ in [windows(t)] for w in all_[np.unique(np.linspace(0, len(all_) - 1, per_text).astype(int))]]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.binary(), pa.string()))], ["window", "lang"])

    rows = known.join(counts, "lang").where(picked).select("text", "lang").mapInArrow(cut, "window binary, lang string").collect()
    return np.frombuffer(b"".join(r["window"] for r in rows), np.uint8).reshape(-1, WINDOW), [r["lang"] for r in rows]


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score of every row; `und` with score 0 where there are no letters or no network."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches):
        net = shared.value
        for rows, texts in text_slices(batches):
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            some = [i for i, t in enumerate(texts) if net and any(map(str.isalpha, t))]
            if some:
                cut = [windows(texts[i]) for i in some]
                starts = np.cumsum([0, *map(len, cut)])[:-1]
                mean = np.add.reduceat(net.probabilities(np.concatenate(cut)), starts) / np.array([[len(c)] for c in cut])
                for i, m in zip(some, mean):
                    langs[i], scores[i] = net.languages[int(m.argmax())], min(float(m.max()), 1.0)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(langs), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def train_on(docs: DataFrame) -> ByteNetwork | None:
    """A network for the languages in the documents' `lang`; None if there are none."""
    x, langs = training_windows(docs)
    return train(x, langs) if langs else None


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def identified_with_fold(docs: DataFrame) -> DataFrame:
    """Predictions learned from four fifths of the documents, with the fold that was held out marked."""
    found = identify(docs, train_on(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose text has letters; one in a language that wasn't learned gets a learned name and stays."""
    known = identify(docs, train_on(docs.where(~held_out()))).where(F.col("lang_pred") != UNKNOWN)
    return docs.join(known.select("doc_id"), "doc_id", "left_semi")
