"""Secrets in texts: known shapes, and stretches that look random.

Assignments to password-like names, access keys and long hexadecimal runs are
found by pattern.  Beside them, a window slides over every other long string
and its Shannon entropy is kept up to date by the one character that enters and
the one that leaves.  Each character class has its own threshold, because 16
digits can't carry as much as 64.  Strings on the allow list are left alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import text_slices

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: The shortest string without a telling name that can be a secret.
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIXED = re.compile(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]", re.S)
LETTERS_AND_DIGITS = re.compile(r"[A-Za-z0-9]*")
UUID = re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
#: Parts that each hold a word in one case or with capitals at its starts, a short number, or words around a number.
_WORD, _NUMBER = r"(?:[A-Z]?[a-z]+(?:[A-Z][a-z]+)*|[A-Z]+)", "[0-9]{1,8}"
PLAIN_PARTS = re.compile(rf"[_/=+-]*(?:(?:{_WORD}(?:{_NUMBER}{_WORD}?)?|{_NUMBER}{_WORD}?)(?:[_/=+-]+|$))+")
#: More consonants in a row than words have; pairs such as "ch" count as one.
UNSPEAKABLE = re.compile(r"(?i)(?>sch|[cpst]h|ck|ng|[b-df-hj-np-tv-xz]){5}")


@dataclass(frozen=True)
class Entropy:
    """Window length, and the least bits per character that count as random in each class."""

    window: int = 20
    hexadecimal: float = 3.0
    one_case: float = 3.6
    any_case: float = 3.9


def allowed(text: str) -> bool:
    """Whether a string looks random but opens nothing: a UUID, or a name or path whose parts are all plain words and numbers."""
    return bool(UUID.fullmatch(text) or PLAIN_PARTS.fullmatch(text) and not UNSPEAKABLE.search(text))


def random_stretches(text: str, rule: Entropy = Entropy()) -> list[tuple[int, int]]:
    """Start and end of the joined windows whose entropy reaches their class's threshold.

    A window must hold letters and digits: words alone are never random.  A text
    shorter than the window is measured whole, against as much less as it can
    carry.  Stretches are widened to where their letters and digits end.
    """
    w = min(rule.window, len(text))
    if w < SHORTEST:
        return []
    part = np.log2(w) / np.log2(rule.window)
    cost = np.arange(w + 1) * np.log2(np.maximum(np.arange(w + 1), 1))  # n * log2(n)
    counts: dict[str, int] = {}
    total, digits, upper, lower, beyond_hex = 0.0, 0, 0, 0, 0
    found: list[tuple[int, int]] = []
    for i, new in enumerate(text):
        for c, step in ((text[i - w], -1), (new, 1)) if i >= w else ((new, 1),):  # so no count exceeds the window
            n = counts.get(c, 0)
            counts[c] = n + step
            total += cost[n + step] - cost[n]
            digits += step * c.isdigit()
            upper += step * c.isupper()
            lower += step * c.islower()
            beyond_hex += step * (c not in "0123456789abcdefABCDEF")
        if i >= w - 1 and digits and upper + lower:
            least = rule.hexadecimal if not beyond_hex else rule.any_case if upper and lower else rule.one_case
            if np.log2(w) - total / w >= least * part:
                start = i + 1 - w
                if found and start <= found[-1][1]:
                    found[-1] = (found[-1][0], i + 1)
                else:
                    found.append((start, i + 1))
    whole: list[tuple[int, int]] = []
    for start, end in found:
        done = whole[-1][1] if whole else 0
        if end > done:
            while start > done and text[start - 1].isalnum():
                start -= 1
            end = LETTERS_AND_DIGITS.match(text, end).end() if text[end - 1].isalnum() else end
            if whole and start <= done:
                start = whole.pop()[0]
            whole.append((start, end))
    return whole


def find_secrets(text: str, rule: Entropy = Entropy()) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind; entropy adds only what no pattern found."""
    spans = []
    if ":" in text or "=" in text:
        spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    runs = [(m.start(), m[0]) for m in CANDIDATE.finditer(text)]
    for at, run in runs:
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            spans += [(kind, at + m.start(), at + m.end()) for m in pattern.finditer(run)]
    known, i, done = sorted((s, e) for _, s, e in spans), 0, 0
    for at, run in runs:
        if not MIXED.search(run):
            continue
        done, rest = max(done, at), []
        while i < len(known) and known[i][0] < at + len(run):
            rest.append((done, known[i][0]))
            done, i = max(done, known[i][1]), i + 1
        for start, end in [*rest, (done, at + len(run))]:
            left = text[start:end]
            if len(left) >= SHORTEST and MIXED.search(left) and not allowed(left):
                spans += [("entropy", start + a, start + b) for a, b in random_stretches(left, rule)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret, overlapping ones together, replaced by a mark."""
    parts, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def scan_documents(docs: DataFrame) -> DataFrame:
    """doc_id and its `secrets`, an array of (kind, start, stop), for every row; a null text has none."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    secret = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def scan(batches):
        for rows, texts in text_slices(batches):
            found = [[dict(zip(("kind", "start", "stop"), s)) for s in find_secrets(t)] for t in texts]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, secret)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, secrets array<struct<kind: string, start: int, stop: int>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, how many secrets of each patterned kind it holds, and all spans as kind:start:end."""
    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))))

    found = scan_documents(docs)
    of_kind = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(of_kind) - F.size(F.array_remove(of_kind, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns with secrets taken out of `text` and n_chars counted again where a text changed."""
    at = docs.columns.index("text")

    def clean(batches):
        for rows, _ in text_slices(batches):
            texts = rows.column(at).to_pylist()
            yield rows.set_column(at, rows.schema.field(at), pa.array([t and redact(t) for t in texts], rows.schema.field(at).type))

    cleaned = docs.mapInArrow(clean, docs.schema)
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")) if "n_chars" in docs.columns else cleaned
