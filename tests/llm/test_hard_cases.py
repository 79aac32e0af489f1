"""Cases that once stopped a whole job, plain versions of the operators, and the pipeline from end to end."""

import random
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerwatch.llm import fingerprints, language, packing, quality, queries, secrets, sharding, simhash
from ledgerwatch.sources.tables import read_table

# Made-up names as they occur in addresses, shops and code; none is a secret.
PARTS = [
    "apple-iphone-{n}-pro-max-{m}gb", "covid-{n}-vaccine-dose-{m}-of-3", "articles/2024/05/{n}/how-to-build-3d-models-in-{m}-steps", "utf{n}_general_ci_{m}",
    "wp-content/uploads/2019/{n}/IMG_201907{m}", "node_modules/core-js/es{n}/array{m}", "nike-air-max-{m}-mens-size-{n}", "python{n}_site_packages_20{m}",
    "Lenovo-ThinkPad-X{n}-Carbon-Gen{m}-16GB", "samsung-galaxy-s{n}-ultra-5g-{m}gb", "release_notes_v{n}_build_{m}", "src/test/java/Suite{n}/CaseNumber{m}",
]
NAMES = [p.format(n=n, m=m) for p in PARTS for n, m in ((7, 12), (9, 64), (11, 30), (12, 45), (2, 99), (10, 28), (3, 17), (8, 51), (4, 73))]


def test_names_stay_and_keys_go():
    taken = [n for n in NAMES if secrets.redact(f"see {n} now") != f"see {n} now"]
    assert len(NAMES) > 100 and len(taken) <= 0.02 * len(NAMES), taken
    r = random.Random(1)  # made-up keys
    keys = ["".join(r.choices(string.ascii_letters + string.digits, k=32)) for _ in range(300)]
    assert sum(secrets.redact(k) == "[secret]" for k in keys) > 0.95 * len(keys)


@pytest.mark.parametrize("run", ["-" * 24, "0" * 21, "A" * 40])
def test_long_runs_of_one_character(spark, run):
    key = "7d4a6d158c9Kq2LmZ8pT4vW"  # made up
    texts = [run + key, key + run, key[:11] + run + key[11:], run + "7d4a6d158c9"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert secrets.secret_report(rows).count() == 4
    left = {r["doc_id"]: r["text"] for r in secrets.redact_documents(rows).collect()}
    assert len(left) == 4 and key not in left[0] + left[1]


def test_base_spans_equal_plain_patterns():
    r = random.Random(2)
    pieces = ["password", "Token", "api_key", "=", ": ", "'", "AKIA", "0" * 25, "deadbeef", "ABCDEFGHIJKLMN", " ", "\n", "é", "x" * 22, "-", "/"]
    kinds = {  # kind: pattern, group, least length
        "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16),
    }
    for _ in range(3000):
        text = "".join(r.choices(pieces, k=r.randint(1, 12)))
        want = [(m.start(), list(kinds).index(k), m.end()) for k, (p, g, least) in kinds.items() for m in re.finditer(p, text) if len(m[g]) >= least]
        got = [(a, list(kinds).index(k), b) for k, a, b in secrets.find_secrets(text) if k in kinds]
        assert got == sorted(want), text


def test_largest_word_hashes_give_samples(spark):
    terms = spark.createDataFrame([((1 << 63) - 1, 3.0), (-(1 << 63), 0.0)], "term long, log_weight double")
    assert terms.select(*(fingerprints._sample(k).alias(f"s{k}") for k in range(8))).where("s0 is not null").count() == 2


@pytest.fixture(scope="module")
def planted(spark, small_dir):
    """Given documents with extra columns, and made-up ones: copies, a secret, a text of junk and one without letters."""
    docs = read_table(spark, small_dir, "documents")
    good = read_table(spark, small_dir, "labels").where("quality = 1").join(docs, "doc_id").where("n_chars between 500 and 3000 and lang = 'en'").orderBy("doc_id").first()["text"]
    words = good.split()
    texts = {
        9_000_001: good, 9_000_002: good.upper(), 9_000_003: " ".join(words[: len(words) // 2] + ["password=Zk3vQ9xW2mT7"] + words[len(words) // 2 :]) + " and a few more words at the end", 9_000_004: "12 34 56 " * 40, 9_000_005: None,
    }
    extra = spark.createDataFrame([(i, t, None, "made-up", len(t or "")) for i, t in texts.items()], docs.schema)
    rows = docs.unionByName(extra)
    for name in ("count", "row", "part", "n", "key", "score", "label", "quality", "shard", "stretch", "leaf", "simhash"):
        rows = rows.withColumn(name, F.lit(1))
    return rows


def test_extra_columns_clash_with_nothing(spark, small_dir, planted):
    labels, n = read_table(spark, small_dir, "labels"), planted.count()
    for found in (quality.scored_with_fold(planted, labels), language.identified_with_fold(planted), simhash.duplicate_components(planted), sharding.shards_by_bytes(planted), fingerprints.compare_with_next(planted)):
        assert found.count() == n


def test_pipeline_keeps_good_texts_once_and_packs_every_token(spark, small_dir, planted):
    docs, seen = planted, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        seen[name] = {r["doc_id"] for r in docs.select("doc_id").distinct().collect()}
        if name == "secret scans":
            kept = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
            assert not any("Zk3vQ9xW2mT7" in t for t in kept.values())
    assert 9_000_004 not in seen["language ID"] and 9_000_005 not in seen["language ID"]
    assert 9_000_001 in seen["language ID"] and not {9_000_001, 9_000_002} & seen["SimHash near-dedup"]
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    pieces = {}
    for p in docs.collect():
        pieces.setdefault(p["doc_id"], {})[p["piece"]] = p
    assert pieces.keys() == kept.keys()
    for i, text in kept.items():
        ids = np.append(tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID).astype("<u4")
        for k, p in pieces[i].items():
            part = ids[k * 4096 : (k + 1) * 4096]
            assert (p["start"], p["length"], p["ids_crc32"]) == (k * 4096, len(part), zlib.crc32(part))
        assert len(pieces[i]) == -(-len(ids) // 4096)
