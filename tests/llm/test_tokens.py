import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm import bpe, packing, queries, wavelet
from ledgerwatch.llm.lexicon import TextDecoder, TextEncoder, WordAutomaton, compile_words

# Made-up texts with what encoders get wrong: marks, scripts, odd white space, special tokens, long runs.
ODD = [None, "", " ", "Hello  World's 42!!", "<|endoftext|> a<|ENDOFTEXT|>b<|startoftext|>", "É é İ ΑΣ ſ ﬁ", "\x00a\x1cb\u0085c d　e", "日本 👩‍👧 ١٢ ½", "a" * 5000, "x.,;" * 300, "the the the"]


@pytest.fixture(scope="module")
def path():
    return queries.word_tokenizer()


@pytest.fixture(scope="module")
def encoder(path):
    return TextEncoder(bpe.tokenizer_json(path), memory=200)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_odd_texts_encode_and_decode_as_the_tokenizer_does(encoder, tokenizer):
    decoder = TextDecoder(encoder.spec)
    for text, ids in zip(ODD, encoder.encode(ODD)):
        assert ids.tolist() == ids_of(tokenizer, text)
        assert decoder.decode(ids) == tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aàést'., \n<|>0½Σ"), st.characters(max_codepoint=0x24F))), max_size=4))
def test_any_latin_text_encodes_as_the_tokenizer_does(encoder, tokenizer, texts):
    assert [i.tolist() for i in encoder.encode(texts)] == [ids_of(tokenizer, t) for t in texts]


@pytest.mark.parametrize("texts", [["the", "the\x00"], ["the\x00", "the"], ["the\x00 the the\x00\x00"]])
def test_nul_at_the_end_of_a_word_counts(path, tokenizer, texts):
    encoder = TextEncoder(bpe.tokenizer_json(path), memory=200)
    for batch in (texts, *([t] for t in texts)):
        assert [i.tolist() for i in encoder.encode(batch)] == [ids_of(tokenizer, t) for t in batch]


def test_automaton_numbers_its_words_and_no_others():
    words = [b"tap", b"taps", b"top", b"tops", b"stop", b"stops", b"t"]
    automaton = WordAutomaton(compile_words(words, {w: list(w) for w in words}))
    numbers = automaton.numbers([*sorted(words), b"", b"ta", b"tapsy", b"zebra"])
    assert numbers.tolist() == [*range(7), -1, -1, -1, -1]
    assert len(automaton.final) < 10  # "tap" and "top" share their ends
    assert automaton.ids[automaton.starts[1] : automaton.starts[2]].tolist() == list(b"stops")


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_round_trip_job_covers_odd_rows_and_empty_tables(spark, path, tokenizer):
    rows = {r["doc_id"]: r["n_tokens"] for r in bpe.token_round_trip(frame(spark, ODD), path).collect()}
    assert rows == {i: len(ids_of(tokenizer, t)) for i, t in enumerate(ODD)}
    assert bpe.token_round_trip(frame(spark, ODD).limit(0), path).count() == 0


@given(st.lists(st.integers(0, 300), max_size=400))
@settings(max_examples=60, deadline=None)
def test_wavelet_matrix_answers_as_a_list_does(values):
    matrix = wavelet.WaveletMatrix.build(np.array(values, np.uint32))
    assert matrix.values().tolist() == values
    for v in {*values[:5], 7}:
        places = [i for i, x in enumerate(values) if x == v]
        assert matrix.locate(v) == places and matrix.count(v, len(values) // 2) == sum(i >= len(values) // 2 for i in places)
    assert all(matrix.access(i) == v for i, v in enumerate(values[:20]))


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_shards_give_back_every_token_in_order(spark, path, tokenizer, id_type):
    docs = frame(spark, ODD).withColumn("doc_id", F.col("doc_id").cast(id_type))
    manifest = wavelet.write_shards(docs, path, matrix_tokens=100)
    assert manifest.count() >= 2
    start = 0
    for i, (row, text) in enumerate(zip(wavelet.read_documents(manifest, id_type).orderBy(F.col("doc_id").cast("int")).collect(), ODD)):
        if id_type == "long":
            assert row["start"] == start
        ids = np.array([*ids_of(tokenizer, text), packing.END_ID], "<u4")
        assert (int(row["doc_id"]), row["n_tokens"], row["ids_crc32"]) == (i, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_each_task_writes_one_file_that_answers_for_all_its_tokens(spark, path, tokenizer):
    docs = frame(spark, ODD * 3).coalesce(1)
    manifest = wavelet.write_shards(docs, path, matrix_tokens=50).orderBy("start").collect()
    files = list(dict.fromkeys(r["path"] for r in manifest))
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions")) < len(manifest)
    tokens = [i for text in ODD * 3 for i in (*ids_of(tokenizer, text), packing.END_ID)]
    for uri in files:
        own, start = wavelet.TokenFile(uri), min(r["start"] for r in manifest if r["path"] == uri)
        want = tokens[start : start + len(own)]
        assert [own.access(i) for i in range(len(own))] == want
        for value in {packing.END_ID, want[0], 48_000}:
            assert own.count(value) == want.count(value) and list(own.locate(value)) == [i for i, x in enumerate(want) if x == value]
        with pytest.raises(IndexError):
            own.access(len(own))


def test_an_empty_table_has_no_shards(spark, path):
    assert wavelet.read_documents(wavelet.write_shards(frame(spark, ODD).limit(0), path)).count() == 0


def test_packing_keeps_every_limit(spark, path):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    for capacity in (packing.Capacity(100), packing.Capacity(100, 3, 12_000, (1, 1, 1)), packing.Capacity(100, 4, rule="dot")):
        bins, offsets = packing.best_fit(lengths, capacity)
        for b in range(bins.max() + 1):
            own = np.argsort(offsets[bins == b])
            held = lengths[bins == b][own]
            assert (np.cumsum(held) - held == offsets[bins == b][own]).all()
            assert held.sum() <= 100 and len(held) <= capacity.limits()[1] and (held**2).sum() <= capacity.limits()[2]
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), packing.Capacity(100))
    pieces = packing.pack_documents(frame(spark, ODD), path, packing.Capacity(64)).collect()
    assert {r["doc_id"] for r in pieces} == set(range(len(ODD))) and max(r["offset"] + r["length"] for r in pieces) <= 64
