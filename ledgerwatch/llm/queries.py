"""The corpus operators as jobs over a folder of tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from ..sources.tables import read_table
from . import bpe, fingerprints, language, lexical, neighbours, packing, passages, quality, secrets, sharding, simhash, wavelet, whitening


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark, tables_dir):
    return quality.scored_with_fold(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def token_round_trip(spark, tables_dir):
    return bpe.token_round_trip(read_table(spark, tables_dir, "documents"), word_tokenizer())


def document_secrets(spark, tables_dir):
    return secrets.secret_report(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark, tables_dir):
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer())


def token_shards(spark, tables_dir):
    return wavelet.read_documents(wavelet.write_shards(read_table(spark, tables_dir, "documents"), word_tokenizer()))


def document_shards(spark, tables_dir):
    return sharding.shards_by_bytes(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark, tables_dir):
    return simhash.duplicate_components(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark, tables_dir):
    return fingerprints.compare_with_next(read_table(spark, tables_dir, "documents"))


def document_languages(spark, tables_dir):
    return language.identified_with_fold(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark, tables_dir):
    return neighbours.neighbours_of_every_hundredth(read_table(spark, tables_dir, "embeddings"))


def unrepeated_texts(spark, tables_dir):
    return passages.kept_words(read_table(spark, tables_dir, "documents"))


def best_documents(spark, tables_dir):
    return lexical.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def whitened_vectors(spark, tables_dir):
    return whitening.whitened_components(read_table(spark, tables_dir, "embeddings"))
