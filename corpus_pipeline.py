"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a table that is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm import language, packing, quality, queries, secrets, simhash
from ledgerwatch.sources.tables import materialize, read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language.keep_identified(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.first_of_each_group(docs)


def take_out_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return secrets.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", take_out_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the table `documents`."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs
