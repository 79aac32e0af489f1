"""Profiles of the raw event table: counts, schema drift, repeats, latency, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import balance_drain_ratio
from ..functions.timefn import epoch_micros
from ..schema import EVENT_KEYS, OUTBOUND_TYPES, TYPED_COLUMNS
from .typing import parse_raw


def raw_row_count(raw: DataFrame) -> DataFrame:
    """Rows landed in the raw table, every repeat counted."""
    return raw.agg(F.count(F.lit(1)).alias("row_count"))


def raw_field_completeness(raw: DataFrame, keys=EVENT_KEYS) -> DataFrame:
    """Per expected key: rows lacking it, and rows holding a JSON null."""
    v = F.parse_json("raw_json")
    parsed = raw.select(v.alias("v"))
    aggs = []
    for k in keys:
        field = F.variant_get(F.col("v"), f"$.{k}", "variant")
        aggs.append(F.count_if(field.isNull()).alias(f"m_{k}"))
        aggs.append(F.count_if(F.is_variant_null(field)).alias(f"n_{k}"))
    counts = parsed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(k).alias("field"), F.col(f"m_{k}").alias("missing"), F.col(f"n_{k}").alias("json_null"))
            for k in keys
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def raw_unexpected_keys(raw: DataFrame, expected=EVENT_KEYS) -> DataFrame:
    """Top-level keys beyond the expected ones, with the rows carrying each."""
    keys = raw.select(F.explode(F.json_object_keys("raw_json")).alias("key"))
    return keys.where(~F.col("key").isin(*expected)).groupBy("key").agg(F.count(F.lit(1)).alias("rows"))


def transaction_id_versions(typed: DataFrame) -> DataFrame:
    """Ids that arrive in two or more distinct versions (all 14 fields, NULLs equal)."""
    version = F.struct(*TYPED_COLUMNS)
    return (
        typed.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count_distinct(version).alias("versions"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("versions") >= 2)
    )


def dedupe_raw_loads(raw: DataFrame) -> DataFrame:
    """One row per distinct raw text with its first and last load and load count."""
    return raw.groupBy("raw_json").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("load_count"),
    )


def ingest_latency_summary(raw: DataFrame) -> DataFrame:
    """Per load date: how long events took from producer clock to the raw table."""
    typed = parse_raw(raw, keep=("loaded_at",)).select("loaded_at", "ingested_at")
    latency = (epoch_micros("loaded_at") - epoch_micros("ingested_at")) / F.lit(1_000_000.0)
    return (
        typed.select(F.to_date("loaded_at").alias("load_date"), latency.alias("lat"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("lat").alias("n_timed"),
            F.count_if(F.col("lat") > 60).alias("n_over_60s"),
            F.max("lat").alias("max_latency_s"),
            F.avg("lat").alias("mean_latency_s"),
        )
    )


def hot_sender_skew_report(typed: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest senders and their share of all rows (a top-k report)."""
    per_sender = typed.where(F.col("name_orig").isNotNull()).groupBy("name_orig").agg(
        F.count(F.lit(1)).alias("rows")
    )
    order = [F.col("rows").desc(), F.col("name_orig").asc()]
    top = per_sender.orderBy(*order).limit(k)
    total = typed.agg(F.count(F.lit(1))).scalar()
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order))  # over the k rows only
    return top.select(rank.cast("int").alias("rank"), "name_orig", "rows", (F.col("rows") / total).alias("share"))


def with_drain_ratio(typed: DataFrame) -> DataFrame:
    return typed.withColumn("balance_drain_ratio", balance_drain_ratio("old_balance_orig", "new_balance_orig"))


def drain_ratio_buckets(typed: DataFrame) -> DataFrame:
    """Rows per (type, drain-ratio bucket) for the drain chart."""
    r = F.col("balance_drain_ratio")
    bucket = (
        F.when(r < 0, "negative")
        .when(r == 0, "zero")
        .when(r <= 0.25, "(0,0.25]")
        .when(r <= 0.5, "(0.25,0.5]")
        .when(r <= 0.75, "(0.5,0.75]")
        .when(r < 1, "(0.75,1)")
        .otherwise("full")
    )
    return (
        with_drain_ratio(typed)
        .where(F.col("type").isNotNull() & r.isNotNull())
        .groupBy("type", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def sender_daily_activity(typed: DataFrame) -> DataFrame:
    """Per sender and day: rows, outbound rows and amount, balance drains."""
    outbound = F.col("type").isin(*OUTBOUND_TYPES)
    return (
        with_drain_ratio(typed)
        .where(F.col("name_orig").isNotNull() & F.col("transaction_timestamp").isNotNull())
        .groupBy("name_orig", F.to_date("transaction_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.count_if(outbound).alias("outbound_txns"),
            F.coalesce(F.sum(F.when(outbound, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("outbound_amount"),
            F.count_if(F.col("balance_drain_ratio") >= 1).alias("drains"),
        )
    )
