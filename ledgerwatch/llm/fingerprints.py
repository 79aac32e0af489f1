"""Document fingerprints by consistent weighted sampling, with Spark functions only.

A text's terms are its words, weighted by how often they occur.  For each
sample and term, a hash stands for draws r and c from the Gamma(2, 1)
distribution and b from [0, 1).  With t = floor(ln(weight) / r + b), the term
that makes c * exp(-r * (t + 1 - b)) smallest is sampled, together with t.  Two
texts share a sample with the probability of their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Samples in a fingerprint.
SAMPLES = 32
#: Spread of the sampled values over the upper half of a 64-bit integer.
SCALE = float(1 << 27)


def _sample(k: int) -> Column:
    """The value of `term` with `log_weight` in sample k, above 32 bits that name the term and t."""
    draws = F.xxhash64("term", F.lit(k))

    def uniform(shift: int) -> Column:
        return (F.shiftrightunsigned(draws, shift).bitwiseAND(F.lit(4095)) + 0.5) / 4096.0

    r, c, b = -F.log(uniform(0) * uniform(12)), -F.log(uniform(24) * uniform(36)), uniform(48)
    t = F.floor(F.col("log_weight") / r + b)
    value = F.least((c * F.exp(-r * (t + 1 - b)) * SCALE).cast("long"), F.lit((1 << 31) - 1))
    return F.shiftleft(value, 32).bitwiseOR((F.col("term").bitwiseAND(F.lit(0xFFFFFFFF)) + t * 2654435761).bitwiseAND(F.lit(0xFFFFFFFF)))


def sampled(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """The keys of each row and its fingerprint, an array of longs, from the column `text`.

    The keys must name a row.  Texts without words share one fingerprint.
    """
    words = texts.select(*keys, F.explode(F.split(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), "\\s+")).alias("word"))
    terms = words.select(*keys, F.xxhash64("word").alias("term")).groupBy(*keys, "term").agg(F.log(F.count(F.lit(1))).alias("log_weight"))
    least = terms.groupBy(*keys).agg(*(F.min(_sample(k)).alias(f"s{k}") for k in range(samples)))
    return least.select(*keys, F.array(*(F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF)) for k in range(samples))).alias("fingerprint"))


def likeness(a: str, b: str, samples: int = SAMPLES) -> Column:
    """The share of equal samples, which estimates the generalised Jaccard similarity."""
    return sum((F.col(a)[k] == F.col(b)[k]).cast("int") for k in range(samples)) / F.lit(float(samples))


def as_text(fingerprint: str) -> Column:
    """Eight hexadecimal digits for each sample."""
    return F.lower(F.concat_ws("", F.transform(fingerprint, lambda s: F.lpad(F.hex(s), 8, "0"))))


def in_stretches(docs: DataFrame, stretches: int) -> DataFrame:
    """doc_id and text in stretches of ascending doc_id.

    Each stretch ends with a copy of the first row of the next one, and the last
    with one of the first of all, so every row's successor is in its stretch.
    """
    shares = [i / stretches for i in range(1, stretches)]
    limits = docs.agg(F.percentile_approx("doc_id", shares).alias("l")).collect()[0]["l"] if shares else []
    below = F.lit(0)
    limits = sorted(set(limits or []))
    if limits:
        below = F.coalesce(F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x < F.col("doc_id"))), F.lit(0))
    placed = docs.select("doc_id", "text", below.alias("stretch"))
    first = placed.groupBy("stretch").agg(F.min("doc_id").alias("first"))  # one row per stretch
    order = Window.orderBy("stretch")
    last = F.max("stretch").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first = first.select(F.col("stretch").alias("_of"), "first", F.coalesce(F.lag("stretch").over(order), last).alias("before"))
    found = placed.join(F.broadcast(first), (F.col("stretch") == F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    own, copy = F.struct("stretch", F.lit(0).alias("copy")), F.struct(F.col("before").alias("stretch"), F.lit(1).alias("copy"))
    at = F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    return found.select("doc_id", "text", at.alias("at")).select("doc_id", "text", "at.stretch", "at.copy")


def compare_with_next(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of each text, of an edited text, and how alike they and the next document's are.

    The edit puts the start of the next document, by doc_id and after the last
    the first, in place of the text's second half.  A null text counts as empty.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = in_stretches(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), 4 * partitions)
    rows = rows.repartition(4 * partitions, "stretch")  # a text's words take many times its room, so tasks stay small
    order = Window.partitionBy("stretch").orderBy("copy", "doc_id", F.xxhash64("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.select("stretch", "copy", "doc_id", "text", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next"))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    rows = rows.select("stretch", "copy", "place", "doc_id", "text", edited.alias("edited"))
    facts = rows.where("copy = 0").select("stretch", "place", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))

    both = F.explode(F.array(F.struct(F.lit(0).alias("edit"), "text"), F.struct(F.lit(1).alias("edit"), F.col("edited").alias("text"))))
    prints = sampled(rows.select("stretch", "place", both.alias("v")).select("stretch", "place", "v.edit", "v.text"), ["stretch", "place", "edit"], samples)
    pairs = prints.groupBy("stretch", "place").agg(*(F.max(F.when(F.col("edit") == e, F.col("fingerprint"))).alias(n) for e, n in enumerate(("own", "changed"))))
    pairs = pairs.withColumn("next", F.lead("own").over(Window.partitionBy("stretch").orderBy("place")))
    return facts.join(pairs, ["stretch", "place"]).select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed", samples).alias("near_edited"), likeness("own", "next", samples).alias("near_next"),
    )
