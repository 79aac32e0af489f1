"""Connected components of the money-movement graph, as DataFrame iterations.

Each account starts labelled with its own name.  In one round every account
takes the smallest label among itself and its neighbours, passes that label on
to the account its old label names, and then jumps to its new label's label.
Whole trees of labels join at once, so the rounds grow with the logarithm of a
path's length.  Rounds repeat until no label changes; each is written to the
shared work folder and read back, so lineage stays short and the one join with
the edges runs once, and older rounds' folders are removed.  A hub account's
many edges are combined by the map-side partial aggregation of the minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import OUTBOUND_TYPES
from ..sources.tables import materialize, remove_scratch


def transfer_edges(typed: DataFrame) -> DataFrame:
    """Distinct undirected account pairs linked by an outbound movement."""
    rows = typed.where(
        F.col("type").isin(*OUTBOUND_TYPES) & F.col("name_orig").isNotNull() & F.col("name_dest").isNotNull()
    ).select(F.col("name_orig").alias("a"), F.col("name_dest").alias("b"))
    return rows.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def component_labels(edges: DataFrame, rounds: list[int] | None = None) -> DataFrame:
    """(v, label) for every end of the edges (a, b); label is the smallest node of v's component.

    The number of rounds taken is appended to ``rounds`` when given.
    """
    spark = edges.sparkSession
    made: list[str] = []

    def cut(df: DataFrame, label: str = "graph") -> DataFrame:
        return materialize(df, spark, label, made)

    both = materialize(edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
                       .select(F.col("e.a").alias("src"), F.col("e.b").alias("dst")), spark, "graph-edges")
    labels = cut(both.groupBy(F.col("src").alias("v")).agg(F.least(F.min("dst"), F.col("src")).alias("label")))
    n = 0
    while True:
        n += 1
        near = both.join(labels, both["src"] == labels["v"]).groupBy("dst").agg(F.min("label").alias("_near"))
        seen = labels.join(near, labels["v"] == near["dst"]).select("v", F.least("label", "_near").alias("label"), F.col("label").alias("_old"))
        spread = cut(seen.select(F.explode(F.array(
            F.struct("v", "label", "_old"),
            F.struct(F.col("_old").alias("v"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("_old")),
        )).alias("s")).select("s.*").groupBy("v").agg(F.min("label").alias("label"), F.max("_old").alias("_old")))
        root = spread.select(F.col("v").alias("_root"), F.col("label").alias("_of_root"))
        jumped = cut(spread.join(root, spread["label"] == root["_root"]).select(
            "v", F.least("label", "_of_root").alias("label"), (F.least("label", "_of_root") != F.col("_old")).alias("_changed")
        ))
        remove_scratch(spark, made[:-1])
        del made[:-1]
        labels = jumped.select("v", "label")
        if jumped.where("_changed").limit(1).count() == 0:
            break
    if rounds is not None:
        rounds.append(n)
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """(account, component, component_size); component is the smallest name."""
    labels = component_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("account"), F.col("label").alias("component"), "component_size"
    )
