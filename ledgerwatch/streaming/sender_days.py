"""Which units of the scored table a micro-batch has to read.

Beside the table lies a narrow list of how many rows each sender has in each
layout unit, written once for every version of the table.  With it, a
micro-batch reads the days its senders' new rows can change and the few
earlier days that those need as history, instead of the whole table.  The list
only saves reading: units that it lacks, as after a stop, are read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rules import DEFAULT_RULES, RiskRules
from ..schema import FACT_SCHEMA, LAYOUT_COLUMNS
from ..sources.tables import finished_folders, live_units, read_folders, touched_units, unit_of

SENDER_DAYS = "_sender_days"
_SCHEMA = T.StructType(
    [FACT_SCHEMA[c] for c in ("name_orig", *LAYOUT_COLUMNS)]
    + [T.StructField("rows", T.LongType()), T.StructField("last_batch", T.LongType()), T.StructField("version", T.StringType())]
)


def list_senders(spark: SparkSession, table_path: str, schema: T.StructType, batch_col: str) -> None:
    """List the senders of the units that the table's latest write added."""
    listed = finished_folders(spark, f"{table_path}/{SENDER_DAYS}")
    added: dict[str, list[str]] = {}
    for folder in live_units(spark, table_path):
        added.setdefault(folder.split("/")[0], []).append(folder)
    for version in added.keys() - listed:
        rows = read_folders(spark, table_path, schema, added[version])
        counts = rows.groupBy("name_orig", *LAYOUT_COLUMNS).agg(
            F.count(F.lit(1)).alias("rows"), F.max(batch_col).alias("last_batch")
        )
        counts.write.mode("ignore").parquet(f"{table_path}/{SENDER_DAYS}/{version}")


def _key(version: Column) -> Column:
    unit = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in reversed(LAYOUT_COLUMNS)]
    return F.concat_ws("/", version, *unit)


def needed_units(spark: SparkSession, table_path: str, new_rows: DataFrame, batch_id: int,
                 rules: RiskRules = DEFAULT_RULES) -> set[tuple]:
    """The units with rows that ``new_rows`` can change, rows those need as history, or rows of batch ``batch_id`` on.

    A sender's rows can change from its earliest new time on.  History is the
    velocity's horizon before that time and as many whole earlier days as hold
    the rows of the rolling mean.
    """
    folders = live_units(spark, table_path)
    listed = finished_folders(spark, f"{table_path}/{SENDER_DAYS}") & {f.split("/")[0] for f in folders}
    unlisted = {unit_of(f) for f in folders if f.split("/")[0] not in listed}
    if not listed:
        return unlisted
    live = ["/".join([f.split("/")[0], *(v or "" for v in reversed(unit_of(f)))]) for f in folders]
    base = f"{table_path}/{SENDER_DAYS}"
    entries = spark.read.schema(_SCHEMA).option("basePath", base).parquet(*[f"{base}/{v}" for v in sorted(listed)])
    entries = entries.where(_key(F.concat(F.lit("version="), F.col("version"))).isin(live))

    cuts = new_rows.groupBy(F.col("name_orig").alias("_sender")).agg(F.min("transaction_timestamp").alias("_cut"))
    own = entries.join(cuts, entries["name_orig"].eqNullSafe(cuts["_sender"]))
    day = F.col("transaction_date")
    earlier = day.isNotNull() & (F.col("_cut").isNull() | (day < F.to_date("_cut")))
    day_number = F.unix_date(day).cast("bigint")  # a range frame takes no plain offset on dates
    later = Window.partitionBy("_sender").orderBy(day_number.desc()).rangeBetween(Window.unboundedPreceding, -1)
    after = F.coalesce(F.sum(F.when(earlier, F.col("rows"))).over(later), F.lit(0))
    since = F.to_date(F.timestamp_add("HOUR", F.lit(-rules.velocity_horizon_hours), F.col("_cut")))
    needed = own.withColumn("_after", after).where(
        day.isNull() | (day >= since) | (F.col("_after") < rules.window_rows - 1)
    )
    return unlisted | touched_units(needed) | touched_units(entries.where(F.col("last_batch") >= batch_id))
