"""Table I/O: named input tables, scratch locations and the clustered fact table.

The fact table is Parquet laid out by ``type``, ``is_fraud`` and then
``transaction_date`` (one folder, or unit, per combination), so filters on type
and fraud label read only matching files and a refresh rewrites only the dates
it touches.  Writes go through a rebalance on the layout columns, which lets
adaptive execution split a large unit over many tasks instead of one task per
unit.

Every write puts its units into a new ``version=`` folder and then publishes
them all at once by adding one small file to ``_live``, which lists the unit
folders that make up the table.  Readers follow the newest list, so they see
the table before or after a write and never between, and a write that stops
early changes nothing.  One writer at a time is assumed.  Replaced folders stay
for readers that still use them; those no list names can be deleted at leisure.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import FACT_COLUMNS, FACT_SCHEMA, LAYOUT_COLUMNS

# Upper bound on rows per written file, so one unit becomes many files.
MAX_RECORDS_PER_FILE = 5_000_000
# Tables and work files take about a quarter less space with it than with the default.
COMPRESSION = "zstd"
# Folder of the lists of live unit folders.
LIVE = "_live"
# Stored flag that tells an empty type from a NULL one, which share a folder.
EMPTY_TYPE = "type_is_empty"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder), which a cluster points at shared storage.  Nothing local to one
    machine is used.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/ledgerwatch/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, label: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: cuts lineage and
    fixes non-deterministic columns (fresh ids, clocks) once.  The folder is
    appended to ``made`` when given, so the caller can remove it with
    :func:`remove_scratch` once nothing reads it."""
    path = scratch_path(spark, label)
    df.write.parquet(path, compression=COMPRESSION)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_scratch(spark: SparkSession, paths: list[str]) -> None:
    """Delete scratch folders this run made (see :func:`materialize`).

    Only folders under this library's area of the work folder are accepted,
    so a table path can never be removed by mistake.
    """
    area = f"{shared_work_dir(spark)}/ledgerwatch/"
    for path in paths:
        if not path.startswith(area):
            raise ValueError(f"not a scratch folder: {path}")
        fs, folder = _hadoop_folder(spark, path)
        fs.delete(folder, True)


def _hadoop_folder(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it takes it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def has_file(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, folder = _hadoop_folder(spark, path)
    return fs.exists(folder)


def finished_folders(spark: SparkSession, path: str) -> set[str]:
    """The names of the folders in ``path`` whose write has finished."""
    fs, pattern = _hadoop_folder(spark, f"{path}/*/_SUCCESS")
    return {f.getPath().getParent().getName() for f in fs.globStatus(pattern) or []}


def _newest_list(spark: SparkSession, table_path: str) -> int | None:
    fs, folder = _hadoop_folder(spark, f"{table_path}/{LIVE}")
    if not fs.exists(folder):
        return None
    numbers = [n for n in (f.getPath().getName() for f in fs.listStatus(folder)) if n.isdigit()]
    return max(map(int, numbers), default=None)


def table_version(spark: SparkSession, table_path: str) -> int:
    """How often the table has been published."""
    return _newest_list(spark, table_path) or 0


def live_units(spark: SparkSession, table_path: str, version: int | None = None) -> list[str] | None:
    """The unit folders that make up the table now or at an earlier version, relative to it; None before its first write."""
    number = version or _newest_list(spark, table_path)
    if number is None:
        return None
    return [r["value"] for r in spark.read.text(f"{table_path}/{LIVE}/{number:012d}").collect()]


def _publish(spark: SparkSession, table_path: str, folders: list[str]) -> None:
    number = (_newest_list(spark, table_path) or 0) + 1
    fs, draft = _hadoop_folder(spark, f"{table_path}/{LIVE}/draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray("".join(f"{f}\n" for f in sorted(folders)), "utf-8"))
    out.close()
    _, final = _hadoop_folder(spark, f"{table_path}/{LIVE}/{number:012d}")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another writer has published to {table_path}")


def unit_of(folder: str) -> tuple:
    """A unit folder's layout values as text, None for NULL."""
    values = [part.split("=", 1)[1] for part in folder.split("/")[1:]]
    return tuple(None if v == "__HIVE_DEFAULT_PARTITION__" else unquote(v) for v in values)


def touched_units(df: DataFrame) -> set[tuple]:
    """The layout units of ``df``'s rows, as text; one row per unit comes to the driver.

    An empty type shares the folder of a NULL one.
    """
    unit = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in LAYOUT_COLUMNS]
    return {tuple(r) for r in df.select(*unit).distinct().collect()}


def replace_units(spark: SparkSession, table_path: str, rows: DataFrame, units: set[tuple] | None = None) -> None:
    """Make ``rows`` the whole content of ``units`` (None: of the table), in one step.

    ``rows`` may read the table itself.  A unit without rows disappears.
    """
    version = f"version={uuid.uuid4().hex}"
    (
        rows.withColumn(EMPTY_TYPE, F.col("type") == "")
        .hint("rebalance", *LAYOUT_COLUMNS)
        .write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*LAYOUT_COLUMNS)
        .parquet(f"{table_path}/{version}", compression=COMPRESSION)
    )
    fs, pattern = _hadoop_folder(spark, f"{table_path}/{version}/*/*/*")
    written = ["/".join(f.getPath().toString().split("/")[-4:]) for f in fs.globStatus(pattern) or []]
    kept = [] if units is None else [f for f in live_units(spark, table_path) or [] if unit_of(f) not in units]
    _publish(spark, table_path, kept + written)


def read_units(spark: SparkSession, table_path: str, schema: T.StructType, units: set[tuple] | None = None) -> DataFrame:
    """The table's rows with the columns of ``schema``; with ``units``, only those units' folders are read."""
    folders = live_units(spark, table_path)
    if folders is None:
        raise FileNotFoundError(f"no table at {table_path}")
    if units is not None:
        folders = [f for f in folders if unit_of(f) in units]
    return read_folders(spark, table_path, schema, folders)


def read_folders(spark: SparkSession, table_path: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    """The rows of some of the table's unit folders."""
    stored = T.StructType([*schema.fields, T.StructField(EMPTY_TYPE, T.BooleanType())])

    def read(part: list[str]) -> DataFrame:
        return spark.read.schema(stored).option("basePath", table_path).parquet(*[f"{table_path}/{f}" for f in part])

    typed = [f for f in folders if unit_of(f)[0] is not None]
    untyped = [f for f in folders if unit_of(f)[0] is None]
    parts = [read(typed).select(*schema.names)] if typed else []
    if untyped:
        kind = F.when(F.col(EMPTY_TYPE), F.lit("")).alias("type")
        parts.append(read(untyped).select(*[kind if c == "type" else F.col(c) for c in schema.names]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_fact(spark: SparkSession, path: str, units: set[tuple] | None = None) -> DataFrame:
    """Read a fact table written by :func:`write_fact`, 21 columns in order."""
    return read_units(spark, path, FACT_SCHEMA, units).select(*FACT_COLUMNS)


def write_fact(df: DataFrame, path: str) -> None:
    """Make ``df`` the whole content of the fact table at ``path``."""
    replace_units(df.sparkSession, path, df.select(*FACT_COLUMNS))
