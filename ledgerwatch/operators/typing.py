"""Typing raw JSON events into the 14 event columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import TYPED_FIELDS

# The 14 keys as they are read: money as exact decimals, since numbers read as
# text pass through a double, and the rest as text.  Text is then cast with ANSI
# casts, so a value that does not fit its type fails the job instead of becoming
# NULL.
_EVENT_TEXT = T.StructType([
    T.StructField(key, dtype if isinstance(dtype, T.DecimalType) else T.StringType()) for key, _, dtype in TYPED_FIELDS
])


def typed_event_columns(variant: Column) -> list[Column]:
    """The 14 typed columns read from a parsed event object.

    Keys match case-sensitively at the top level; a missing key or a JSON
    null gives NULL; extra keys are ignored; a present value that cannot be
    cast to its declared type makes the job fail.  ``timestamp`` becomes
    ``transaction_timestamp``.
    """
    return [
        F.variant_get(variant, f"$.{key}", dtype.simpleString()).alias(name)
        for key, name, dtype in TYPED_FIELDS
    ]


def parse_raw(raw: DataFrame, json_col: str = "raw_json", keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the raw table: one row per raw row, ``loaded_at`` dropped unless kept.

    Each event is parsed once, reading only the 14 expected top-level keys
    (case-sensitive) and skipping the rest, such as long memo fields; what was
    read as text is then cast to the declared types.  A missing key or a JSON null
    gives NULL; malformed JSON or an uncastable value fails the job.
    """
    parsed = raw.select(*keep, F.from_json(F.col(json_col), _EVENT_TEXT, {"mode": "FAILFAST"}).alias("_event"))
    return parsed.select(
        *keep, *[F.col("_event")[key].cast(dtype).alias(name) for key, name, dtype in TYPED_FIELDS]
    )
