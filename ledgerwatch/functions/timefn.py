"""Time helpers: step hours, ISO text, calendar columns, epoch microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Step 0 of the simulated month.
BASE_TIME = "2024-01-01 00:00:00"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def step_to_timestamp(step: Column | str, base: str = BASE_TIME) -> Column:
    """Zone-less timestamp ``base`` plus ``step`` whole hours."""
    return F.timestamp_add("HOUR", _c(step), F.lit(base).cast("timestamp_ntz"))


def iso_timestamp(ts: Column | str) -> Column:
    """ISO text ``yyyy-MM-ddTHH:mm:ss[.ffffff]``; the fraction is dropped when zero."""
    text = F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(text, r"\.000000$", "")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(ts))


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_c(ts))


def day_of_week(ts: Column | str) -> Column:
    """Three-letter English weekday, such as ``Wed``."""
    return F.dayname(_c(ts))


def transaction_date(ts: Column | str) -> Column:
    return F.to_date(_c(ts))
