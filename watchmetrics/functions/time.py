"""Time helpers that do not depend on the session time zone.

Days and windows are computed from epoch microseconds, so a job gives the same
UTC days and epoch-aligned windows whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def epoch_bucket(ts: Column, seconds: float) -> Column:
    """Start of the epoch-aligned, half-open window of ``seconds`` that holds ``ts``."""
    width = int(round(seconds * 1_000_000))
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1e6)


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_spine(spark: SparkSession, first, last, name: str = "metric_date") -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive, generated on the executors."""
    first, last = as_date(first), as_date(last)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name)
    )
