"""A distributed, seeded generator of uniform stand-in events for scale runs.

Every column is drawn from its own seeded hash of the row number, so columns
are independent, the same parameters always give the same rows, and the
generation runs on the executors with no data passing through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmetrics.functions.time import as_date, utc_date
from watchmetrics.schemas import DEVICE_TYPES, EVENT_TYPES, STORED_EVENT_COLUMNS


def _draw(seed: int, salt: str, k: int) -> Column:
    """A near-uniform integer in [0, k) from the row id, independent per salt."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt)), F.lit(k))


def _numbered(prefix: str, number: Column, width: int) -> Column:
    """A name with a number of at least ``width`` digits; longer numbers stay whole."""
    digits = number.cast("string")
    return F.concat(F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0")))


def synthetic_events(spark: SparkSession, n: int = 120_000, users: int = 400, movies: int = 50, days: int = 8,
                     last_day=None, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` uniform events in the stored-event schema over ``days`` days ending at
    ``last_day`` (default: yesterday, UTC), ``users`` users and ``movies`` movies."""
    last = as_date(last_day) if last_day is not None else (
        dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1))
    first_second = (last - dt.timedelta(days=days - 1) - dt.date(1970, 1, 1)).days * 86400
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    types = F.array(*[F.lit(t) for t in EVENT_TYPES])
    devices = F.array(*[F.lit(d) for d in DEVICE_TYPES])
    ts_s = F.lit(first_second) + _draw(seed, "day", days) * 86400 + _draw(seed, "second", 86400)
    df = ids.select(
        F.concat_ws("-", F.lit("ev"), F.lit(str(seed)), F.col("id").cast("string")).alias("event_id"),
        _numbered("user_", _draw(seed, "user", users), 4).alias("user_id"),
        _numbered("movie_", _draw(seed, "movie", movies), 3).alias("movie_id"),
        F.element_at(types, (_draw(seed, "type", len(EVENT_TYPES)) + 1).cast("int")).alias("event_type"),
        F.timestamp_seconds(ts_s).alias("event_ts"),
        F.element_at(devices, (_draw(seed, "device", len(DEVICE_TYPES)) + 1).cast("int")).alias("device_type"),
        F.concat_ws("-", F.lit("s"), F.lit(str(seed)), F.col("id").cast("string")).alias("session_id"),
        _draw(seed, "progress", 7200).cast("int").alias("progress_seconds"),
        F.timestamp_seconds(ts_s + _draw(seed, "delay", 60)).alias("inserted_at"),
    )
    return df.withColumn("event_date", utc_date(F.col("event_ts"))).select(*STORED_EVENT_COLUMNS)
