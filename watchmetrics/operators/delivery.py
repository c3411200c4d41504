"""How long events take from the client to the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmetrics.functions.time import utc_date
from watchmetrics.operators.quantiles import exact_quantiles
from watchmetrics.schemas import EVENT_KEY
from watchmetrics.sources.storage import stage

#: Events should be stored within so many seconds.
TARGET_S = 60
SECOND = 1e6  # delays are whole microseconds until the end


def event_delivery(events: DataFrame) -> DataFrame:
    """Per event day: keys, the share stored in time, those stored on a later day or again, and delays in seconds.

    A key's delay is that of its first stored row.
    """
    first = F.min(F.struct("inserted_at", "event_ts")).alias("first")
    keys = stage(events.groupBy(*EVENT_KEY).agg(first, (F.max("inserted_at") > F.min("inserted_at")).alias("again")).select(
        "event_date", (F.unix_micros("first.inserted_at") - F.unix_micros("first.event_ts")).cast("double").alias("delay"),
        (utc_date(F.col("first.inserted_at")) > F.col("event_date")).alias("late"), "again"))
    days = keys.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.avg((F.col("delay") <= TARGET_S * SECOND).cast("int")).alias("on_time_rate"),
        F.count_if("late").alias("next_day"), F.count_if("again").alias("redelivered"), (F.max("delay") / SECOND).alias("max_s"))
    at = lambda q: F.max(F.when(F.col("q") == q, F.col("value"))) / SECOND
    quantiles = exact_quantiles(keys, ["event_date"], "delay", (0.5, 0.95)).groupBy("event_date").agg(
        at(0.5).alias("median_s"), at(0.95).alias("p95_s"))
    return days.join(quantiles, "event_date").select(
        "event_date", "events", "on_time_rate", "next_day", "redelivered", "median_s", "p95_s", "max_s")


# Reference SQL (DuckDB) over views named like the tables.
EVENT_DELIVERY_SQL = """
WITH k AS (SELECT event_date, user_id, event_id, min(inserted_at) AS i, arg_min(event_ts, (inserted_at, event_ts)) AS t,
                  count(DISTINCT inserted_at) > 1 AS again FROM movie_events GROUP BY ALL),
d AS (SELECT event_date, (epoch_us(i) - epoch_us(t))::DOUBLE AS us, i::DATE > event_date AS late, again FROM k)
SELECT event_date, count(*) AS events, avg((us <= 60e6)::INT) AS on_time_rate, count(*) FILTER (late) AS next_day,
       count(*) FILTER (again) AS redelivered, quantile_cont(us, 0.5) / 1e6 AS median_s, quantile_cont(us, 0.95) / 1e6 AS p95_s,
       max(us) / 1e6 AS max_s
FROM d GROUP BY event_date
"""
