"""The daily viewing metrics: active users, watch time, conversion, devices,
volume and top movies.

Every operator computes all requested days in one plan, grouped by
``event_date``. Distinct counts are exact; their plan first shuffles on
(day, user) pairs, so a day with a third of all rows still spreads over every
task. ``dates`` is ``None`` (every day present), a ``(first, last)`` pair, or a
collection of days; with explicit days an empty day still gets a row where the
metric defines a zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchmetrics.functions.numeric import ratio, round_half_even
from watchmetrics.functions.time import as_date, date_spine
from watchmetrics.operators.events import dedup_events

# Bounded-memory distinct counts use an HLL sketch with 2**14 registers per day:
# about 0.8% standard error and 16 KiB per day, whatever the number of users.
HLL_LG_K = 14


def resolve_days(dates):
    """Normalize a days argument to ``(first, last, explicit_list_or_None)``."""
    if dates is None:
        return None, None, None
    if isinstance(dates, tuple) and len(dates) == 2 and not isinstance(dates[0], (list, set, tuple)):
        first, last = as_date(dates[0]), as_date(dates[1])
        return first, last, None
    days = sorted({as_date(d) for d in dates})
    if not days:
        raise ValueError("an explicit set of days must not be empty")
    return days[0], days[-1], days


def restrict_days(events: DataFrame, dates, col: str = "event_date") -> DataFrame:
    """Events of the requested days; the bounds prune partitions and push down."""
    first, last, days = resolve_days(dates)
    if first is None:
        return events
    out = events.where((F.col(col) >= F.lit(first)) & (F.col(col) <= F.lit(last)))
    if days is not None:
        out = out.where(F.col(col).isin(days))
    return out


def day_spine(spark, dates, name: str = "metric_date"):
    first, last, days = resolve_days(dates)
    if first is None:
        return None
    spine = date_spine(spark, first, last, name)
    if days is not None:
        spine = spine.where(F.col(name).isin(days))
    return spine


def _on_spine(result: DataFrame, dates, key: str, zeros: dict) -> DataFrame:
    """Give each requested day a row, filling the metric's zero for empty days."""
    spine = day_spine(result.sparkSession, dates, key)
    if spine is None:
        return result
    cols = [c for c in result.columns if c != key]
    joined = spine.join(result, on=key, how="left")
    return joined.select(key, *[F.coalesce(F.col(c), F.lit(zeros[c])).alias(c) if c in zeros else F.col(c)
                                for c in cols])


def dau(events: DataFrame, dates=None) -> DataFrame:
    """Distinct users with any event per day (``metric_date, dau``); 0 for an empty requested day."""
    ev = restrict_days(events, dates)
    out = ev.groupBy(F.col("event_date").alias("metric_date")).agg(
        F.countDistinct("user_id").cast("long").alias("dau"))
    return _on_spine(out, dates, "metric_date", {"dau": 0})


def dau_approx(events: DataFrame, dates=None, lg_k: int = HLL_LG_K) -> DataFrame:
    """Daily active users estimated from an HLL sketch (``metric_date, dau_est``).

    Memory per day is fixed by ``lg_k``; sketches merge map-side, so only one
    small sketch per day and task crosses the shuffle.
    """
    ev = restrict_days(events, dates)
    out = ev.groupBy(F.col("event_date").alias("metric_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("dau_est"))
    return _on_spine(out, dates, "metric_date", {"dau_est": 0.0})


def _view_counts(events: DataFrame, dates, deduplicate: bool) -> DataFrame:
    """Starts, finishes and finished progress per day, in one aggregate.

    Deduplication runs before the type filter, so a redelivery that changed an
    event's type counts once, as its newest form.
    """
    ev = restrict_days(events, dates)
    if deduplicate:
        ev = dedup_events(ev)
    fin = F.col("event_type") == "VIEW_FINISHED"
    timed = fin & F.col("progress_seconds").isNotNull()
    return ev.groupBy(F.col("event_date").alias("metric_date")).agg(
        F.count_if(F.col("event_type") == "VIEW_STARTED").cast("long").alias("started"),
        F.count_if(fin).cast("long").alias("finished"),
        F.count_if(timed).cast("long").alias("total_views"),
        F.sum(F.when(timed, F.col("progress_seconds").cast("long"))).alias("progress_sum"),
    )


def avg_watch_time(events: DataFrame, dates=None, deduplicate: bool = True) -> DataFrame:
    """Mean progress of finished views with a position, 2 decimals, and their count."""
    c = _view_counts(events, dates, deduplicate)
    out = c.select(
        "metric_date",
        round_half_even(ratio(F.col("progress_sum"), F.col("total_views")), 2).alias("avg_seconds"),
        F.col("total_views"),
    )
    return _on_spine(out, dates, "metric_date", {"avg_seconds": 0.0, "total_views": 0})


def conversion(events: DataFrame, dates=None, deduplicate: bool = True) -> DataFrame:
    """Finished over started view events per day, 4 decimals, 0.0 without starts; never clamped."""
    c = _view_counts(events, dates, deduplicate)
    out = c.select(
        "metric_date", "started", "finished",
        round_half_even(ratio(F.col("finished"), F.col("started")), 4).alias("conversion_rate"),
    )
    return _on_spine(out, dates, "metric_date", {"started": 0, "finished": 0, "conversion_rate": 0.0})


def device_distribution(events: DataFrame, dates=None, deduplicate: bool = True) -> DataFrame:
    """Events of any type per (day, device); no row for a device absent that day."""
    ev = restrict_days(events, dates)
    if deduplicate:
        ev = dedup_events(ev, needed=["device_type"])
    return ev.groupBy(F.col("event_date").alias("metric_date"), "device_type").agg(
        F.count(F.lit(1)).cast("long").alias("event_count"))


def daily_volume(events: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Deduplicated events and distinct users for every stored day."""
    ev = dedup_events(events, needed=[]) if deduplicate else events
    return ev.groupBy("event_date").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.countDistinct("user_id").cast("long").alias("users"),
    )


def top_movies(events: DataFrame, dates=None, top_n: int = 10) -> DataFrame:
    """Per day, the ``top_n`` movies by distinct users who started them.

    Ordered by viewers descending, then movie_id ascending (byte order); rank is
    the position from 1. The rank filter is planned as a per-partition group
    limit before the shuffle, so only candidate rows per day move.
    """
    ev = restrict_days(events, dates).where(F.col("event_type") == "VIEW_STARTED")
    counts = ev.groupBy(F.col("event_date").alias("metric_date"), "movie_id").agg(
        F.countDistinct("user_id").cast("long").alias("view_count"))
    w = Window.partitionBy("metric_date").orderBy(F.col("view_count").desc(), F.col("movie_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("metric_date", "rank", "movie_id", "view_count")


# Reference SQL (DuckDB) for the metrics above, over views named like the tables.
# Written independently of the DataFrame plans: window-based deduplication and
# printf-based decimal rounding.
DEDUP_EVENTS_SQL = """
SELECT * FROM movie_events
QUALIFY row_number() OVER (
  PARTITION BY event_date, user_id, event_id
  ORDER BY inserted_at DESC, movie_id DESC NULLS LAST, event_type DESC NULLS LAST, event_ts DESC NULLS LAST,
           device_type DESC NULLS LAST, session_id DESC NULLS LAST, progress_seconds DESC NULLS LAST) = 1
"""

DAU_SQL = """
SELECT event_date AS metric_date, CAST(count(DISTINCT user_id) AS BIGINT) AS dau
FROM movie_events GROUP BY event_date
"""

AVG_WATCH_TIME_SQL = f"""
WITH d AS ({DEDUP_EVENTS_SQL}),
f AS (SELECT event_date, sum(progress_seconds) FILTER (WHERE event_type = 'VIEW_FINISHED' AND progress_seconds IS NOT NULL) AS s,
             count(*) FILTER (WHERE event_type = 'VIEW_FINISHED' AND progress_seconds IS NOT NULL) AS n
      FROM d GROUP BY event_date)
SELECT event_date AS metric_date,
       CASE WHEN n = 0 THEN 0.0 ELSE printf('%.2f', CAST(s AS DOUBLE) / n)::DOUBLE END AS avg_seconds,
       CAST(n AS BIGINT) AS total_views
FROM f
"""

CONVERSION_SQL = f"""
WITH d AS ({DEDUP_EVENTS_SQL}),
c AS (SELECT event_date, count(*) FILTER (WHERE event_type = 'VIEW_STARTED') AS s,
             count(*) FILTER (WHERE event_type = 'VIEW_FINISHED') AS f FROM d GROUP BY event_date)
SELECT event_date AS metric_date, CAST(s AS BIGINT) AS started, CAST(f AS BIGINT) AS finished,
       CASE WHEN s = 0 THEN 0.0 ELSE printf('%.4f', CAST(f AS DOUBLE) / s)::DOUBLE END AS conversion_rate
FROM c
"""

DEVICE_DISTRIBUTION_SQL = f"""
WITH d AS ({DEDUP_EVENTS_SQL})
SELECT event_date AS metric_date, device_type, CAST(count(*) AS BIGINT) AS event_count
FROM d GROUP BY event_date, device_type
"""

DAILY_VOLUME_SQL = f"""
WITH d AS ({DEDUP_EVENTS_SQL})
SELECT event_date, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM d GROUP BY event_date
"""

TOP_MOVIES_SQL = """
WITH v AS (SELECT event_date, movie_id, count(DISTINCT user_id) AS n
           FROM movie_events WHERE event_type = 'VIEW_STARTED' GROUP BY event_date, movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY n DESC, movie_id ASC) AS rk FROM v)
SELECT event_date AS metric_date, CAST(rk AS INTEGER) AS rank, movie_id, CAST(n AS BIGINT) AS view_count
FROM r WHERE rk <= 10
"""
