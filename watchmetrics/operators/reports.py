"""Dashboard reports over the daily metric tables: overall top list, series,
device shares and retention views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchmetrics.functions.numeric import percent_text
from watchmetrics.functions.time import utc_midnight
from watchmetrics.operators.metrics import (
    AVG_WATCH_TIME_SQL, CONVERSION_SQL, DAU_SQL, DEVICE_DISTRIBUTION_SQL, restrict_days,
)
from watchmetrics.operators.retention import COHORT_RETENTION_SQL


def top_movies_overall(daily_top: DataFrame, n: int = 10, dates=None) -> DataFrame:
    """The ``n`` movies with the largest summed daily view counts over the stored
    daily top lists (optionally a date range); ties by movie_id ascending.

    The sort is a top-k (``TakeOrderedAndProject``): each task keeps its best
    ``n`` before the final merge, so no task sees all movies.
    """
    top = restrict_days(daily_top, dates, "metric_date")
    totals = top.groupBy("movie_id").agg(F.sum(F.col("view_count").cast("double")).alias("total_views"))
    best = totals.orderBy(F.col("total_views").desc(), F.col("movie_id").asc()).limit(n)
    w = Window.orderBy(F.col("total_views").desc(), F.col("movie_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "movie_id", "total_views")


def metric_series(dau_df: DataFrame, conversion_df: DataFrame, watch_df: DataFrame) -> DataFrame:
    """Long, chartable series (metric, time, value) of DAU, conversion rate and
    average watch time; time is midnight UTC of the metric day."""
    def one(df, name, col):
        return df.select(F.lit(name).alias("metric"), utc_midnight(F.col("metric_date")).alias("time"),
                         F.col(col).cast("double").alias("value"))
    return one(dau_df, "dau", "dau") \
        .unionByName(one(conversion_df, "conversion_rate", "conversion_rate")) \
        .unionByName(one(watch_df, "avg_seconds", "avg_seconds"))


def device_share(daily_devices: DataFrame) -> DataFrame:
    """Event totals per device over all days with each device's percentage.

    The grand total is a window over the per-device totals, which hold one row
    per device type, so the single-partition window sees a handful of rows.
    """
    totals = daily_devices.groupBy("device_type").agg(F.sum(F.col("event_count").cast("double")).alias("cnt"))
    grand = F.sum("cnt").over(Window.partitionBy(F.lit(1)))
    return totals.select("device_type", "cnt", (F.lit(100.0) * F.col("cnt") / grand).alias("share"))


def retention_heatmap(retention: DataFrame, limit: int = 30, horizon: int = 7) -> DataFrame:
    """The ``limit`` newest cohorts, one row each, with day_0..day_N retention as
    percentage text ('66.7%', '100%'); a missing cell is ''."""
    cells = retention.select("cohort_date", "day_number", percent_text(F.col("retention_rate")).alias("cell"))
    wide = cells.groupBy("cohort_date").pivot("day_number", list(range(horizon + 1))).agg(F.first("cell"))
    newest = wide.orderBy(F.col("cohort_date").desc()).limit(limit)
    return newest.select(
        F.col("cohort_date").cast("string").alias("cohort"),
        *[F.coalesce(F.col(str(i)), F.lit("")).alias(f"day_{i}") for i in range(horizon + 1)],
    )


def retention_d1_d7(retention: DataFrame, days=(1, 7)) -> DataFrame:
    """Day-1 and day-7 (or other chosen days) retention rate per cohort date."""
    aggs = [F.max(F.when(F.col("day_number") == d, F.col("retention_rate"))).alias(f"retention_d{d}")
            for d in days]
    return retention.groupBy("cohort_date").agg(*aggs)


# Reference SQL (DuckDB) over views named like the tables.
TOP_MOVIES_OVERALL_SQL = """
WITH v AS (SELECT event_date, movie_id, count(DISTINCT user_id) AS n
           FROM movie_events WHERE event_type = 'VIEW_STARTED' GROUP BY event_date, movie_id),
t AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY n DESC, movie_id) <= 10),
s AS (SELECT movie_id, CAST(sum(n) AS DOUBLE) AS total_views FROM t GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, movie_id) AS INTEGER) AS rank, movie_id, total_views
FROM s ORDER BY total_views DESC, movie_id LIMIT 10
"""

_HEATMAP_CELLS = ",\n       ".join(
    f"coalesce(max(cell) FILTER (WHERE day_number = {i}), '') AS day_{i}" for i in range(8))

RETENTION_D1_D7_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL})
SELECT cohort_date,
       max(retention_rate) FILTER (WHERE day_number = 1) AS retention_d1,
       max(retention_rate) FILTER (WHERE day_number = 7) AS retention_d7
FROM r GROUP BY cohort_date
"""

RETENTION_HEATMAP_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL}),
c AS (SELECT cohort_date, day_number, CAST(round_even(retention_rate * 1000, 0) AS BIGINT) AS n FROM r),
t AS (SELECT cohort_date, day_number,
             CASE WHEN n % 10 = 0 THEN CAST(n // 10 AS VARCHAR) ELSE printf('%.1f', n / 10.0) END || '%' AS cell
      FROM c),
k AS (SELECT DISTINCT cohort_date FROM r ORDER BY cohort_date DESC LIMIT 30)
SELECT strftime(k.cohort_date, '%Y-%m-%d') AS cohort,
       {_HEATMAP_CELLS}
FROM k LEFT JOIN t USING (cohort_date) GROUP BY k.cohort_date
"""

DEVICE_SHARE_SQL = f"""
WITH d AS ({DEVICE_DISTRIBUTION_SQL}),
t AS (SELECT device_type, CAST(sum(event_count) AS DOUBLE) AS cnt FROM d GROUP BY device_type)
SELECT device_type, cnt, 100.0 * cnt / sum(cnt) OVER () AS share FROM t
"""

METRIC_SERIES_SQL = f"""
SELECT 'dau' AS metric, to_timestamp(epoch(metric_date)) AS time, CAST(dau AS DOUBLE) AS value FROM ({DAU_SQL})
UNION ALL
SELECT 'conversion_rate', to_timestamp(epoch(metric_date)), conversion_rate FROM ({CONVERSION_SQL})
UNION ALL
SELECT 'avg_seconds', to_timestamp(epoch(metric_date)), avg_seconds FROM ({AVG_WATCH_TIME_SQL})
"""
