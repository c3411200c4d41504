"""The nested daily summary, its key/value form for the metric mart, and readers
of the mart."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchmetrics.operators.metrics import (
    avg_watch_time, conversion, dau, device_distribution, restrict_days, top_movies,
)
from watchmetrics.operators.retention import cohort_retention
from watchmetrics.schemas import MART_METRIC_NAMES

TOP_RECORD = ("movie_id", "view_count", "rank")
RETENTION_RECORD = ("cohort_date", "day_number", "cohort_size", "returned", "retention_rate")
DEVICE_RECORD = ("device_type", "event_count")


def _records(df: DataFrame, key: str, fields, sort_key: Column) -> DataFrame:
    """Per ``key``, the rows as an array of records ordered by ``sort_key``.

    Each array is bounded by the metric's own size (top list length, 8
    retention days, 4 devices), never by the number of events.
    """
    rec = F.struct(sort_key.alias("_k"), F.struct(*[F.col(f) for f in fields]).alias("_r"))
    return df.groupBy(key).agg(F.array_sort(F.collect_list(rec)).alias("_a")) \
        .select(key, F.transform("_a", lambda x: x["_r"]).alias("_records"))


def daily_summary(events: DataFrame, dates=None, top_n: int = 10) -> DataFrame:
    """One nested row per day with every daily metric and ``records_processed``.

    Retention is that of the cohort whose cohort day is the row's day (empty
    when no user started a first view that day); its day-1 and day-7 rates are
    null then. Cohorts are decided over the whole event history.
    """
    return summary_from_metrics(
        dau(events, dates), avg_watch_time(events, dates), conversion(events, dates),
        top_movies(events, dates, top_n), device_distribution(events, dates),
        cohort_retention(events, cohorts=dates))


def summary_from_metrics(dau_df: DataFrame, watch: DataFrame, conv: DataFrame, top: DataFrame,
                         devices: DataFrame, retention: DataFrame) -> DataFrame:
    """Assemble the nested daily summary from already computed metric tables.

    The day set is that of ``dau_df``; the other tables are joined on the day,
    their per-day records gathered into bounded arrays.
    """
    top_a = _records(top, "metric_date", TOP_RECORD, F.col("rank")).withColumnRenamed("_records", "top_movies")
    dev_a = _records(devices, "metric_date", DEVICE_RECORD,
                     F.struct((-F.col("event_count")).alias("n"), F.col("device_type").alias("d"))) \
        .withColumnRenamed("_records", "device_distribution")
    ret_a = retention.withColumn("metric_date", F.col("cohort_date")).groupBy("metric_date").agg(
        F.array_sort(F.collect_list(F.struct(F.col("day_number").alias("_k"),
                                             F.struct(*[F.col(f) for f in RETENTION_RECORD]).alias("_r")))).alias("_a"),
        F.max(F.when(F.col("day_number") == 1, F.col("retention_rate"))).alias("retention_d1"),
        F.max(F.when(F.col("day_number") == 7, F.col("retention_rate"))).alias("retention_d7"),
    ).select("metric_date", F.transform("_a", lambda x: x["_r"]).alias("retention"),
             "retention_d1", "retention_d7")

    base = dau_df.join(watch, "metric_date", "left").join(conv, "metric_date", "left")
    out = base.join(top_a, "metric_date", "left").join(ret_a, "metric_date", "left") \
        .join(dev_a, "metric_date", "left")
    empty_top = F.array().cast("array<struct<movie_id:string,view_count:bigint,rank:int>>")
    empty_ret = F.array().cast(
        "array<struct<cohort_date:date,day_number:int,cohort_size:bigint,returned:bigint,retention_rate:double>>")
    empty_dev = F.array().cast("array<struct<device_type:string,event_count:bigint>>")
    out = out.select(
        "metric_date", "dau",
        F.col("avg_seconds").alias("avg_watch_seconds"),
        F.col("total_views").alias("total_finished_views"),
        F.coalesce("top_movies", empty_top).alias("top_movies"),
        "conversion_rate", "started", "finished",
        F.coalesce("retention", empty_ret).alias("retention"),
        "retention_d1", "retention_d7",
        F.coalesce("device_distribution", empty_dev).alias("device_distribution"),
    )
    return out.withColumn(
        "records_processed",
        (F.lit(3) + F.size("top_movies") + F.size("retention") + F.size("device_distribution")).cast("int"),
    )


def _wrap(value: Column) -> Column:
    return F.to_json(F.struct(value.alias("value")))


def metrics_long(summary: DataFrame) -> DataFrame:
    """Unpivot the daily summary into (metric_date, metric_name, metric_value) rows.

    metric_value is the JSON object ``{"value": v}``; a null metric gives no row,
    so retention_d1 and retention_d7 are absent for a day without a cohort.
    """
    cells = F.array(*[F.struct(F.lit(n).alias("metric_name"),
                               F.when(F.col(n).isNotNull(), _wrap(F.col(n))).alias("metric_value"))
                      for n in MART_METRIC_NAMES])
    return summary.select("metric_date", F.inline(cells)).where(F.col("metric_value").isNotNull())


def unwrap_value(metric_value: Column) -> Column:
    """The JSON text of the ``value`` member of a ``{"value": v}`` envelope."""
    return F.to_json(F.variant_get(F.try_parse_json(metric_value), "$.value", "variant"))


def read_mart(mart: DataFrame, dates=None) -> DataFrame:
    """A day's mart rows ordered by name, with each value unwrapped from its envelope."""
    m = restrict_days(mart, dates, "metric_date")
    return m.select("metric_date", "metric_name", unwrap_value(F.col("metric_value")).alias("value"),
                    "computed_at").orderBy("metric_date", "metric_name")


def same_json(a, b) -> bool:
    """Whether two parsed JSON values are equal: numbers by value, objects in any field order, arrays in order."""
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_json(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same_json, a, b))
    return a == b


@F.udf(returnType=T.BooleanType(), useArrow=False)
def json_equals(a: str | None, b: str | None) -> bool:
    """Compares the JSON text of two values; text that is not JSON only equals itself."""
    try:
        return same_json(json.loads(a), json.loads(b))
    except (TypeError, ValueError):
        return a == b


def audit_mart(expected: DataFrame, mart: DataFrame) -> DataFrame:
    """Every day and metric name on either side with both values and whether the stored one is equal,
    different, missing or unexpected.

    ``expected`` has the rows of :func:`metrics_long`. Of several stored rows the latest computed counts.
    The comparison runs in Python, over about a dozen rows per day.
    """
    key = ["metric_date", "metric_name"]
    latest = mart.groupBy(*key).agg(F.max(F.struct("computed_at", "id", "metric_value")).alias("last")) \
        .select(*key, unwrap_value(F.col("last.metric_value")).alias("stored_value"), F.lit(True).alias("stored"))
    wanted = expected.select(*key, unwrap_value(F.col("metric_value")).alias("expected_value"), F.lit(True).alias("wanted"))
    status = (F.when(F.col("stored").isNull(), F.lit("missing")).when(F.col("wanted").isNull(), F.lit("unexpected"))
              .when(json_equals("expected_value", "stored_value"), F.lit("equal")).otherwise(F.lit("different")))
    number = lambda name: F.when(F.col(name).rlike(r"^-?[0-9]"), F.col(name).try_cast("double"))
    return wanted.join(latest, key, "full_outer").select(
        *key, "expected_value", "stored_value", (number("stored_value") - number("expected_value")).alias("difference"), status.alias("status"))


def daily_metrics_wide(mart: DataFrame) -> DataFrame:
    """One row per mart day with DAU, average watch time and conversion pivoted out
    of their JSON values, and the latest computation time of any of the day's rows."""
    def pick(name):
        v = F.get_json_object(F.col("metric_value"), "$.value").try_cast("double")
        return F.max(F.when(F.col("metric_name") == name, v)).alias(name)
    return mart.groupBy("metric_date").agg(
        pick("dau"), pick("avg_watch_seconds"), pick("conversion_rate"),
        F.max("computed_at").alias("last_computed_at"),
    ).orderBy(F.col("metric_date").desc())


def stale_metric_days(events: DataFrame, mart: DataFrame) -> DataFrame:
    """Days whose mart rows are missing, orphaned, or older than their newest stored event."""
    ev = events.groupBy(F.col("event_date").alias("metric_date")).agg(
        F.max("inserted_at").alias("last_inserted_at"))
    mt = mart.groupBy("metric_date").agg(F.max("computed_at").alias("last_computed_at"))
    j = ev.join(mt, "metric_date", "full_outer")
    status = (F.when(F.col("last_computed_at").isNull(), F.lit("missing"))
              .when(F.col("last_inserted_at").isNull(), F.lit("orphan"))
              .when(F.col("last_inserted_at") > F.col("last_computed_at"), F.lit("stale"))
              .otherwise(F.lit("current")))
    return j.select("metric_date", "last_inserted_at", "last_computed_at", status.alias("status"))


# Reference SQL (DuckDB) over views named like the tables.
DAILY_METRICS_WIDE_SQL = """
SELECT metric_date,
       max(TRY_CAST(json_extract_string(metric_value, '$.value') AS DOUBLE)) FILTER (WHERE metric_name = 'dau') AS dau,
       max(TRY_CAST(json_extract_string(metric_value, '$.value') AS DOUBLE)) FILTER (WHERE metric_name = 'avg_watch_seconds')
         AS avg_watch_seconds,
       max(TRY_CAST(json_extract_string(metric_value, '$.value') AS DOUBLE)) FILTER (WHERE metric_name = 'conversion_rate')
         AS conversion_rate,
       max(computed_at) AS last_computed_at
FROM metric_mart GROUP BY metric_date
"""

STALE_METRIC_DAYS_SQL = """
WITH e AS (SELECT event_date AS metric_date, max(inserted_at) AS last_inserted_at FROM movie_events GROUP BY 1),
m AS (SELECT metric_date, max(computed_at) AS last_computed_at FROM metric_mart GROUP BY 1)
SELECT coalesce(e.metric_date, m.metric_date) AS metric_date, last_inserted_at, last_computed_at,
       CASE WHEN m.metric_date IS NULL THEN 'missing' WHEN e.metric_date IS NULL THEN 'orphan'
            WHEN last_inserted_at > last_computed_at THEN 'stale' ELSE 'current' END AS status
FROM e FULL OUTER JOIN m ON e.metric_date = m.metric_date
"""
