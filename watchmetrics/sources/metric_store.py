"""Stored metric tables, the first-view registry, the key/value mart and the daily
archive, all as Parquet under one store folder.

Every table but the mart is partitioned by its day column, and a write replaces
whole days: a rerun of a day never leaves a stale row behind, even when the new
result for that day is empty, and days outside the run keep their files. The
small mart is written as a whole new version at each change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchmetrics.operators.mart import unwrap_value
from watchmetrics.schemas import METRIC_MART, USER_REGISTRY
from watchmetrics.sources.storage import overwrite_partitions, path_exists, stage

# The six metric tables and the day column each is partitioned by.
METRIC_TABLES = {
    "agg_dau": "metric_date",
    "agg_avg_watch_time": "metric_date",
    "agg_top_movies": "metric_date",
    "agg_conversion": "metric_date",
    "agg_retention": "cohort_date",
    "agg_device_distribution": "metric_date",
}
MART_COLUMNS = ("metric_date", "metric_name", "metric_value", "computed_at")


class MetricStore:
    """Paths of one deployment's stored tables under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def events(self) -> str:
        return self.table("movie_events")

    @property
    def registry(self) -> str:
        return self.table("user_first_event")

    @property
    def mart(self) -> str:
        return self.table("metric_mart")

    @property
    def archive(self) -> str:
        return self.table("daily")


def write_metric_table(df: DataFrame, path: str, day_col: str, days: Iterable,
                       computed_at: dt.datetime, present: Iterable | None = None) -> None:
    """Replace the listed days of one metric table with ``df`` (stamped ``computed_at``).

    ``present``, the days ``df`` holds, saves a pass over ``df`` when known."""
    rows = df.withColumn("computed_at", F.lit(computed_at).cast("timestamp"))
    rows = rows.repartition(day_col)
    overwrite_partitions(rows, path, day_col, replace=days, present=present)


def _mart_versions(spark: SparkSession, path: str, complete: bool) -> list[str]:
    """Folder names of the mart's versions in order; complete ones end with Spark's success mark."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/version=*" + ("/_SUCCESS" if complete else ""))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted((f.getPath().getParent() if complete else f.getPath()).getName() for f in found)


def _write_mart(rows: DataFrame, path: str) -> None:
    """Store ``rows`` as the mart's next version.

    Readers switch to it when its success mark appears, so they see all of the
    new rows or none. Earlier versions stay as history; each holds at most a
    few dozen rows per day.
    """
    names = _mart_versions(rows.sparkSession, path, complete=False)
    number = int(names[-1].split("=")[1]) + 1 if names else 0
    rows.select("id", *MART_COLUMNS).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true") \
        .parquet(f"{path}/version={number:012d}")


def read_mart_rows(spark: SparkSession, path: str) -> DataFrame:
    """The mart at ``path`` with the ids of its rows."""
    names = _mart_versions(spark, path, complete=True)
    return spark.read.schema(METRIC_MART).parquet(f"{path}/{names[-1]}") if names else spark.createDataFrame([], METRIC_MART)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The mart at ``path`` as (metric_date, metric_name, metric_value, computed_at)."""
    return read_mart_rows(spark, path).select(*MART_COLUMNS)


def load_mart(mart: DataFrame, path: str) -> None:
    """Make an existing mart (e.g. an export of the relational mart) the stored one."""
    _write_mart(mart, path)


def upsert_mart(spark: SparkSession, path: str, new_rows: DataFrame, computed_at: dt.datetime,
                replace_days: Iterable | None = None) -> None:
    """Insert or update mart rows by (metric_date, metric_name), all or none of them.

    An updated row keeps its id, a new one gets the next. Without ``replace_days`` no row is ever deleted; days listed there lose the
    names this run did not produce (a rerun of a day replaces the day).
    """
    new = stage(new_rows.select("metric_date", "metric_name", "metric_value")
                .withColumn("computed_at", F.lit(computed_at).cast("timestamp")))
    key, old = ["metric_date", "metric_name"], read_mart_rows(spark, path)
    kept = _without_days(old, replace_days or ()).join(new.select(*key), key, "left_anti")
    known = new.join(old.groupBy(*key).agg(F.max("id").alias("id")), key, "left")
    # A run adds about a dozen rows per day, so numbering them in one task is cheap.
    last = old.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last"))
    fresh = F.row_number().over(Window.partitionBy(F.col("id").isNull()).orderBy(*key))
    numbered = known.crossJoin(F.broadcast(last)).withColumn("id", F.coalesce("id", F.col("last") + fresh)).drop("last")
    _write_mart(kept.unionByName(numbered), path)


def delete_mart_days(spark: SparkSession, path: str, days: Iterable) -> None:
    """Delete every mart row of the listed days."""
    _write_mart(_without_days(read_mart_rows(spark, path), days), path)


def _without_days(mart: DataFrame, days: Iterable) -> DataFrame:
    days = sorted(set(days))
    return mart.where(~F.col("metric_date").isin(days)) if days else mart


def export_daily(mart: DataFrame, root: str, days: Iterable | None = None) -> DataFrame:
    """Write each day's mart rows to ``root/metric_date=YYYY-MM-DD/`` as one file
    with four text columns, replacing that day's earlier archive.

    A day without rows writes nothing. Returns the written rows, read back.
    """
    m = mart if days is None else mart.where(F.col("metric_date").isin(sorted(set(days))))
    out = m.select(
        F.col("metric_date").cast("string").alias("metric_date"),
        "metric_name",
        unwrap_value(F.col("metric_value")).alias("value"),
        F.date_format("computed_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("computed_at"),
    )
    # One task per day gives one file per day; a day holds at most a few dozen rows.
    out.repartition("metric_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("metric_date").parquet(root)
    spark = mart.sparkSession
    back = spark.read.parquet(root).select(
        F.col("metric_date").cast("string").alias("metric_date"), "metric_name", "value", "computed_at")
    if days is not None:
        back = back.where(F.col("metric_date").isin([str(d) for d in set(days)]))
    return back


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], USER_REGISTRY)
    return spark.read.schema(USER_REGISTRY).parquet(path)


def store_registry(registry: DataFrame, path: str) -> DataFrame:
    """Replace the registry with ``registry`` (staged first, since it is usually
    computed from the table it replaces)."""
    staged = stage(registry)
    staged.write.mode("overwrite").parquet(path)
    return staged.sparkSession.read.schema(USER_REGISTRY).parquet(path)
