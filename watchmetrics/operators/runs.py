"""Statistics of the daily aggregation job's runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmetrics.operators.requests import le_text

# Upper bounds (seconds) of the job-duration histogram.
RUN_DURATION_BOUNDS = (1.0, 5.0, 10.0, 30.0, 60.0, 120.0, 300.0)


def job_run_stats(runs: DataFrame, bounds: Sequence[float] = RUN_DURATION_BOUNDS) -> DataFrame:
    """Per cluster: runs by outcome and a cumulative duration histogram (one row per bound)."""
    timed = F.col("duration_s").isNotNull()
    agg = runs.groupBy("cluster").agg(
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "failure").alias("failed"),
        *[F.count_if(timed & (F.col("duration_s") <= F.lit(b))).alias(f"_le{i}") for i, b in enumerate(bounds)],
        F.sum("duration_s").alias("duration_sum"),
        F.count_if(timed).alias("timed"),
    )
    cells = F.array(*[F.struct(F.lit(le_text(b)).alias("le"), F.col(f"_le{i}").alias("bucket_count"))
                      for i, b in enumerate(bounds)],
                    F.struct(F.lit("+Inf").alias("le"), F.col("timed").alias("bucket_count")))
    return agg.select("cluster", F.inline(cells), "succeeded", "failed", "duration_sum", "timed") \
        .select("cluster", "le", "succeeded", "failed", "bucket_count", "duration_sum", "timed")


def last_run_per_day(runs: DataFrame) -> DataFrame:
    """Per (cluster, target day): number of runs, the latest run's start and
    status (latest by start time, then run id), and whether any run succeeded."""
    latest = F.max(F.struct("started_at", "run_id", "status")).alias("_l")
    agg = runs.groupBy("cluster", "target_date").agg(
        F.count(F.lit(1)).alias("runs"), latest,
        F.max((F.col("status") == "success").cast("int")).alias("_ok"),
    )
    return agg.select("cluster", "target_date", "runs", F.col("_l.started_at").alias("last_started_at"),
                      F.col("_l.status").alias("last_status"),
                      F.coalesce(F.col("_ok") == 1, F.lit(False)).alias("ever_succeeded"))


# Reference SQL (DuckDB) over views named like the tables.
LAST_RUN_PER_DAY_SQL = """
SELECT cluster, target_date, CAST(count(*) AS BIGINT) AS runs,
       arg_max(started_at, (started_at, run_id)) AS last_started_at,
       arg_max(status, (started_at, run_id)) AS last_status,
       coalesce(bool_or(status = 'success'), false) AS ever_succeeded
FROM job_runs GROUP BY cluster, target_date
"""

JOB_RUN_STATS_SQL = """
WITH b(le, bound) AS (VALUES ('1.0', 1.0), ('5.0', 5.0), ('10.0', 10.0), ('30.0', 30.0), ('60.0', 60.0),
                             ('120.0', 120.0), ('300.0', 300.0), ('+Inf', 'inf'::DOUBLE))
SELECT j.cluster, b.le,
       CAST(count(*) FILTER (WHERE j.status = 'success') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE j.status = 'failure') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE j.duration_s IS NOT NULL AND j.duration_s <= b.bound) AS BIGINT) AS bucket_count,
       sum(j.duration_s) AS duration_sum,
       CAST(count(j.duration_s) AS BIGINT) AS timed
FROM job_runs j CROSS JOIN b GROUP BY j.cluster, b.le
"""
