"""Plan checks: filters reach the scan, no cartesian products, no Python UDFs in
batch operators, and deduplication combines map-side."""

import os

import pytest

from watchmetrics.plans import jobs

READ_ONLY_JOBS = [
    "dau", "dau_approx", "avg_watch_time", "conversion", "device_distribution", "daily_volume", "top_movies",
    "first_view_cohorts", "cohort_retention", "session_summary", "top_movies_overall", "metric_series",
    "device_share", "retention_heatmap", "retention_d1_d7", "daily_summary", "metrics_long", "daily_metrics_wide",
    "read_mart_day", "stale_metric_days", "mask_progress", "scan_events", "validate_event_messages",
    "fill_event_defaults", "normalize_events", "encode_wire_events", "lookup_events", "request_counts",
    "error_counts", "latency_histogram", "latency_quantiles_from_log", "request_rate", "error_ratio",
    "error_ratio_by_type", "availability", "latency_summary_approx", "job_run_stats", "last_run_per_day",
    "events_published_per_minute", "counter_rate", "histogram_quantile", "gauge_rollup", "series_summary",
    "threshold_bands", "infrastructure_dashboard", "service_dashboard", "alert_rule_evaluation",
    "alert_episodes", "group_alerts", "inhibit_alerts",
]


def plan_of(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cartesian_product_or_python_udf(spark, sf, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan, (name, bad)


def test_scan_pushes_day_and_type_filters(spark, sf):
    plan = plan_of(jobs.scan_events_job(spark, sf))
    assert "PushedFilters" in plan
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "event_date" in pushed and "event_type" in pushed


def test_metrics_read_only_needed_columns(spark, sf):
    plan = plan_of(jobs.dau_job(spark, sf))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "user_id" in schema and "event_date" in schema and "session_id" not in schema


def test_dedup_is_a_partial_aggregate_not_a_window(spark, sf):
    plan = plan_of(jobs.avg_watch_time_job(spark, sf))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_top_movies_limits_before_the_shuffle(spark, sf):
    plan = plan_of(jobs.top_movies_job(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan
