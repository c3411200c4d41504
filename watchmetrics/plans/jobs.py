"""Ready-to-run jobs over a folder of stored tables.

Each function takes a Spark session and the folder that holds the tables
(one Parquet file or folder per table name) and returns the job's result as a
DataFrame. Jobs that store something write under a fresh folder of the
session's shared checkpoint location and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmetrics.operators import events as ev_ops
from watchmetrics.operators import mart as mart_ops
from watchmetrics.operators import metrics as m
from watchmetrics.operators import reports as rep
from watchmetrics.operators import retention as ret
from watchmetrics.operators import ingest
from watchmetrics.operators import requests as rq
from watchmetrics.operators import runs as runs_ops
from watchmetrics.operators import series
from watchmetrics.operators import slo
from watchmetrics.operators import alerts
from watchmetrics.operators import audiences, binary_events, churn, delivery, incidents, playback, recommendations
from watchmetrics.plans import dashboards as dash
from watchmetrics.plans import gate
from watchmetrics.plans import daily
from watchmetrics.sources import event_store as io
from watchmetrics.sources import metric_store as ms
from watchmetrics.sources import synthetic
from watchmetrics.sources.storage import fresh_dir, stage
from watchmetrics.sources.tables import read_table
from watchmetrics.schemas import ALERT_EVALS, STORED_EVENT
from watchmetrics.streaming import alerts as st_alerts
from watchmetrics.streaming import events as st_events
from watchmetrics.streaming import metrics as st_metrics


#: Least rows of a generated event table.
SYNTHETIC_EVENTS = 120_000


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_events")


# ---- daily metrics -------------------------------------------------------

def dau_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users per stored day."""
    return m.dau(_events(spark, root))


def dau_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based daily active users per stored day."""
    return m.dau_approx(_events(spark, root))


def avg_watch_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Average finished-view position per stored day."""
    return m.avg_watch_time(_events(spark, root))


def conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """Finished-to-started ratio per stored day."""
    return m.conversion(_events(spark, root))


def device_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Events per device per stored day."""
    return m.device_distribution(_events(spark, root))


def daily_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """Events and users per stored day."""
    return m.daily_volume(_events(spark, root))


def top_movies_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily top 10 movies by distinct starters."""
    return m.top_movies(_events(spark, root))


def first_view_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first view-start day."""
    return ret.first_view_cohorts(_events(spark, root))


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Day-0-to-7 retention of every first-view cohort."""
    return ret.cohort_retention(_events(spark, root))


def session_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-session rollup of the deduplicated events."""
    return ev_ops.session_summary(_events(spark, root))


# ---- reports ---------------------------------------------------------------

def top_movies_overall_job(spark: SparkSession, root: str) -> DataFrame:
    """Overall top 10 from the daily top lists."""
    return rep.top_movies_overall(m.top_movies(_events(spark, root), top_n=10))


def metric_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Chart series of DAU, conversion rate and watch time."""
    e = _events(spark, root)
    return rep.metric_series(m.dau(e), m.conversion(e), m.avg_watch_time(e))


def device_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Device totals and percentages over all days."""
    return rep.device_share(m.device_distribution(_events(spark, root)))


def retention_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    """The 30 newest cohorts as a percentage heatmap."""
    return rep.retention_heatmap(ret.cohort_retention(_events(spark, root)), limit=30)


def retention_d1_d7_job(spark: SparkSession, root: str) -> DataFrame:
    """Day-1 and day-7 retention per cohort."""
    return rep.retention_d1_d7(ret.cohort_retention(_events(spark, root)))


def daily_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Nested daily summary of every stored day."""
    return mart_ops.daily_summary(_events(spark, root))


def metrics_long_job(spark: SparkSession, root: str) -> DataFrame:
    """Key/value mart rows of every stored day."""
    return mart_ops.metrics_long(mart_ops.daily_summary(_events(spark, root)))


def daily_metrics_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """Headline metrics pivoted out of the stored mart."""
    return mart_ops.daily_metrics_wide(read_table(spark, root, "metric_mart"))


def read_mart_day_job(spark: SparkSession, root: str) -> DataFrame:
    """All mart rows with their values unwrapped."""
    return mart_ops.read_mart(read_table(spark, root, "metric_mart"))


def stale_metric_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Days whose mart rows need recomputing."""
    return mart_ops.stale_metric_days(_events(spark, root), read_table(spark, root, "metric_mart"))


# ---- event table reads -----------------------------------------------------

def mask_progress_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored events with progress cleared on non-viewing events."""
    return ev_ops.mask_progress(_events(spark, root))


def scan_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Starts and finishes of 2026-03-10 to 2026-03-16."""
    return ev_ops.scan_events(_events(spark, root), "2026-03-10", "2026-03-16",
                              ["VIEW_STARTED", "VIEW_FINISHED"])


# ---- ingest ------------------------------------------------------------------

def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_messages")


def validate_event_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Schema check of every topic message with its failing fields."""
    return ingest.validate_messages(_messages(spark, root))


def fill_event_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed wire fields of valid messages, defaults filled."""
    return ingest.fill_event_defaults(_messages(spark, root))


def normalize_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages in stored form."""
    return ingest.normalize_events(_messages(spark, root))


def quarantine_broken_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Block summary of the whole topic, with broken messages written to a
    quarantine table. As an audit over history it reports failed blocks in the
    ``failed`` column; the consumer-side call (the default of
    ``quarantine_broken_messages``) stops with an error instead."""
    out = fresh_dir(spark, "quarantine")
    return io.quarantine_broken_messages(_messages(spark, root), f"{out}/quarantine", f"{out}/blocks", fail=False)


def encode_wire_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored (compacted) events as keyed wire messages."""
    return ingest.encode_wire_events(ev_ops.dedup_events(_events(spark, root)))


# ---- event table writes --------------------------------------------------------

def _last_event_day(events: DataFrame):
    return events.agg(F.max("event_date")).first()[0]


def write_event_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-append every landed row to a new date-partitioned event table."""
    path = fresh_dir(spark, "events") + "/movie_events"
    io.write_event_table(_events(spark, root), path)
    return io.read_events(spark, path)


def _landed_copy(spark: SparkSession, root: str, label: str) -> str:
    path = fresh_dir(spark, label) + "/movie_events"
    io.land_events(_events(spark, root), path)
    return path


def compact_event_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Compact a landed copy of the event table to one row per event key."""
    return io.compact_event_table(spark, _landed_copy(spark, root, "compact"))


def _bad_clock_ids(events: DataFrame) -> DataFrame:
    """Ids of events whose client clock is implausible: before 2001."""
    return events.where(F.col("event_ts") < F.lit("2001-01-01").cast("timestamp")).select("event_id").distinct()


def delete_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Delete, by id, the events whose client clock lies before 2001."""
    path = _landed_copy(spark, root, "delete")
    ids = stage(_bad_clock_ids(io.read_events(spark, path)))
    return io.delete_events(spark, path, ids)


def _malformed_user_ids(events: DataFrame) -> DataFrame:
    """User ids that are not of the canonical 'user_<digits>' form."""
    return events.where(~F.col("user_id").rlike(r"^user_[0-9]+$")).select("user_id").distinct()


def erase_user_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Erase every event and registry row of users with malformed ids."""
    work = fresh_dir(spark, "erase")
    path = work + "/movie_events"
    io.land_events(_events(spark, root), path)
    reg_path = work + "/user_first_event"
    read_table(spark, root, "user_registry").write.parquet(reg_path)
    users = stage(_malformed_user_ids(io.read_events(spark, path)))
    return io.erase_users(spark, path, reg_path, users)


def lookup_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored events of every event id that occurs in more than one stored row
    (redeliveries, retries and ids shared between users or days)."""
    events = _events(spark, root)
    ids = events.groupBy("event_id").count().where(F.col("count") > 1).select("event_id")
    return ev_ops.lookup_events(events, ids)


def publish_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the compacted events to a folder of three topic partitions."""
    target = fresh_dir(spark, "publish") + "/topic"
    return io.publish_events(_events(spark, root), target, partitions=3)


def decode_binary_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the binary topic with its status and typed event fields."""
    return binary_events.decode_binary_events(read_table(spark, root, "wire_messages"), read_table(spark, root, "wire_schemas"))


def recover_lost_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Add events of the binary topic that were never stored to a copy of the event table; return them."""
    path = _landed_copy(spark, root, "recover")
    return io.recover_lost_events(read_table(spark, root, "wire_messages"), read_table(spark, root, "wire_schemas"), path)


# ---- metric store writes ---------------------------------------------------------

def write_metric_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Store every day's metrics twice (top 12, then top 10); return the stored top list."""
    store = ms.MetricStore(fresh_dir(spark, "metrics"))
    events = _events(spark, root)
    days = [r[0] for r in events.select("event_date").distinct().collect()]
    stamp = io.utc_now()
    for top_n in (12, 10):
        metrics = daily.compute_metrics(events, days, top_n, dedup_all=False)
        daily.store_metric_tables(store, metrics, days, stamp)
    return spark.read.parquet(store.table("agg_top_movies")) \
        .select("metric_date", "rank", "movie_id", "view_count", "computed_at")


def upsert_metric_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the metrics of every stored day into a copy of the mart."""
    store = ms.MetricStore(fresh_dir(spark, "mart"))
    ms.load_mart(read_table(spark, root, "metric_mart"), store.mart)
    rows = mart_ops.metrics_long(mart_ops.daily_summary(_events(spark, root)))
    ms.upsert_mart(spark, store.mart, rows, io.utc_now())
    return ms.read_mart(spark, store.mart)


def export_daily_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every mart day as one Parquet folder of text columns."""
    target = fresh_dir(spark, "archive") + "/daily"
    return ms.export_daily(read_table(spark, root, "metric_mart"), target)


def register_new_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Add every day's first viewers to the stored registry and store it."""
    path = fresh_dir(spark, "registry") + "/user_first_event"
    reg = ret.register_new_users(_events(spark, root), read_table(spark, root, "user_registry")) \
        .withColumn("computed_at", F.lit(io.utc_now()).cast("timestamp"))
    return ms.store_registry(reg, path).select("user_id", "first_date")


def merge_user_registry_job(spark: SparkSession, root: str) -> DataFrame:
    """Collapse the registry to one row per user and write it back."""
    path = fresh_dir(spark, "registry") + "/user_first_event"
    return ms.store_registry(ret.merge_user_registry(read_table(spark, root, "user_registry")), path)


def _seeded_store(spark: SparkSession, root: str, label: str) -> ms.MetricStore:
    store = ms.MetricStore(fresh_dir(spark, label))
    ms.load_mart(read_table(spark, root, "metric_mart"), store.mart)
    read_table(spark, root, "user_registry").write.parquet(store.registry)
    return store


def daily_aggregation_run_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily job for the last stored event day, against copies of the mart and registry."""
    events = _events(spark, root)
    store = _seeded_store(spark, root, "daily")
    return daily.run_daily(spark, store, events, _last_event_day(events))


def backfill_metric_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the 8 days ending at the last stored event day."""
    events = _events(spark, root)
    store = _seeded_store(spark, root, "backfill")
    last = _last_event_day(events)
    return daily.backfill(spark, store, events, last=last)


# ---- request log and job runs ------------------------------------------------------

def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_log")


def request_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests per minute by service, method, endpoint and status."""
    return rq.request_counts(_log(spark, root))


def error_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests per minute by service, method, endpoint and error type."""
    return rq.error_counts(_log(spark, root))


def latency_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute cumulative latency histograms."""
    return rq.latency_histogram(_log(spark, root))


def latency_quantiles_from_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute latency quantiles per service from bucketed latencies."""
    return rq.latency_quantiles_from_log(_log(spark, root))


def request_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests per second per minute and service."""
    return rq.request_rate(_log(spark, root))


def error_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute error ratio per service."""
    return rq.error_ratio(_log(spark, root))


def error_ratio_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute error ratio per service and error type."""
    return rq.error_ratio_by_type(_log(spark, root))


def availability_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute availability per service."""
    return rq.availability(_log(spark, root))


def load_test_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact latency report per endpoint against the load-test thresholds."""
    return rq.load_test_report(_log(spark, root))


def latency_summary_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based latency report per endpoint."""
    return rq.latency_summary_approx(_log(spark, root))


def job_run_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Job runs by outcome with a duration histogram per cluster."""
    return runs_ops.job_run_stats(read_table(spark, root, "job_runs"))


def last_run_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest run and run count per cluster and computed day."""
    return runs_ops.last_run_per_day(read_table(spark, root, "job_runs"))


def events_published_per_minute_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid published events per minute and type."""
    return ingest.events_published(_messages(spark, root))


# ---- scraped samples, alerts and service levels -----------------------------------

def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def _evals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_evals")


def counter_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute increase and rate of every counter series."""
    return series.counter_rate(_samples(spark, root))


def histogram_quantile_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute latency quantiles per service from scraped buckets."""
    return series.histogram_quantile(_samples(spark, root))


def gauge_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute consumer lag by group and topic."""
    return series.gauge_rollup(_samples(spark, root))


def series_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean, max, sum and last value of every series."""
    return series.series_summary(_samples(spark, root))


def threshold_bands_job(spark: SparkSession, root: str) -> DataFrame:
    """Error ratio and p95 bands per five-minute window and service."""
    return slo.threshold_bands(_log(spark, root), _samples(spark, root))


def sli_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Producer SLIs per five-minute window and cluster."""
    return slo.sli_report(_log(spark, root), _samples(spark, root))


def sli_gate_job(spark: SparkSession, root: str) -> DataFrame:
    """SLI gate at the latest sample, written as a check record and read back.
    (``python -m watchmetrics.plans.gate`` also exits non-zero on a failure.)"""
    path = fresh_dir(spark, "sli-gate") + "/result"
    gate.run_gate(spark, root, path)
    return spark.read.schema(
        "cluster string, p95_ms double, error_rate_pct double, kafka_lag bigint, producer_up boolean, "
        "passed boolean").json(path)


def infrastructure_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute infrastructure panels."""
    return dash.infrastructure_dashboard(_samples(spark, root))


def service_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute service panels."""
    return dash.service_dashboard(_samples(spark, root))


def alert_rule_evaluation_job(spark: SparkSession, root: str) -> DataFrame:
    """The six alert rules evaluated every minute from scraped samples."""
    return slo.alert_rule_evaluation(_samples(spark, root))


def alert_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Pending, firing and resolved episodes of the stored rule evaluations."""
    return alerts.alert_episodes(_evals(spark, root))


def group_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Fired alerts grouped for notification."""
    return alerts.group_alerts(alerts.alert_episodes(_evals(spark, root)))


def inhibit_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Fired warnings marked when a critical with the same name and job covers them."""
    return alerts.inhibit_alerts(alerts.alert_episodes(_evals(spark, root)), ("alertname", "job"))


# ---- streams ---------------------------------------------------------------------
# Each stream reads its table's file as a file stream and runs until everything
# available is processed; its outputs and checkpoint live in a fresh folder.

def dedup_event_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed events into a deduplicated table."""
    work = fresh_dir(spark, "dedup-stream")
    src = st_events.read_stream(spark, f"{root}/movie_events.parquet", STORED_EVENT)
    return st_events.dedup_stream(src, f"{work}/movie_events", f"{work}/_checkpoint")


def dedup_event_stream_watermark_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed events as they were stored, in four periods of equal size,
    keeping each key's first arrival and dropping events over an hour late."""
    work = fresh_dir(spark, "dedup-watermark")
    events, stored_us = _events(spark, root), F.coalesce(F.unix_micros("inserted_at"), F.lit(0))
    ends = events.agg(F.percentile_approx(stored_us, [0.25, 0.5, 0.75])).first()[0] or []
    for i, (start, end) in enumerate(zip([None, *ends], [*ends, None])):
        period = events if start is None else events.where(stored_us > start)
        period = period if end is None else period.where(stored_us <= end)
        period.write.parquet(f"{work}/arrivals/period={i}")
        src = st_events.read_stream(spark, f"{work}/arrivals", STORED_EVENT)
        out = st_events.dedup_stream_within_delay(src, f"{work}/movie_events", f"{work}/_checkpoint", "1 hour")
    return out


def ingest_event_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into the stored event table, quarantining bad messages."""
    work = fresh_dir(spark, "ingest")
    src = st_events.message_stream(spark, f"{root}/event_messages.parquet")
    return st_events.ingest_stream(src, f"{work}/movie_events", f"{work}/quarantine", f"{work}/_checkpoint")


def refresh_metrics_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed events and keep the daily metrics current."""
    store = ms.MetricStore(fresh_dir(spark, "refresh"))
    src = st_events.read_stream(spark, f"{root}/movie_events.parquet", STORED_EVENT)
    mart = st_metrics.refresh_metrics_stream(src, store, f"{store.root}/_checkpoint")
    return mart.select("metric_date", "metric_name", "metric_value")


def events_published_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Live per-minute published event counts from the topic stream."""
    work = fresh_dir(spark, "published")
    src = st_events.message_stream(spark, f"{root}/event_messages.parquet")
    return st_metrics.events_published_stream(src, f"{work}/counts", f"{work}/_checkpoint")


def alert_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Alert episodes kept by a stateful stream over the rule evaluations."""
    work = fresh_dir(spark, "alerts")
    src = st_events.read_stream(spark, f"{root}/alert_evals.parquet", ALERT_EVALS)
    return st_alerts.alert_stream(src, f"{work}/episodes", f"{work}/_checkpoint")


def synthetic_events_job(spark: SparkSession, root: str) -> DataFrame:
    """A seeded uniform stand-in as large as the stored event table, or larger if that is
    small, over the 8 days ending at its last day."""
    stats = _events(spark, root).agg(F.count(F.lit(1)).alias("n"), F.max("event_date").alias("last")).first()
    return synthetic.synthetic_events(spark, n=max(int(stats["n"]), SYNTHETIC_EVENTS), last_day=stats["last"], seed=42)


# ---- audiences ---------------------------------------------------------------------

def similar_movies_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies whose audiences overlap most with each movie's own."""
    return audiences.similar_movies(_events(spark, root))


def weekly_user_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """New, retained, returning and lost users of every week."""
    return audiences.weekly_user_growth(_events(spark, root))


def movie_engagement_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Viewers, finishers, likers, hours watched and the usual place to give up, per movie."""
    return audiences.movie_engagement(_events(spark, root))


def view_playback_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Seconds really watched per user, session and movie."""
    return playback.view_playback_time(_events(spark, root))


def peak_concurrent_views_job(spark: SparkSession, root: str) -> DataFrame:
    """The most views that ran at the same moment, per hour."""
    return playback.peak_concurrent_views(_events(spark, root))


def recommend_movies_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten movies for every viewer. How good they are is reported by :func:`recommendation_quality_job`."""
    return recommendations.recommend_movies(_events(spark, root))


def recommendation_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Hit rates on held-out movies of learned scores and of the most started movies."""
    return recommendations.recommendation_quality(_events(spark, root))


def predict_user_churn_job(spark: SparkSession, root: str) -> DataFrame:
    """Every user's probability of staying away for a week. How good it is is reported by :func:`churn_quality_job`."""
    return churn.predict_user_churn(_events(spark, root))


def churn_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Order and error of the churn probabilities for the last week, beside their plain alternatives."""
    return churn.churn_quality(_events(spark, root))


# ---- operations --------------------------------------------------------------------

def event_delivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Delays from client to event table, per event day."""
    return delivery.event_delivery(_events(spark, root))


def incident_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping alerts of a service as incidents, with their requests and errors."""
    return incidents.incident_report(stage(alerts.alert_episodes(_evals(spark, root))), _log(spark, root))


def infrastructure_bands_job(spark: SparkSession, root: str) -> DataFrame:
    """Broker and partition counts by the dashboard's thresholds."""
    return dash.infrastructure_bands(_samples(spark, root))


def audit_metric_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored mart against metrics recomputed from the events."""
    expected = mart_ops.metrics_long(mart_ops.daily_summary(_events(spark, root)))
    return mart_ops.audit_mart(expected, read_table(spark, root, "metric_mart"))


def delete_mart_day_job(spark: SparkSession, root: str) -> DataFrame:
    """The mart without its last day, so that the day can be computed from nothing."""
    store = ms.MetricStore(fresh_dir(spark, "mart"))
    ms.load_mart(read_table(spark, root, "metric_mart"), store.mart)
    last = ms.read_mart(spark, store.mart).agg(F.max("metric_date")).first()[0]
    ms.delete_mart_days(spark, store.mart, [] if last is None else [last])
    return ms.read_mart_rows(spark, store.mart)
