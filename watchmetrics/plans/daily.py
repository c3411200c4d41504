"""The daily aggregation job and its backfill.

One run computes the metrics of a set of days in one plan from deduplicated
events, then stores them: the six metric tables (days replaced whole), the
first-view registry (earliest date kept), the mart (days replaced whole, one
commit) and one archive per day. Every step replaces by day or by key, so a
rerun, a replayed day or a backfill in any order converges to the same state.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmetrics.functions.time import as_date
from watchmetrics.operators.events import dedup_events
from watchmetrics.operators.mart import metrics_long, summary_from_metrics
from watchmetrics.operators.metrics import (
    avg_watch_time, conversion, dau, device_distribution, restrict_days, top_movies,
)
from watchmetrics.operators.retention import (
    RETENTION_HORIZON, cohort_retention, register_new_users, retention_from_cohorts,
)
from watchmetrics.sources.metric_store import (
    METRIC_TABLES, MetricStore, export_daily, read_mart, read_registry, store_registry,
    upsert_mart, write_metric_table,
)
from watchmetrics.sources.storage import stage

log = logging.getLogger(__name__)


def yesterday_utc(now: dt.datetime | None = None) -> dt.date:
    now = now or dt.datetime.now(dt.timezone.utc)
    return (now.astimezone(dt.timezone.utc) - dt.timedelta(days=1)).date()


def day_range(first, last) -> list[dt.date]:
    first, last = as_date(first), as_date(last)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def compute_metrics(events: DataFrame, days: list[dt.date], top_n: int = 10,
                    dedup_all: bool = True, cohorts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six metric tables for ``days``, each staged once so that storing and
    summarizing them does not recompute from the events.

    Deduplication runs once on the days' events and is shared by the counts.
    With ``dedup_all`` (the daily job) every metric reads deduplicated events;
    otherwise top movies and cohorts read the events as stored, as the
    per-metric definitions do (distinct counts need no deduplication, but a
    key whose versions differ in type counts under each type). Retention
    covers the cohorts of each day and the ``horizon`` days before it, since a
    day's activity changes those cohorts' later day numbers. ``cohorts`` (user_id,
    first_date), when the caller maintains a complete first-view registry,
    replaces the scan of all history: only the cohorts' users and the days
    they can return on are read.
    """
    day_set = sorted(set(days))
    deduped = stage(dedup_events(restrict_days(events, day_set)))
    cohort_days = sorted({d - dt.timedelta(days=k) for d in day_set for k in range(RETENTION_HORIZON + 1)})
    history = events
    if dedup_all:
        # Only users who start a view on a cohort day can belong to its cohort.
        starters = restrict_days(events, cohort_days).where(F.col("event_type") == "VIEW_STARTED").select("user_id").distinct()
        history = dedup_events(events.join(starters, "user_id", "left_semi"), needed=["event_type"])
    out = {
        "agg_dau": dau(deduped, day_set),
        "agg_avg_watch_time": avg_watch_time(deduped, day_set, deduplicate=False),
        "agg_top_movies": top_movies(deduped if dedup_all else events, day_set, top_n),
        "agg_conversion": conversion(deduped, day_set, deduplicate=False),
        "agg_device_distribution": device_distribution(deduped, day_set, deduplicate=False),
        "agg_retention": cohort_retention(history, cohorts=cohort_days) if cohorts is None else
        retention_from_cohorts(
            cohorts.where(F.col("first_date").isin(cohort_days)).select("user_id", F.col("first_date")
                                                                         .alias("cohort_date")),
            restrict_days(events, (cohort_days[0], cohort_days[-1] + dt.timedelta(days=RETENTION_HORIZON)))),
    }
    return {k: stage(v) for k, v in out.items()}


def store_metric_tables(store: MetricStore, metrics: dict[str, DataFrame], days: list[dt.date],
                        computed_at: dt.datetime) -> None:
    """Replace ``days`` (and, for retention, their refreshed cohorts) in the six tables."""
    cohort_days = sorted({d - dt.timedelta(days=k) for d in days for k in range(RETENTION_HORIZON + 1)})
    # The days each table holds, learned in one small job over the staged results.
    held = None
    for name, day_col in METRIC_TABLES.items():
        part = metrics[name].select(F.lit(name).alias("_t"), F.col(day_col).alias("_d")).distinct()
        held = part if held is None else held.unionByName(part)
    present = {}
    for r in held.collect():
        present.setdefault(r["_t"], set()).add(r["_d"])
    for name, day_col in METRIC_TABLES.items():
        replace = cohort_days if name == "agg_retention" else days
        write_metric_table(metrics[name], store.table(name), day_col, replace, computed_at,
                           present=present.get(name, set()))


def run_days(spark: SparkSession, store: MetricStore, events: DataFrame, days, computed_at=None,
             top_n: int = 10, export: bool = True, dedup_all: bool = True,
             cohorts: DataFrame | None = None, update_registry: bool = True) -> DataFrame:
    """Compute and store the metrics of ``days``; return their mart rows after the run.

    ``update_registry=False`` leaves the stored first-view registry alone, for
    callers that keep first views themselves (the metric stream)."""
    days = sorted({as_date(d) for d in days})
    computed_at = computed_at or dt.datetime.now(dt.timezone.utc)
    metrics = compute_metrics(events, days, top_n, dedup_all, cohorts)
    store_metric_tables(store, metrics, days, computed_at)

    if update_registry:
        starters = dedup_events(restrict_days(events, days), needed=["event_type"]) if dedup_all else events
        registry = register_new_users(starters, read_registry(spark, store.registry), days) \
            .withColumn("computed_at", F.lit(computed_at).cast("timestamp"))
        store_registry(registry, store.registry)

    retention_of_days = metrics["agg_retention"].where(F.col("cohort_date").isin(days))
    summary = summary_from_metrics(metrics["agg_dau"], metrics["agg_avg_watch_time"], metrics["agg_conversion"],
                                   metrics["agg_top_movies"], metrics["agg_device_distribution"], retention_of_days)
    rows = metrics_long(summary)
    upsert_mart(spark, store.mart, rows, computed_at, replace_days=days)
    mart_now = read_mart(spark, store.mart).where(F.col("metric_date").isin(days))
    if export:
        try:
            export_daily(mart_now, store.archive, days)
        except Exception:
            # The metrics and mart are committed; a failed archive is retried by
            # the next run of the same days and must not undo them.
            log.exception("daily archive write failed for %s..%s", days[0], days[-1])
    return read_mart(spark, store.mart).where(F.col("metric_date").isin(days))


def run_daily(spark: SparkSession, store: MetricStore, events: DataFrame, day=None,
              computed_at=None, registry_complete: bool = False) -> DataFrame:
    """The daily job for one day (default: yesterday in UTC).

    With ``registry_complete`` (the store's registry was built by these jobs over
    all history) cohorts come from the registry instead of a scan of all
    history; the registry must then be current up to the day before ``day``.
    """
    day = as_date(day) if day is not None else yesterday_utc()
    cohorts = None
    if registry_complete:
        reg = read_registry(spark, store.registry)
        fresh = register_new_users(dedup_events(events, ["event_type"]), reg, [day])
        cohorts = fresh
    return run_days(spark, store, events, [day], computed_at, cohorts=cohorts)


def backfill(spark: SparkSession, store: MetricStore, events: DataFrame, first=None, last=None,
             computed_at=None) -> DataFrame:
    """Recompute days ``first`` to ``last`` inclusive (default: the 8 days ending
    yesterday, UTC) as one plan; empty days get zeros and empty lists."""
    last = as_date(last) if last is not None else yesterday_utc()
    first = as_date(first) if first is not None else last - dt.timedelta(days=7)
    return run_days(spark, store, events, day_range(first, last), computed_at)
