"""Service-level checks: threshold bands, the per-window SLI report, the
point-in-time SLI gate, and alert-rule evaluation from raw samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmetrics.functions.numeric import round_half_even
from watchmetrics.functions.time import epoch_bucket
from watchmetrics.operators.alerts import RULES, rule_holds
from watchmetrics.operators.quantiles import exact_quantiles, le_number, quantiles_from_buckets
from watchmetrics.operators.requests import error_ratio, instrumented_requests
from watchmetrics.operators.series import (
    SERIES, counter_windows, histogram_quantile, instant_range, latest_per_instant,
)

# Dashboard thresholds: (yellow from, red from) per metric.
ERROR_RATIO_STEPS = (0.01, 0.05)
P95_SECONDS_STEPS = (0.3, 0.5)
# SLI limits: p95 below 500 ms, error rate below 1%, consumer lag below 10,000.
SLI_P95_MS = 500.0
SLI_ERROR_PCT = 1.0
SLI_MAX_LAG = 10_000.0
SLI_LAG_GROUP = "olap-ingest"


def band(value: Column, steps: tuple[float, float]) -> Column:
    """'green' below the first step, 'yellow' from it, 'red' from the second; null stays null."""
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value >= steps[1], F.lit("red"))
            .when(value >= steps[0], F.lit("yellow"))
            .otherwise(F.lit("green")))


def threshold_bands(log: DataFrame, samples: DataFrame) -> DataFrame:
    """Error ratios (request log) and p95 latencies (scraped histograms) per
    five-minute window and service, each labelled green, yellow or red."""
    er = error_ratio(log).select(F.lit("error_ratio").alias("metric"), "window_start", "cluster", "job",
                                 F.col("error_ratio").alias("value"))
    er = er.withColumn("band", band(F.col("value"), ERROR_RATIO_STEPS))
    p95 = histogram_quantile(samples, qs=(0.95,)).select(F.lit("p95").alias("metric"), "window_start", "cluster",
                                                         "job", "value")
    p95 = p95.withColumn("band", band(F.col("value"), P95_SECONDS_STEPS))
    return er.unionByName(p95)


def sli_report(log: DataFrame, samples: DataFrame, window_s: int = 300) -> DataFrame:
    """Per five-minute window and cluster with producer requests: p95 latency (ms,
    exact), error rate (%), consumer lag at the window end and producer liveness,
    each checked against its limit."""
    req = instrumented_requests(log).where(F.col("job") == "producer") \
        .withColumn("window_start", epoch_bucket(F.col("ts"), window_s))
    p95 = exact_quantiles(req, ["window_start", "cluster"], "duration_s", [0.95]) \
        .select("window_start", "cluster", round_half_even(F.col("value") * F.lit(1000.0), 2).alias("p95_ms"))
    errs = req.groupBy("window_start", "cluster").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("is_error").alias("_e"))
    errs = errs.select("window_start", "cluster",
                       round_half_even(F.col("_e") / F.col("_n") * F.lit(100.0), 4).alias("error_rate_pct"))
    lag_samples = samples.where(F.col("name") == "kafka_consumergroup_lag")
    first, last = instant_range(lag_samples, 60)
    lag = latest_per_instant(lag_samples, ["kafka_consumergroup_lag"], 60, 300)
    lag = lag.where((F.col("t") >= F.lit(first)) & (F.col("t") <= F.lit(last))) if first is not None \
        else lag.where(F.lit(False))
    lag = lag.groupBy("t", "cluster").agg(F.sum("value").alias("kafka_lag"))
    lag = lag.withColumn("window_start", F.timestamp_micros(F.unix_micros("t") - F.lit(window_s * 1_000_000))) \
        .drop("t")
    up = samples.where((F.col("name") == "up") & (F.col("job") == "producer")) \
        .withColumn("window_start", epoch_bucket(F.col("ts"), window_s)) \
        .groupBy("window_start", "cluster").agg(
            F.count(F.lit(1)).alias("_ups"), F.count_if(F.col("value") != 1.0).alias("_down"))
    up = up.select("window_start", "cluster", ((F.col("_ups") > 0) & (F.col("_down") == 0)).alias("producer_up"))
    out = errs.join(p95, ["window_start", "cluster"], "left") \
        .join(lag, ["window_start", "cluster"], "left") \
        .join(up, ["window_start", "cluster"], "left")
    out = out.select(
        "window_start", "cluster", "p95_ms", "error_rate_pct",
        F.coalesce(F.col("kafka_lag"), F.lit(0.0)).alias("kafka_lag"),
        F.coalesce(F.col("producer_up"), F.lit(False)).alias("producer_up"),
    )
    passed = (F.coalesce(F.col("p95_ms") < SLI_P95_MS, F.lit(False)) & (F.col("error_rate_pct") < SLI_ERROR_PCT)
              & (F.col("kafka_lag") < SLI_MAX_LAG) & F.col("producer_up"))
    return out.withColumn("passed", passed)


def _window_before(samples: DataFrame, at, seconds: int, closed_right: bool) -> DataFrame:
    start = at - dt.timedelta(seconds=seconds)
    ts = F.col("ts")
    if closed_right:
        return samples.where((ts > F.lit(start)) & (ts <= F.lit(at)))
    return samples.where((ts >= F.lit(start)) & (ts < F.lit(at)))


def sli_gate(samples: DataFrame, at: dt.datetime | None = None, window_s: int = 300) -> DataFrame:
    """Pass or fail per cluster at time ``at`` (default: the latest sample) from
    scraped samples of the five minutes before it.

    p95 comes from the producer's summed bucket rates, the error rate from
    error and request counter rates (0 without traffic), the lag from each
    consumer-lag series' latest sample of the ingest group (truncated), and
    liveness from every producer instance's latest ``up`` sample.
    """
    if at is None:
        at = samples.agg(F.max("ts")).first()[0]
    if at is None:
        return samples.sparkSession.createDataFrame(
            [], "cluster string, p95_ms double, error_rate_pct double, kafka_lag bigint, producer_up boolean, "
                "passed boolean")
    recent = _window_before(samples, at, window_s, closed_right=False)
    start = at - dt.timedelta(seconds=window_s)
    # The gate's window starts at ``at - window``, which need not be epoch aligned:
    # shift times so that it is, then shift back.
    rates = _aligned_rates(recent, start, window_s)
    prod = rates.where(F.col("job") == "producer")
    buckets = prod.where(F.col("name") == "http_request_duration_seconds_bucket") \
        .groupBy("cluster", "le").agg(F.sum("rate").alias("_r")).withColumn("_le", le_number(F.col("le")))
    p95 = quantiles_from_buckets(buckets.where(F.col("_le").isNotNull()), ["cluster"], "_le", "_r", [0.95]) \
        .select("cluster", F.col("value").alias("p95"))
    err = prod.groupBy("cluster").agg(
        F.sum(F.when(F.col("name") == "http_request_errors_total", F.col("rate"))).alias("_e"),
        F.sum(F.when(F.col("name") == "http_requests_total", F.col("rate"))).alias("_t"))
    err = err.select("cluster", F.when(F.col("_t") > 0, F.coalesce(F.col("_e"), F.lit(0.0)) / F.col("_t"))
                     .otherwise(F.lit(0.0)).alias("err"))
    visible = _window_before(samples, at, window_s, closed_right=True)
    latest = clean_or_nan(visible.where(~F.isnan("value"))).groupBy(*SERIES).agg(F.max(F.struct("ts", "value")).alias("_l")) \
        .select(*SERIES, F.col("_l.value").alias("value"))
    lag = latest.where((F.col("name") == "kafka_consumergroup_lag") & (F.col("consumergroup") == SLI_LAG_GROUP)) \
        .groupBy("cluster").agg(F.sum("value").alias("_lag"))
    up = latest.where((F.col("name") == "up") & (F.col("job") == "producer")).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("value") != 1.0).alias("_bad"))
    clusters = samples.select("cluster").distinct()
    out = clusters.join(p95, "cluster", "left").join(err, "cluster", "left").join(lag, "cluster", "left") \
        .join(up, "cluster", "left")
    p95_ms = F.coalesce(round_half_even(F.col("p95") * F.lit(1000.0), 2), F.lit(0.0))
    err_pct = round_half_even(F.coalesce(F.col("err"), F.lit(0.0)) * F.lit(100.0), 4)
    producer_up = F.coalesce((F.col("_n") > 0) & (F.col("_bad") == 0), F.lit(False))
    kafka_lag = F.coalesce(F.col("_lag").cast("long"), F.lit(0).cast("long"))
    passed = (F.coalesce(F.col("p95") < 0.5, F.lit(True)) & (F.coalesce(F.col("err"), F.lit(0.0)) < 0.01)
              & F.coalesce(F.col("_lag") < SLI_MAX_LAG, F.lit(True)) & producer_up)
    return out.select("cluster", p95_ms.alias("p95_ms"), err_pct.alias("error_rate_pct"),
                      kafka_lag.alias("kafka_lag"), producer_up.alias("producer_up"), passed.alias("passed"))


def clean_or_nan(samples: DataFrame) -> DataFrame:
    """Samples with repeated (series, ts) collapsed to the largest value, NaN kept."""
    return samples.select(*SERIES, "ts", "value").groupBy(*SERIES, "ts").agg(F.max("value").alias("value"))


def _aligned_rates(samples: DataFrame, start: dt.datetime, window_s: int) -> DataFrame:
    """Counter rates over ``[start, start + window)`` for a window at any offset."""
    offset = int(start.timestamp() * 1_000_000) % (window_s * 1_000_000)
    shifted = samples.withColumn("ts", F.timestamp_micros(F.unix_micros("ts") - F.lit(offset)))
    rates = counter_windows(shifted, window_s)
    return rates.withColumn("window_start", F.timestamp_micros(F.unix_micros("window_start") + F.lit(offset)))


def alert_rule_evaluation(samples: DataFrame, step_s: int = 60, window_s: int = 300) -> DataFrame:
    """Evaluate the six alert rules from raw samples at every whole step between the
    first and last sample: per rule and label set, the expression's value and
    whether its condition holds. Rates use the counter rule over
    ``[t - window, t)``; gauges the latest sample within ``(t - window, t]``.

    The result has the shape of stored rule evaluations, so alert episodes can be
    derived from it the same way.
    """
    first, last = instant_range(samples, step_s)
    if first is None:
        first = last = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    in_range = (F.col("t") >= F.lit(first)) & (F.col("t") <= F.lit(last))
    rates = counter_windows(samples, window_s, step_s,
                            names=["http_requests_total", "http_request_errors_total",
                                   "http_request_duration_seconds_bucket"])
    rates = rates.withColumn("t", F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_s * 1_000_000))) \
        .where(in_range)
    per_job = rates.groupBy("t", "cluster", "job").agg(
        F.sum(F.when(F.col("name") == "http_request_errors_total", F.col("rate"))).alias("_e"),
        F.sum(F.when(F.col("name") == "http_requests_total", F.col("rate"))).alias("_n"))
    ratio = F.when(F.col("_n") > 0, F.coalesce(F.col("_e"), F.lit(0.0)) / F.col("_n"))
    err = per_job.select("t", "cluster", "job", ratio.alias("value"))
    buckets = rates.where(F.col("name") == "http_request_duration_seconds_bucket") \
        .groupBy("t", "cluster", "job", "le").agg(F.sum("rate").alias("_r")).withColumn("_le", le_number(F.col("le")))
    p95 = quantiles_from_buckets(buckets.where(F.col("_le").isNotNull()), ["t", "cluster", "job"], "_le", "_r",
                                 [0.95]).select("t", "cluster", "job", "value")
    gauges = latest_per_instant(samples, ["up", "kafka_consumergroup_lag"], step_s, window_s).where(in_range)
    up = gauges.where(F.col("name") == "up").select("t", "cluster", "job", "instance", "value")
    lag = gauges.where(F.col("name") == "kafka_consumergroup_lag") \
        .groupBy("t", "cluster", "job", "consumergroup", "topic").agg(F.sum("value").alias("value"))

    def rows(df, alert, job=None, instance=None, group=None, topic=None, value=None):
        sev = {r.name: r.severity for r in RULES}[alert]
        return df.select(
            F.col("t").alias("eval_ts"), "cluster", F.lit(alert).alias("alertname"), F.lit(sev).alias("severity"),
            (job if job is not None else F.lit(None).cast("string")).alias("job"),
            (instance if instance is not None else F.lit(None).cast("string")).alias("instance"),
            (group if group is not None else F.lit(None).cast("string")).alias("consumergroup"),
            (topic if topic is not None else F.lit(None).cast("string")).alias("topic"),
            (value if value is not None else F.col("value")).cast("double").alias("value"))

    prod = F.col("job") == "producer"
    out = rows(err, "HighErrorRate", job=F.col("job")) \
        .unionByName(rows(p95, "HighLatencyP95", job=F.col("job"))) \
        .unionByName(rows(up, "ServiceDown", job=F.col("job"), instance=F.col("instance"))) \
        .unionByName(rows(lag, "KafkaConsumerLag", job=F.col("job"), group=F.col("consumergroup"), topic=F.col("topic"))) \
        .unionByName(rows(err.where(prod), "SLO_AvailabilityBreach", job=F.col("job"),
                          value=F.lit(1.0) - F.col("value"))) \
        .unionByName(rows(p95.where(prod), "SLO_LatencyBreach", job=F.col("job")))
    return out.withColumn("holds", rule_holds(F.col("value"), F.col("alertname")))
