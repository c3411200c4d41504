"""Per-minute dashboard panels computed from scraped samples.

Every panel is evaluated at each whole minute t between the first and last
sample: gauges as each series' latest sample within ``(t - 5 min, t]``, rates
with the counter rule over ``[t - 5 min, t)`` (events published over the last
minute, as an increase), summed per cluster and the panel's series label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmetrics.operators.quantiles import le_number, quantiles_from_buckets
from watchmetrics.operators.series import counter_windows, instant_range, latest_per_instant

STEP_S = 60
LOOKBACK_S = 300

# Infrastructure panels: panel name -> gauge metric (latest sample, summed per cluster).
INFRA_GAUGES = {
    "consumer_lag": "kafka_consumergroup_lag",
    "brokers": "kafka_brokers",
    "partitions": "kafka_topic_partitions",
    "pg_connections": "pg_stat_activity_count",
    "store_memory": "store_memory_resident_bytes",
    "store_queries": "store_running_queries",
}
# Infrastructure panels: panel name -> counter metric (rate, summed per cluster).
INFRA_RATES = {
    "pg_fetch_rate": "pg_stat_database_tup_fetched",
    "pg_insert_rate": "pg_stat_database_tup_inserted",
    "store_insert_rate": "store_inserted_rows_total",
}


def _instants(samples: DataFrame):
    first, last = instant_range(samples, STEP_S)
    return (F.col("t") >= F.lit(first)) & (F.col("t") <= F.lit(last)) if first is not None else F.lit(False)


def _rates_at(samples: DataFrame, names, window_s: int) -> DataFrame:
    """Counter rates per series for windows ``[t - window_s, t)`` at every minute t."""
    r = counter_windows(samples, window_s, STEP_S, names=names, counters_only=False)
    return r.withColumn("t", F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_s * 1_000_000)))


def infrastructure_dashboard(samples: DataFrame) -> DataFrame:
    """Rows (cluster, t, panel, value) of the infrastructure panels."""
    in_range = _instants(samples)
    metric_to_panel = F.create_map(*[x for p, m in INFRA_GAUGES.items() for x in (F.lit(m), F.lit(p))])
    gauges = latest_per_instant(samples, list(INFRA_GAUGES.values()), STEP_S, LOOKBACK_S).where(in_range) \
        .groupBy("cluster", "t", "name").agg(F.sum("value").alias("value")) \
        .select("cluster", "t", metric_to_panel[F.col("name")].alias("panel"), "value")
    rate_panel = F.create_map(*[x for p, m in INFRA_RATES.items() for x in (F.lit(m), F.lit(p))])
    rates = _rates_at(samples, list(INFRA_RATES.values()), LOOKBACK_S).where(in_range) \
        .groupBy("cluster", "t", "name").agg(F.sum("rate").alias("value")) \
        .select("cluster", "t", rate_panel[F.col("name")].alias("panel"), "value")
    return gauges.unionByName(rates)


def service_dashboard(samples: DataFrame, qs=(0.5, 0.95, 0.99)) -> DataFrame:
    """Rows (cluster, t, panel, series, value) of the service panels."""
    in_range = _instants(samples)
    rates = _rates_at(samples, ["http_requests_total", "http_request_errors_total",
                                "http_request_duration_seconds_bucket"], LOOKBACK_S).where(in_range)
    req = rates.where(F.col("name") == "http_requests_total").groupBy("cluster", "t", "job") \
        .agg(F.sum("rate").alias("value")) \
        .select("cluster", "t", F.lit("request_rate").alias("panel"), F.col("job").alias("series"), "value")
    err = rates.where(F.col("name") == "http_request_errors_total").groupBy("cluster", "t", "job", "error_type") \
        .agg(F.sum("rate").alias("value")) \
        .select("cluster", "t", F.lit("error_rate").alias("panel"),
                F.concat_ws("/", "job", "error_type").alias("series"), "value")
    buckets = rates.where(F.col("name") == "http_request_duration_seconds_bucket") \
        .groupBy("cluster", "t", "job", "le").agg(F.sum("rate").alias("_r")) \
        .withColumn("_le", le_number(F.col("le"))).where(F.col("_le").isNotNull())
    quant = quantiles_from_buckets(buckets, ["cluster", "t", "job"], "_le", "_r", qs).where(F.col("value").isNotNull())
    label = F.concat(F.lit("p"), F.regexp_replace(F.format_number(F.col("q") * 100, 0), ",", ""))
    quant = quant.select("cluster", "t", label.alias("panel"), F.col("job").alias("series"), "value")
    pub = _rates_at(samples, ["events_published_total"], STEP_S).where(in_range) \
        .groupBy("cluster", "t", "event_type").agg(F.sum("increase").alias("value")) \
        .select("cluster", "t", F.lit("events_published").alias("panel"), F.col("event_type").alias("series"),
                "value")
    return req.unionByName(err).unionByName(quant).unionByName(pub)


#: From which value a panel reaches each band, lowest first.
INFRA_BANDS = {
    "brokers": (("red", None), ("yellow", 1), ("green", 2)),
    "partitions": (("green", None), ("yellow", 50), ("red", 100)),
}


def infrastructure_bands(samples: DataFrame) -> DataFrame:
    """Broker and partition counts of each cluster and minute, labelled red, yellow or green."""
    value, band = F.col("value"), F.lit(None).cast("string")
    for panel, steps in INFRA_BANDS.items():
        for name, least in steps:
            reached = F.col("panel") == panel if least is None else (F.col("panel") == panel) & (value >= least)
            band = F.when(reached, F.lit(name)).otherwise(band)
    panels = infrastructure_dashboard(samples).where(F.col("panel").isin(list(INFRA_BANDS)) & value.isNotNull())
    return panels.select("cluster", "t", "panel", "value", band.alias("band"))
