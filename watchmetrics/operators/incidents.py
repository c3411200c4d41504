"""Incidents: overlapping alerts of one service, with the requests that fell into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchmetrics.operators.requests import instrumented_requests

#: Width of the time bins by which requests meet incidents.
BIN_S = 3600
SERVICE = ("cluster", "job")


def merge_incidents(episodes: DataFrame) -> DataFrame:
    """One row per group of fired episodes of a service that overlap or touch; ``ended_at`` is null while one lasts."""
    fired = episodes.where(F.col("fired_at").isNotNull()).withColumn(
        "until", F.coalesce(F.unix_micros("resolved_at"), F.lit(2**63 - 1)))
    earlier = Window.partitionBy(*SERVICE).orderBy("fired_at").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.unix_micros("fired_at") > F.max("until").over(earlier), F.lit(True))
    numbered = fired.withColumn("begins", begins.cast("int")).withColumn(
        "incident", F.sum("begins").over(Window.partitionBy(*SERVICE).orderBy("fired_at").rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*SERVICE, "incident").agg(
        F.min("fired_at").alias("started_at"),
        F.when(F.count("resolved_at") == F.count(F.lit(1)), F.max("resolved_at")).alias("ended_at"),
        F.count(F.lit(1)).alias("alerts"), F.sort_array(F.collect_set("alertname")).alias("alertnames"),
        F.coalesce(F.max(F.col("severity") == "critical"), F.lit(False)).alias("critical")).drop("incident")


def incident_report(episodes: DataFrame, log: DataFrame, bin_s: int = BIN_S) -> DataFrame:
    """Incidents with the requests and errors of their service from start to before their end.

    Both sides are cut into time bins and joined on service and bin, so no request is
    compared with incidents of another time.
    """
    incidents = merge_incidents(episodes)
    bin_of = lambda ts: F.floor(F.unix_micros(ts) / (bin_s * 1_000_000))
    requests = instrumented_requests(log).select(*SERVICE, "ts", "is_error", bin_of(F.col("ts")).alias("bin"))
    span = log.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))  # one row
    # Incidents that began before the log, or have no end, only get the bins that the log covers.
    first = F.greatest(bin_of(F.col("started_at")), bin_of(F.col("first")))
    last = F.least(bin_of(F.coalesce("ended_at", "last")), bin_of(F.col("last")))
    binned = incidents.select(*SERVICE, "started_at", "ended_at").join(F.broadcast(span), F.lit(True)).where(first <= last) \
        .select(*SERVICE, "started_at", "ended_at", F.explode(F.sequence(first, last)).alias("bin"))
    inside = (F.col("ts") >= F.col("started_at")) & (F.col("ended_at").isNull() | (F.col("ts") < F.col("ended_at")))
    counts = requests.join(binned, [*SERVICE, "bin"]).where(inside).groupBy(*SERVICE, "started_at").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("is_error").alias("errors"))
    none = F.lit(0).cast("long")
    return incidents.join(counts, [*SERVICE, "started_at"], "left").select(
        *SERVICE, "started_at", "ended_at", "alerts", "alertnames", "critical",
        F.coalesce("requests", none).alias("requests"), F.coalesce("errors", none).alias("errors"))
