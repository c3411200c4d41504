"""Values at the edge of what a job can hold."""

import datetime as dt
import json

from pyspark.sql import functions as F

from watchmetrics.operators.events import match_ids
from watchmetrics.operators.requests import latency_summary_approx
from watchmetrics.operators.slo import sli_gate
from watchmetrics.schemas import TABLE_SCHEMAS
from watchmetrics.sources.synthetic import synthetic_events

NOW = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_synthetic_ids_stay_distinct_beyond_their_usual_width(spark):
    users = synthetic_events(spark, n=60_000, users=20_000, movies=3_000, last_day="2026-03-01")
    assert users.select("user_id").distinct().count() > 18_000
    assert users.select("movie_id").distinct().count() == 3_000


def test_ids_match_alike_in_lists_and_tables(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "event_id string")
    assert [r[0] for r in match_ids(df, "event_id", ["a", None, "a"]).collect()] == ["a"]
    assert {r[0] for r in match_ids(df, "event_id", ["a"], keep=False).collect()} == {"b", None}
    assert match_ids(df, "event_id", []).count() == 0


def test_approximate_quantiles_interpolate(spark):
    rows = [(i, NOW + dt.timedelta(seconds=i), "c", "producer", "i", "GET", "/", 200, None, i / 1000.0) for i in range(1, 5)]
    got = latency_summary_approx(spark.createDataFrame(rows, TABLE_SCHEMAS["request_log"])).first()
    assert abs(got["med_ms"] - 2.5) < 1e-9 and abs(got["p90_ms"] - 3.7) < 1e-9


def test_a_stale_marker_does_not_hide_the_last_reading(spark):
    schema = TABLE_SCHEMAS["metric_samples"]

    def sample(name, seconds, value, **labels):
        row = {"ts": NOW - dt.timedelta(seconds=seconds), "cluster": "c", "name": name, "job": "producer", "instance": "i", "value": value} | labels
        return tuple(row.get(f.name) for f in schema.fields)

    got = sli_gate(spark.createDataFrame([sample("up", 30, 1.0), sample("up", 0, float("nan"))], schema), at=NOW).first()
    assert got["producer_up"]
