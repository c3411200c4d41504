import datetime as dt

from pyspark.sql import functions as F

from watchmetrics.operators import requests
from watchmetrics.schemas import REQUEST_LOG

T0 = dt.datetime(2026, 3, 30, 23, 0, tzinfo=dt.timezone.utc)


def sample(ts_s, name, value, **labels):
    row = {c: None for c in ("job", "instance", "method", "endpoint", "status", "error_type", "le", "event_type",
                             "consumergroup", "topic", "topic_partition")}
    row.update(labels)
    return (T0 + dt.timedelta(seconds=ts_s), "c1", name, *row.values(), float(value))


def test_request_log_rules(spark):
    base = T0
    rows = [
        (1, base, "c", "producer", "i", "POST", "/events", 202, None, 0.02),
        (1, base, "c", "producer", "i", "POST", "/events", 202, None, 0.02),  # logged twice
        (2, base, "c", "producer", "i", "POST", "/events", None, "RuntimeError", 0.3),
        (3, base, "c", "producer", "i", "POST", "/events", 422, None, 0.01),
        (4, base, "c", "producer", "i", "GET", "/metrics", 200, None, 0.01),
        (5, base, "c", "producer", "i", "GET", "/Metrics", 503, None, 9.0),
    ]
    log = spark.createDataFrame(rows, REQUEST_LOG)
    counts = {(r["endpoint"], r["status"]): r["requests"] for r in requests.request_counts(log).collect()}
    assert counts == {("/events", 202): 1, ("/events", 500): 1, ("/events", 422): 1, ("/Metrics", 503): 1}
    errors = {r["error_type"]: r["errors"] for r in requests.error_counts(log).collect()}
    assert errors == {"RuntimeError": 1, "client_error": 1, "server_error": 1}
    ratio = requests.error_ratio(log).first()
    assert (ratio["requests"], ratio["errors"], ratio["error_ratio"]) == (4, 3, 0.75)
    hist = {r["le"]: r["bucket_count"] for r in requests.latency_histogram(log).collect() if r["endpoint"] == "/events"}
    assert hist["0.01"] == 1 and hist["0.025"] == 2 and hist["0.5"] == 3 and hist["+Inf"] == 3
    by_type = requests.error_ratio_by_type(log).agg(F.sum("ratio")).first()[0]
    assert abs(by_type - 0.75) < 1e-12
