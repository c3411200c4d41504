"""Incidents, the audit of the mart, archived records, and ingestion in appended batches."""

import datetime as dt
import json
import os

from watchmetrics.operators import incidents, mart
from watchmetrics.schemas import METRIC_MART, REQUEST_LOG
from watchmetrics.sources import metric_store
from watchmetrics.streaming import archive
from helpers import BASE

AT = lambda minutes: BASE + dt.timedelta(minutes=minutes)


def test_incidents_merge_and_count_requests(spark):
    alerts = [("c", "web", "A", "warning", 0, 10), ("c", "web", "B", "critical", 10, 20), ("c", "web", "A", "warning", 2, 4),
              ("c", "web", "A", "warning", 30, None), ("c", "web", "C", "warning", 500, 510), ("c", "web", "A", "warning", None, 5), ("c", "db", "A", "warning", 25, 26)]
    episodes = spark.createDataFrame(
        [(c, j, n, s, None if a is None else AT(a), None if b is None else AT(b)) for c, j, n, s, a, b in alerts],
        "cluster string, job string, alertname string, severity string, fired_at timestamp, resolved_at timestamp")
    times = [-100, 0, 5, 19.99, 20, 29, 30, 700, 25]
    rows = [(i, AT(t), "c", "web", "i", "GET", "/events" if t != 5 else "/health", 500 if t == 0 else 200, None, 0.1) for i, t in enumerate(times)]
    report = incidents.incident_report(episodes, spark.createDataFrame(rows + rows[:3], REQUEST_LOG), bin_s=60)
    found = {(r["job"], r["started_at"]): (r["ended_at"], r["alerts"], r["alertnames"], r["critical"], r["requests"], r["errors"]) for r in report.collect()}
    at = lambda minutes: AT(minutes).replace(tzinfo=None)
    assert found == {("web", at(0)): (at(20), 3, ["A", "B"], True, 2, 1), ("web", at(30)): (None, 2, ["A", "C"], False, 2, 0),
                     ("db", at(25)): (at(26), 1, ["A"], False, 0, 0)}


def test_audit_compares_json_by_value(spark):
    day = dt.date(2026, 1, 1)
    values = {"number": (2, 2.0, "equal"), "fields": ([{"a": 1, "b": [1]}], [{"b": [1.0], "a": 1}], "equal"), "order": ([1, 2], [2, 1], "different"),
              "truth": (True, 1, "different"), "less": (5, 3, "different"), "gone": (1, None, "missing"), "extra": (None, 4, "unexpected")}
    wrap = lambda v: json.dumps({"value": v})
    expected = spark.createDataFrame([(day, k, wrap(v[0])) for k, v in values.items() if k != "extra"], "metric_date date, metric_name string, metric_value string")
    stored = [(i, day, k, wrap(v[1]), BASE) for i, (k, v) in enumerate(values.items()) if k != "gone"]
    stored.append((99, day, "less", wrap(77), BASE - dt.timedelta(days=1)))  # an earlier run
    found = {r["metric_name"]: r for r in mart.audit_mart(expected, spark.createDataFrame(stored, METRIC_MART)).collect()}
    assert {k: r["status"] for k, r in found.items()} == {k: v[2] for k, v in values.items()}
    assert found["less"]["difference"] == -2 and found["truth"]["difference"] is None and found["gone"]["stored_value"] is None


def test_deleted_days_leave_other_rows_as_they_are(spark, workdir):
    days = [dt.date(2026, 1, d) for d in (1, 2, 2, 3)]
    rows = spark.createDataFrame([(10 + i, d, f"n{i}", "{}", BASE) for i, d in enumerate(days)], METRIC_MART)
    metric_store.load_mart(rows, workdir)
    for _ in range(2):
        metric_store.delete_mart_days(spark, workdir, [days[1], dt.date(2030, 1, 1)])
        assert sorted(r["id"] for r in metric_store.read_mart_rows(spark, workdir).collect()) == [10, 13]
    metric_store.upsert_mart(spark, workdir, spark.createDataFrame([(days[0], "n0", "1"), (days[1], "a", "2"), (days[1], "b", "3")],
                                                                   "metric_date date, metric_name string, metric_value string"), BASE)
    assert {r["metric_name"]: r["id"] for r in metric_store.read_mart_rows(spark, workdir).collect()} == {"n0": 10, "n3": 13, "a": 14, "b": 15}


BROKER = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
