import datetime as dt
import os

from watchmetrics.operators import alerts
from watchmetrics.schemas import ALERT_EVALS
from watchmetrics.streaming.alerts import alert_stream

T0 = dt.datetime(2026, 3, 30, 23, 0, tzinfo=dt.timezone.utc)


def ev(sec, alert, value, job="producer", instance=None, severity="warning", cluster="c1"):
    return (T0 + dt.timedelta(seconds=sec), cluster, alert, severity, job, instance, None, None, value)


def episodes_of(df):
    return {(r["alertname"], r["job"], r["active_at"], r["fired_at"], r["resolved_at"]) for r in df.collect()}


def at(sec):
    return None if sec is None else (T0 + dt.timedelta(seconds=sec)).replace(tzinfo=None)


def naive(rows):
    return {tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in rows}


def rule_rows():
    # ServiceDown-style rule with a 60 s hold: condition true from 15 s to 90 s.
    rows = [ev(s, "ServiceDown", 0.0 if 15 <= s <= 90 else 1.0, severity="critical") for s in range(0, 150, 15)]
    # Error rate holds at 0..30 s, breaks (a null value never holds), holds again to the end.
    rows += [ev(s, "HighErrorRate", v) for s, v in ((0, 0.1), (15, 0.2), (30, 0.3), (45, None), (60, 0.5),
                                                     (75, 0.6))]
    # Two rows at one time: the instant holds only if both hold.
    rows += [ev(0, "KafkaConsumerLag", 5000.0, job="kafka"), ev(0, "KafkaConsumerLag", 10.0, job="kafka")]
    return rows


def test_alert_episodes_example(spark):
    df = spark.createDataFrame(rule_rows(), ALERT_EVALS)
    got = naive(episodes_of(alerts.alert_episodes(df)))
    assert ("ServiceDown", "producer", at(15), at(75), at(105)) in got
    assert ("HighErrorRate", "producer", at(0), None, at(45)) in got
    assert ("HighErrorRate", "producer", at(60), None, None) in got
    assert not any(g[0] == "KafkaConsumerLag" for g in got)


def test_group_and_inhibit(spark):
    rows = rule_rows()
    # A warning and a critical with the same name and job: the critical fires first and covers it.
    rows += [ev(s, "Custom", 1.0, severity="critical", job="j") for s in range(0, 400, 15)]
    rows += [ev(s, "Custom", 1.0, severity="warning", job="j") for s in range(100, 400, 15)]
    rules = alerts.RULES + (alerts.Rule("Custom", ">", 0.5, 30, "critical"),)
    eps = alerts.alert_episodes(spark.createDataFrame(rows, ALERT_EVALS), rules)
    grouped = {(r["alertname"], r["severity"]): (r["alerts"], r["last_resolved_at"])
               for r in alerts.group_alerts(eps).collect()}
    assert grouped[("ServiceDown", "critical")] == (1, grouped[("ServiceDown", "critical")][1])
    assert grouped[("Custom", "warning")][1] is None
    inhibited = {(r["alertname"], r["inhibited"]) for r in alerts.inhibit_alerts(eps).collect()}
    assert ("Custom", True) in inhibited
    by_cluster = {r["inhibited"] for r in alerts.inhibit_alerts(eps, ("cluster", "job")).collect()}
    assert by_cluster == {True}


def test_episodes_do_not_depend_on_chunk_size(spark):
    df = spark.createDataFrame(rule_rows(), ALERT_EVALS)
    base = naive(episodes_of(alerts.alert_episodes(df)))
    for chunk in (15, 30, 45, 100):
        assert naive(episodes_of(alerts.alert_episodes(df, chunk_s=chunk))) == base
