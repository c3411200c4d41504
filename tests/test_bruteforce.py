"""Queries without reference SQL checked against direct Python versions of
their rules, over the small tables and the copy with odd rows."""

import json
import math
import os
import re

import pandas as pd
import pytest
from watchmetrics.sources.tables import read_table

ENUMS = {"event_type": {"VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED", "LIKED", "SEARCHED"},
         "device_type": {"MOBILE", "DESKTOP", "TV", "TABLET"}}


def integral(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v == int(v) else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    return None


def python_errors(payload):
    try:
        doc = json.loads(payload) if payload and payload.strip() else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return ["payload:not_json"]
    errs = set()
    for f in ("user_id", "movie_id", "session_id"):
        if f not in doc:
            errs.add(f"{f}:missing")
        elif not isinstance(doc[f], str):
            errs.add(f"{f}:type")
    for f, allowed in ENUMS.items():
        if f not in doc:
            errs.add(f"{f}:missing")
        elif doc[f] not in allowed:
            errs.add(f"{f}:enum")
    if "event_id" in doc and not isinstance(doc["event_id"], str):
        errs.add("event_id:type")
    if "timestamp" in doc and integral(doc["timestamp"]) is None:
        errs.add("timestamp:type")
    if doc.get("progress_seconds") is not None:
        p = integral(doc["progress_seconds"])
        if p is None:
            errs.add("progress_seconds:type")
        elif not -2 ** 31 <= p < 2 ** 31:
            errs.add("progress_seconds:range")
    return sorted(errs)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def python_counter_rate(pdf, window_s=300):
    labels = [c for c in pdf.columns if c not in ("ts", "value")]
    pdf = pdf[pdf["name"].str.endswith(("_total", "_bucket", "_sum", "_count"))]
    pdf = pdf[~pdf["value"].isna()]
    pdf = pdf.groupby(labels + ["ts"], dropna=False, as_index=False)["value"].max()
    pdf["w"] = (pdf["ts"].astype("int64") // 1000 // (window_s * 1_000_000)) * window_s
    out = {}
    for key, g in pdf.groupby(labels + ["w"], dropna=False):
        g = g.sort_values("ts")
        if len(g) < 2:
            continue
        v = g["value"].tolist()
        t = [x.value // 1000 for x in g["ts"]]
        raw = sum((b - a) if b >= a else b for a, b in zip(v, v[1:]))
        sampled = (t[-1] - t[0]) / 1e6
        spacing = sampled / (len(v) - 1)
        start, end = key[-1] * 1_000_000, (key[-1] + window_s) * 1_000_000
        to_start, to_end = (t[0] - start) / 1e6, (end - t[-1]) / 1e6
        if raw > 0 and v[0] >= 0:
            to_start = min(to_start, sampled * v[0] / raw)
        added = (to_start if to_start < 1.1 * spacing else spacing / 2) + \
            (to_end if to_end < 1.1 * spacing else spacing / 2)
        inc = raw * (sampled + added) / sampled
        out[tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in key)] = (raw, inc, inc / window_s)
    return out


BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, float("inf")]


def bucket_rule(counts, q):
    total = counts[-1]
    if not total:
        return None
    rank = q * total
    for i, c in enumerate(counts):
        if c >= rank:
            if BOUNDS[i] == float("inf"):
                return BOUNDS[-2]
            lo, lo_c = (BOUNDS[i - 1], counts[i - 1]) if i else (0.0, 0.0)
            return lo + (BOUNDS[i] - lo) * ((rank - lo_c) / (c - lo_c) if c > lo_c else 0.0)
    return None


def test_latency_quantiles_from_log_match_python(spark, folder):
    from watchmetrics.operators import requests
    log = read_table(spark, folder, "request_log")
    pdf = log.toPandas().drop_duplicates("request_id")
    pdf = pdf[~pdf["endpoint"].isin(["/metrics", "/health", "/docs", "/openapi.json"])]
    pdf["w"] = pd.to_datetime(pdf["ts"], utc=True).astype("int64") // 1000 // 300_000_000 * 300
    want = {}
    for (w, c, j), g in pdf.groupby(["w", "cluster", "job"]):
        counts = [float((g["duration_s"] <= b).sum()) for b in BOUNDS]
        for q in (0.5, 0.95, 0.99):
            want[(w, c, j, q)] = bucket_rule(counts, q)
    got = {(int(r["window_start"].timestamp()), r["cluster"], r["job"], r["q"]): r["value"]
           for r in requests.latency_quantiles_from_log(log).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or math.isclose(got[k], v, rel_tol=1e-12), (k, got[k], v)


def python_wire(row):
    """Expected typed wire fields of a valid message, by the rules in plain Python."""
    doc = json.loads(row["payload"])
    if "timestamp" in doc:
        ts = integral(doc["timestamp"])
    else:
        b = row["broker_ts"]
        ts = (int(b.timestamp()) * 1_000_000 + b.microsecond) // 1000
    prog = doc.get("progress_seconds")
    return {
        "event_id": doc["event_id"] if "event_id" in doc else None,
        "user_id": doc["user_id"], "movie_id": doc["movie_id"], "event_type": doc["event_type"],
        "timestamp": ts, "device_type": doc["device_type"], "session_id": doc["session_id"],
        "progress_seconds": None if prog is None else integral(prog),
    }
