"""Service-level analytics over the HTTP request log: counts, errors, latency
histograms and quantiles, rates, error ratios, availability and the load-test
style latency report.

Windows are epoch-aligned and half-open ``[start, start + w)`` on ``ts``. A
request logged twice (same ``request_id``, same content) counts once; the
monitoring and documentation paths are left out, as the services' own
middleware does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmetrics.functions.numeric import ratio
from watchmetrics.functions.time import epoch_bucket, seconds_between
from watchmetrics.operators.quantiles import exact_quantiles, quantiles_from_buckets

# Paths the services do not instrument (exact match).
EXCLUDED_PATHS = ("/metrics", "/health", "/docs", "/openapi.json")
# Upper bounds (seconds) of the services' request-latency histogram buckets.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0)
# Load-test thresholds: p95 below 500 ms, failures below 1%, more than 5 requests/s.
LOAD_TEST_P95_MS = 500.0
LOAD_TEST_MAX_FAILURE_RATE = 0.01
LOAD_TEST_MIN_RATE = 5.0


def le_text(bound: float) -> str:
    """A bound as the histogram writes it: '0.005', '1.0', '+Inf'."""
    return "+Inf" if bound == float("inf") else repr(float(bound))


def window_seconds(window) -> float:
    """A window length given as seconds or as text like '5 minutes'."""
    if isinstance(window, (int, float)):
        return float(window)
    n, unit = str(window).split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return float(n) * scale


def effective_status(status: Column | None = None, exception: Column | None = None) -> Column:
    """The status a request counts with: 500 when it raised or logged no status."""
    status = F.col("status") if status is None else status
    exception = F.col("exception_type") if exception is None else exception
    return F.when(exception.isNotNull() | status.isNull(), F.lit(500)).otherwise(status)


def error_type(status: Column, exception: Column | None = None) -> Column:
    """The exception's name, else 'client_error' (4xx), else 'server_error' (5xx);
    null for a successful request."""
    exception = F.col("exception_type") if exception is None else exception
    return (F.when(exception.isNotNull(), exception)
            .when((status >= 400) & (status <= 499), F.lit("client_error"))
            .when(status >= 500, F.lit("server_error")))


def instrumented_requests(log: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Requests to instrumented paths, each ``request_id`` once, with
    ``eff_status``, ``error_type`` and ``is_error``.

    Only the needed columns are read; the path filter is pushed to the scan
    and runs before the deduplication shuffle.
    """
    base = ["request_id", "ts", "cluster", "job", "method", "endpoint", "status", "exception_type", "duration_s"]
    cols = list(dict.fromkeys(base + list(columns)))
    r = log.select(*cols).where(~F.col("endpoint").isin(list(EXCLUDED_PATHS)))
    r = r.dropDuplicates(["request_id"])
    st = effective_status()
    return r.withColumn("eff_status", st) \
        .withColumn("error_type", error_type(st)) \
        .withColumn("is_error", F.col("error_type").isNotNull())


def request_counts(log: DataFrame, window="1 minute") -> DataFrame:
    """Requests per window, cluster, job, method, endpoint and effective status."""
    r = instrumented_requests(log).withColumn("window_start", epoch_bucket(F.col("ts"), window_seconds(window)))
    return r.groupBy("window_start", "cluster", "job", "method", "endpoint", F.col("eff_status").alias("status")) \
        .agg(F.count(F.lit(1)).alias("requests"))


def error_counts(log: DataFrame, window="1 minute") -> DataFrame:
    """Failed requests per window, cluster, job, method, endpoint and error type."""
    r = instrumented_requests(log).where("is_error") \
        .withColumn("window_start", epoch_bucket(F.col("ts"), window_seconds(window)))
    return r.groupBy("window_start", "cluster", "job", "method", "endpoint", "error_type") \
        .agg(F.count(F.lit(1)).alias("errors"))


def histogram_cells(duration: Column, bounds: Sequence[float] = LATENCY_BOUNDS) -> list[Column]:
    """One ``count_if(duration <= bound)`` per bound, for a single aggregate pass."""
    return [F.count_if(duration <= F.lit(b)).alias(f"_le{i}") for i, b in enumerate(bounds)]


def latency_histogram(log: DataFrame, window="1 minute", bounds: Sequence[float] = LATENCY_BOUNDS,
                      by: Sequence[str] = ("cluster", "job", "method", "endpoint")) -> DataFrame:
    """Cumulative latency buckets (le text, bucket_count) with the group's sum and
    count, per window and group; every bound in one aggregate, then unpivoted."""
    r = instrumented_requests(log).withColumn("window_start", epoch_bucket(F.col("ts"), window_seconds(window)))
    agg = r.groupBy("window_start", *by).agg(
        *histogram_cells(F.col("duration_s"), bounds),
        F.sum("duration_s").alias("sum_s"),
        F.count(F.lit(1)).alias("total"),
    )
    cells = F.array(*[F.struct(F.lit(le_text(b)).alias("le"), F.col(f"_le{i}").alias("bucket_count"))
                      for i, b in enumerate(bounds)],
                    F.struct(F.lit("+Inf").alias("le"), F.col("total").alias("bucket_count")))
    return agg.select("window_start", *by, F.inline(cells), "sum_s", "total")


def latency_quantiles_from_log(log: DataFrame, window="5 minutes", qs=(0.5, 0.95, 0.99)) -> DataFrame:
    """p50/p95/p99 per window, cluster and job, estimated from the summed buckets."""
    h = latency_histogram(log, window, by=("cluster", "job"))
    h = h.withColumn("le_num", F.when(F.col("le") == "+Inf", F.lit(float("inf"))).otherwise(F.col("le").cast("double")))
    return quantiles_from_buckets(h, ["window_start", "cluster", "job"], "le_num", "bucket_count", qs)


def sliding_window_counts(keyed: DataFrame, by: Sequence[str], window: float, slide: float) -> DataFrame:
    """Row counts per sliding window ``[start, start + window)`` starting every
    ``slide`` seconds, by ``by``.

    Rows are first counted per slide-long bucket (map-side combined), and each
    bucket count then joins the ``window / slide`` windows that contain it, so
    no row is copied once per window.
    """
    b = keyed.withColumn("_bucket", epoch_bucket(F.col("ts"), slide)) \
        .groupBy("_bucket", *by).agg(F.count(F.lit(1)).alias("_n"))
    k = int(round(window / slide))
    if abs(k * slide - window) > 1e-9:
        raise ValueError("the window length must be a whole number of slides")
    starts = F.sequence(F.lit(0), F.lit(k - 1))
    shifted = b.select("*", F.explode(starts).alias("_j")) \
        .withColumn("window_start", F.timestamp_micros(
            F.unix_micros("_bucket") - F.col("_j").cast("long") * F.lit(int(round(slide * 1e6)))))
    return shifted.groupBy("window_start", *by).agg(F.sum("_n").alias("requests"))


def request_rate(log: DataFrame, window="1 minute", slide=None, by: Sequence[str] = ("cluster", "job")) -> DataFrame:
    """Requests per second per window (sliding when ``slide`` is shorter), by service."""
    w = window_seconds(window)
    s = window_seconds(slide) if slide is not None else w
    r = instrumented_requests(log)
    counts = sliding_window_counts(r, list(by), w, s)
    return counts.select("window_start", *by, F.col("requests").cast("long").alias("requests"),
                         (F.col("requests") / F.lit(w)).alias("rate"))


def error_ratio(log: DataFrame, window="5 minutes") -> DataFrame:
    """Requests, errors and their ratio per window, cluster and job (0 without errors)."""
    r = instrumented_requests(log).withColumn("window_start", epoch_bucket(F.col("ts"), window_seconds(window)))
    agg = r.groupBy("window_start", "cluster", "job").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("is_error").alias("errors"))
    return agg.withColumn("error_ratio", ratio(F.col("errors"), F.col("requests")))


def error_ratio_by_type(log: DataFrame, window="5 minutes") -> DataFrame:
    """Each error type's share of its service's requests per window.

    Per-type error counts and per-service totals come from one aggregate over
    (window, cluster, job, error type); the totals are a window sum over the
    few type rows of each service window.
    """
    from pyspark.sql import Window
    r = instrumented_requests(log).withColumn("window_start", epoch_bucket(F.col("ts"), window_seconds(window)))
    per = r.groupBy("window_start", "cluster", "job", "error_type").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("window_start", "cluster", "job")
    with_total = per.withColumn("requests", F.sum("n").over(w))
    out = with_total.where(F.col("error_type").isNotNull())
    return out.select("window_start", "cluster", "job", "error_type", F.col("n").alias("errors"), "requests",
                      ratio(F.col("n"), F.col("requests")).alias("ratio"))


def availability(log: DataFrame, window="5 minutes") -> DataFrame:
    """1 - error ratio per window and service; client errors count against it."""
    e = error_ratio(log, window)
    return e.select("window_start", "cluster", "job", (F.lit(1.0) - F.col("error_ratio")).alias("availability"))


#: Steps between the ranks that the approximate report keeps per group.
RANKS = 1_000


def _between_ranks(ranked: Column, n: Column, q: float) -> Column:
    """The ``q`` quantile of ``n`` values, interpolated between its two neighbours, from values at even ranks."""
    position = q * (n - 1)
    at = lambda k: F.element_at(ranked, F.round((k + 0.5) / n * RANKS).cast("int") + 1)
    low, high = at(F.floor(position)), at(F.ceil(position))
    return low + (high - low) * (position - F.floor(position))


def _report(log: DataFrame, exact: bool, by=("job", "method", "endpoint"), accuracy: int = 10_000) -> DataFrame:
    by = list(by)
    r = log.select("request_id", "ts", *by, "status", "duration_s").dropDuplicates(["request_id"])
    r = r.withColumn("ms", F.col("duration_s") * F.lit(1000.0))
    failed = F.col("status").isNull() | (F.col("status") < 200) | (F.col("status") > 399)
    base = r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.count_if(failed).alias("_failed"),
        F.avg("ms").alias("avg_ms"), F.min("ms").alias("min_ms"), F.max("ms").alias("max_ms"),
        *([] if exact else [F.percentile_approx("ms", [i / RANKS for i in range(RANKS + 1)], accuracy).alias("_pq")]),
    )
    span = seconds_between(F.col("_first"), F.col("_last"))
    base = base.withColumn("rate_per_s", F.when(span > 0, F.col("requests") / span)) \
        .withColumn("failure_rate", ratio(F.col("_failed"), F.col("requests")))
    if exact:
        q = exact_quantiles(r, by, "ms", [0.5, 0.9, 0.95])
        wide = q.groupBy(*by).agg(*[F.max(F.when(F.col("q") == v, F.col("value"))).alias(n)
                                    for v, n in ((0.5, "med_ms"), (0.9, "p90_ms"), (0.95, "p95_ms"))])
        base = base.join(wide, by, "left")
    else:
        base = base.withColumns({n: _between_ranks(F.col("_pq"), F.col("requests"), q)
                                 for q, n in ((0.5, "med_ms"), (0.9, "p90_ms"), (0.95, "p95_ms"))})
    passed = (F.coalesce(F.col("p95_ms") < LOAD_TEST_P95_MS, F.lit(False))
              & (F.col("failure_rate") < LOAD_TEST_MAX_FAILURE_RATE)
              & F.coalesce(F.col("rate_per_s") > LOAD_TEST_MIN_RATE, F.lit(False)))
    return base.select(*by, "requests", "rate_per_s", "failure_rate", "avg_ms", "min_ms", "med_ms", "max_ms",
                       "p90_ms", "p95_ms", passed.alias("passed"))


def load_test_report(log: DataFrame) -> DataFrame:
    """Per (job, method, endpoint): counts, rate, failure rate and exact latency
    statistics in ms, checked against the load-test thresholds."""
    return _report(log, exact=True)


def latency_summary_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The load-test report with percentiles interpolated between values at even
    ranks of a bounded-memory sketch (rank error about 1/1000)."""
    return _report(log, exact=False, accuracy=accuracy)


# Reference SQL (DuckDB) over views named like the tables.
_REQUESTS_CTE = """
r0 AS (SELECT DISTINCT ON (request_id) * FROM request_log
       WHERE endpoint NOT IN ('/metrics', '/health', '/docs', '/openapi.json')),
r AS (SELECT *, CASE WHEN exception_type IS NOT NULL OR status IS NULL THEN 500 ELSE status END AS st,
             to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS w1,
             to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS w5 FROM r0),
e AS (SELECT *, CASE WHEN exception_type IS NOT NULL THEN exception_type
                     WHEN st BETWEEN 400 AND 499 THEN 'client_error'
                     WHEN st >= 500 THEN 'server_error' END AS et FROM r)
"""

REQUEST_COUNTS_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT w1 AS window_start, cluster, job, method, endpoint, CAST(st AS INTEGER) AS status,
       CAST(count(*) AS BIGINT) AS requests
FROM e GROUP BY ALL
"""

ERROR_COUNTS_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT w1 AS window_start, cluster, job, method, endpoint, et AS error_type, CAST(count(*) AS BIGINT) AS errors
FROM e WHERE et IS NOT NULL GROUP BY ALL
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH {_REQUESTS_CTE},
b(le, bound) AS (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.1', 0.1),
                        ('0.25', 0.25), ('0.5', 0.5), ('1.0', 1.0), ('2.5', 2.5), ('5.0', 5.0),
                        ('+Inf', 'inf'::DOUBLE)),
g AS (SELECT w1, cluster, job, method, endpoint, sum(duration_s) AS sum_s, count(*) AS total FROM e GROUP BY ALL)
SELECT g.w1 AS window_start, g.cluster, g.job, g.method, g.endpoint, b.le,
       CAST((SELECT count(*) FROM e WHERE e.w1 = g.w1 AND e.cluster = g.cluster AND e.job = g.job
             AND e.method = g.method AND e.endpoint = g.endpoint AND e.duration_s <= b.bound) AS BIGINT) AS bucket_count,
       g.sum_s, CAST(g.total AS BIGINT) AS total
FROM g CROSS JOIN b
"""

ERROR_RATIO_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT w5 AS window_start, cluster, job, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(et) AS BIGINT) AS errors, count(et) / count(*) AS error_ratio
FROM e GROUP BY ALL
"""

ERROR_RATIO_BY_TYPE_SQL = f"""
WITH {_REQUESTS_CTE},
t AS (SELECT w5, cluster, job, count(*) AS requests FROM e GROUP BY ALL)
SELECT e.w5 AS window_start, e.cluster, e.job, e.et AS error_type, CAST(count(*) AS BIGINT) AS errors,
       CAST(any_value(t.requests) AS BIGINT) AS requests, count(*) / any_value(t.requests) AS ratio
FROM e JOIN t USING (w5, cluster, job) WHERE e.et IS NOT NULL GROUP BY e.w5, e.cluster, e.job, e.et
"""

AVAILABILITY_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT w5 AS window_start, cluster, job, 1 - count(et) / count(*) AS availability FROM e GROUP BY ALL
"""

REQUEST_RATE_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT w1 AS window_start, cluster, job, CAST(count(*) AS BIGINT) AS requests, count(*) / 60.0 AS rate
FROM e GROUP BY ALL
"""

LOAD_TEST_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) *, duration_s * 1000 AS ms FROM request_log),
g AS (SELECT job, method, endpoint, count(*) AS requests,
             CASE WHEN max(ts) > min(ts) THEN count(*) / (epoch(max(ts)) - epoch(min(ts))) END AS rate_per_s,
             count(*) FILTER (WHERE status IS NULL OR status < 200 OR status > 399) / count(*) AS failure_rate,
             avg(ms) AS avg_ms, min(ms) AS min_ms, quantile_cont(ms, 0.5) AS med_ms, max(ms) AS max_ms,
             quantile_cont(ms, 0.9) AS p90_ms, quantile_cont(ms, 0.95) AS p95_ms
      FROM r GROUP BY job, method, endpoint)
SELECT job, method, endpoint, CAST(requests AS BIGINT) AS requests, rate_per_s, failure_rate, avg_ms, min_ms,
       med_ms, max_ms, p90_ms, p95_ms,
       coalesce(p95_ms < 500, false) AND failure_rate < 0.01 AND coalesce(rate_per_s > 5, false) AS passed
FROM g
"""
