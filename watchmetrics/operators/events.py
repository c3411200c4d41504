"""Row-level operators on the stored event table: deduplication, scans, lookups,
progress masking and session rollups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmetrics.functions.time import as_date
from watchmetrics.schemas import EVENT_KEY, EVENT_TYPES, STORED_EVENT_COLUMNS, VIEW_TYPES


def latest_by_key(df: DataFrame, keys: Sequence[str] = EVENT_KEY,
                  version: str = "inserted_at") -> DataFrame:
    """Keep one row per key: the newest ``version``, ties broken by the greatest
    remaining columns in table order, nulls lowest.

    This is an aggregation (``max`` of a struct led by the version), not a window:
    Spark combines rows map-side before the shuffle, so a key repeated millions
    of times never gathers its rows in one task.
    """
    others = [c for c in df.columns if c not in keys and c != version]
    best = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in others])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys],
                      *[F.col(f"_best.{c}").alias(c) for c in [version] + others]) \
        .select(*df.columns)


def dedup_events(events: DataFrame, needed=None) -> DataFrame:
    """The event table with one row per (event_date, user_id, event_id), newest version winning.

    With ``needed`` (column names), only the key, the version and the columns up
    to the last needed one in table order are carried through the shuffle: the
    winning row's value of a column depends only on the columns before it in
    the tie-break order, so the result for those columns is unchanged.
    """
    cols = list(STORED_EVENT_COLUMNS)
    if needed is not None:
        order = [c for c in cols if c not in EVENT_KEY and c != "inserted_at"]
        last = max((order.index(c) for c in needed if c in order), default=-1)
        keep = set(EVENT_KEY) | {"inserted_at"} | set(order[:last + 1])
        cols = [c for c in cols if c in keep]
    return latest_by_key(events.select(*cols), EVENT_KEY, "inserted_at")


def scan_events(events: DataFrame, first=None, last=None,
                types: Iterable[str] | None = None) -> DataFrame:
    """Stored events of days ``first`` to ``last`` (inclusive) and the chosen types.

    The date bounds prune partitions of a date-partitioned table and push down
    to Parquet statistics; repeated rows are kept as stored.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("event_date") >= F.lit(as_date(first)))
    if last is not None:
        cond = cond & (F.col("event_date") <= F.lit(as_date(last)))
    types = EVENT_TYPES if types is None else tuple(types)
    if set(types) != set(EVENT_TYPES):
        cond = cond & F.col("event_type").isin(list(types))
    return events.where(cond)


def mask_progress(events: DataFrame) -> DataFrame:
    """Null ``progress_seconds`` on events that are not viewing events."""
    return events.withColumn(
        "progress_seconds",
        F.when(F.col("event_type").isin(list(VIEW_TYPES)), F.col("progress_seconds")),
    )


def match_ids(df: DataFrame, column: str, ids, keep: bool = True, send: bool = False) -> DataFrame:
    """Rows whose ``column`` equals one of ``ids`` exactly (``keep``), or the others.

    ``ids`` is a Python collection or a one-column DataFrame. Either becomes a semi
    (or anti) join, which Spark broadcasts only when the id side is small, or when
    the caller knows that it is (``send``).
    """
    how = "left_semi" if keep else "left_anti"
    if not isinstance(ids, DataFrame):
        ids = df.sparkSession.createDataFrame([(v,) for v in ids], f"{column} string")
    id_df = ids.select(F.col(ids.columns[0]).alias(column)).where(F.col(column).isNotNull()).distinct()
    return df.join(F.broadcast(id_df) if send else id_df, on=column, how=how)


def lookup_events(events: DataFrame, ids) -> DataFrame:
    """Deduplicated events whose event_id is one of ``ids`` (exact match).

    The id filter runs before deduplication: it only removes whole keys, so the
    result equals filtering the compacted table, while the shuffle carries only
    the matching rows.
    """
    return dedup_events(match_ids(events, "event_id", ids, keep=True))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (user_id, session_id) of the deduplicated events: event count,
    first and last event time, span in seconds, distinct movies, and whether a
    view finished."""
    d = dedup_events(events, needed=["movie_id", "event_type", "event_ts", "session_id"])
    out = d.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.countDistinct("movie_id").alias("movies"),
        F.max((F.col("event_type") == "VIEW_FINISHED").cast("int")).alias("_fin"),
    )
    return out.select(
        "user_id", "session_id", "events", "first_ts", "last_ts",
        (F.unix_seconds("last_ts") - F.unix_seconds("first_ts")).cast("long").alias("duration_s"),
        "movies",
        (F.col("_fin") == 1).alias("finished"),
    )


# Reference SQL (DuckDB) over views named like the tables.
COMPACT_EVENTS_SQL = """
SELECT * FROM movie_events
QUALIFY row_number() OVER (
  PARTITION BY event_date, user_id, event_id
  ORDER BY inserted_at DESC, movie_id DESC NULLS LAST, event_type DESC NULLS LAST, event_ts DESC NULLS LAST,
           device_type DESC NULLS LAST, session_id DESC NULLS LAST, progress_seconds DESC NULLS LAST) = 1
"""

MASK_PROGRESS_SQL = """
SELECT event_id, user_id, movie_id, event_type, event_ts, event_date, device_type, session_id,
       CASE WHEN event_type IN ('VIEW_STARTED', 'VIEW_FINISHED', 'VIEW_PAUSED', 'VIEW_RESUMED')
            THEN progress_seconds END AS progress_seconds,
       inserted_at
FROM movie_events
"""

SCAN_EVENTS_SQL = """
SELECT * FROM movie_events
WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'
  AND event_type IN ('VIEW_STARTED', 'VIEW_FINISHED')
"""

SESSION_SUMMARY_SQL = f"""
WITH d AS ({COMPACT_EVENTS_SQL})
SELECT user_id, session_id, CAST(count(*) AS BIGINT) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       CAST(epoch(max(event_ts)) - epoch(min(event_ts)) AS BIGINT) AS duration_s,
       CAST(count(DISTINCT movie_id) AS BIGINT) AS movies, bool_or(event_type = 'VIEW_FINISHED') AS finished
FROM d GROUP BY user_id, session_id
"""
