"""How long movies really played, from start, pause, resume and finish events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchmetrics.operators.events import dedup_events

VIEW = ("user_id", "session_id", "movie_id")
#: View events in the order in which they count at equal times.
PLAY_ORDER = ("VIEW_STARTED", "VIEW_PAUSED", "VIEW_RESUMED", "VIEW_FINISHED")
PLAYING = ("VIEW_STARTED", "VIEW_RESUMED")
#: A longer stretch stems from a reset clock.
LONGEST_PLAY_S = 86_400


def view_steps(events: DataFrame) -> DataFrame:
    """Deduplicated view events with ``start`` and ``end`` in epoch seconds of the stretch that each begins.

    A movie plays from a start or resume until the view's next event; both are null for
    other events, after the last one, and for stretches beyond LONGEST_PLAY_S.
    """
    # Only the newest version of a key counts, so the types are chosen after deduplication.
    views = dedup_events(events, needed=["movie_id", "event_type", "event_ts", "session_id"]) \
        .where(F.col("event_type").isin(list(PLAY_ORDER)))
    place = F.array_position(F.array(*[F.lit(t) for t in PLAY_ORDER]), F.col("event_type"))
    in_order = Window.partitionBy(*VIEW).orderBy("at", place)
    steps = views.select(*VIEW, "event_type", F.unix_seconds("event_ts").alias("at")) \
        .withColumn("next", F.lead("at").over(in_order))
    plays = F.col("event_type").isin(list(PLAYING)) & (F.col("next") - F.col("at") <= LONGEST_PLAY_S)
    return steps.select(*VIEW, "event_type", F.when(plays, F.col("at")).alias("start"), F.when(plays, F.col("next")).alias("end"))


def view_playback_time(events: DataFrame) -> DataFrame:
    """Per user, session and movie: seconds watched, number of pauses, and whether the view finished."""
    return view_steps(events).groupBy(*VIEW).agg(
        F.coalesce(F.sum(F.col("end") - F.col("start")), F.lit(0)).cast("long").alias("watched_s"),
        F.count_if(F.col("event_type") == "VIEW_PAUSED").alias("pauses"),
        (F.count_if(F.col("event_type") == "VIEW_FINISHED") > 0).alias("finished"))


def peak_concurrent_views(events: DataFrame) -> DataFrame:
    """Per UTC hour: the most views that ran at one moment, the first such moment, and all seconds played.

    Plays are cut at full hours, so every hour is counted on its own. Starts and ends are
    summed per second before they are put in order: an hour has at most 3,600 rows, however
    many views it has.
    """
    plays = view_steps(events).where(F.col("end") > F.col("start")).select("start", "end")
    hour_of = lambda at: F.floor(at / 3600) * 3600
    parts = plays.withColumn("hour", F.explode(F.sequence(hour_of(F.col("start")), hour_of(F.col("end") - 1), F.lit(3600).cast("long")))) \
        .select("hour", F.greatest("start", "hour").alias("start"), F.least("end", F.col("hour") + 3600).alias("end"))
    changes = parts.select("hour", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("seconds")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("seconds"))))) \
        .groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("seconds").alias("seconds"))
    running = changes.withColumn("views", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    return running.groupBy("hour").agg(F.max(F.struct("views", -F.col("at"))).alias("top"), F.sum("seconds").alias("watched_s")).select(
        F.timestamp_seconds("hour").alias("hour"), F.col("top.views").alias("peak"), F.timestamp_seconds(-F.col("top.col2")).alias("peak_at"),
        "watched_s")


# Reference SQL (DuckDB) over views named like the tables.
_PLAYS_SQL = """
WITH newest AS (
  SELECT *, row_number() OVER (PARTITION BY event_date, user_id, event_id ORDER BY inserted_at DESC, movie_id DESC,
    event_type DESC, event_ts DESC, device_type DESC, session_id DESC, progress_seconds DESC NULLS LAST) AS n FROM movie_events),
steps AS (
  SELECT user_id, session_id, movie_id, event_type, epoch(event_ts)::BIGINT AS began, lead(epoch(event_ts)::BIGINT) OVER (
    PARTITION BY user_id, session_id, movie_id ORDER BY event_ts,
    list_position(['VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED'], event_type)) AS ended
  FROM newest WHERE n = 1 AND event_type LIKE 'VIEW_%'),
plays AS (
  SELECT *, CASE WHEN event_type IN ('VIEW_STARTED', 'VIEW_RESUMED') AND ended - began <= 86400 THEN ended - began END AS s FROM steps)
"""
VIEW_PLAYBACK_TIME_SQL = _PLAYS_SQL + """
SELECT user_id, session_id, movie_id, coalesce(sum(s), 0)::BIGINT AS watched_s,
       count(*) FILTER (event_type = 'VIEW_PAUSED') AS pauses, bool_or(event_type = 'VIEW_FINISHED') AS finished
FROM plays GROUP BY user_id, session_id, movie_id
"""
