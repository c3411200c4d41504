"""Who watches what: overlapping audiences, growth of the audience, and engagement per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchmetrics.operators.events import dedup_events
from watchmetrics.operators.playback import view_playback_time
from watchmetrics.schemas import VIEW_TYPES

#: Movies of one user that are paired in one piece.
BLOCK_MOVIES = 200


def started_movies(events: DataFrame) -> DataFrame:
    """The distinct pairs of a user and a movie that the user started."""
    return events.where(F.col("event_type") == "VIEW_STARTED").select("user_id", "movie_id").distinct()


def shared_viewers(started: DataFrame, block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """Per pair of movies with common viewers, the lesser id first: how many viewers they share.

    Each user's movies are dealt into blocks and every two blocks are paired apart, so a
    user who started very many movies is spread over tasks. Pairs are counted before they
    are shuffled.
    """
    blocks = F.floor((F.col("movies") - 1) / block_movies) + 1
    counted = started.join(started.groupBy("user_id").agg(F.count(F.lit(1)).alias("movies")).where("movies > 1"), "user_id")
    dealt = counted.select("user_id", "movie_id", blocks.alias("blocks"), F.pmod(F.xxhash64("movie_id"), blocks).alias("own")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pieces = dealt.groupBy("user_id", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).agg(
        F.sort_array(F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("movie_id")))).alias("left"),
        F.sort_array(F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("movie_id")))).alias("right"))
    same = F.col("a") == F.col("b")
    return pieces.select(same.alias("same"), F.explode("left").alias("x"), "right") \
        .select("same", "x", F.explode("right").alias("y")).where(~F.col("same") | (F.col("x") < F.col("y"))) \
        .groupBy(F.least("x", "y").alias("movie_a"), F.greatest("x", "y").alias("movie_b")).agg(F.count(F.lit(1)).alias("shared"))


def similar_movies(events: DataFrame, top_n: int = 10, block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """Per movie, the ``top_n`` movies with the largest share of common viewers among all viewers of either."""
    started = started_movies(events)
    viewers = started.groupBy("movie_id").agg(F.count(F.lit(1)).alias("viewers"))
    a, b = viewers.toDF("movie_a", "viewers_a"), viewers.toDF("movie_b", "viewers_b")
    pairs = shared_viewers(started, block_movies).join(a, "movie_a").join(b, "movie_b")
    likeness = F.col("shared") / (F.col("viewers_a") + F.col("viewers_b") - F.col("shared"))
    both = pairs.select(F.inline(F.array(*[F.struct(
        F.col(x).alias("movie_id"), F.col(y).alias("similar_movie_id"), "shared", likeness.alias("similarity"))
        for x, y in (("movie_a", "movie_b"), ("movie_b", "movie_a"))])))
    place = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id")
    return both.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top_n) \
        .select("movie_id", "rank", "similar_movie_id", "shared", "similarity")


def weekly_user_growth(events: DataFrame) -> DataFrame:
    """Per week from Monday: active users, split into new, retained and returning ones, and those lost since the week before."""
    week = F.date_from_unix_date((F.floor((F.unix_date("event_date") + 3) / 7) * 7 - 3).cast("int"))
    active = events.select("user_id", week.alias("week_start")).distinct()
    before = F.lag("week_start").over(Window.partitionBy("user_id").orderBy("week_start"))
    retained = F.col("before") == F.date_sub("week_start", 7)
    weeks = active.withColumn("before", before).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(retained).alias("retained"), F.count_if(F.col("before").isNotNull() & ~retained).alias("returning"))
    last = weeks.select(F.date_add("week_start", 7).alias("week_start"), F.col("active").alias("active_before"))
    return weeks.join(last, "week_start", "left").select(
        "week_start", "active", "new_users", "retained", "returning",
        (F.coalesce("active_before", F.lit(0)) - F.col("retained")).alias("lost"))


def movie_engagement(events: DataFrame) -> DataFrame:
    """Per movie over all history: viewers, finishers, likers, hours watched, and where viewers who do not finish give up."""
    of_type = lambda name: F.col("event_type") == name
    fans = dedup_events(events).groupBy("movie_id", "user_id").agg(
        F.max(of_type("VIEW_STARTED")).alias("viewer"), F.max(of_type("VIEW_FINISHED")).alias("finished"), F.max(of_type("LIKED")).alias("liker"),
        F.max(F.when(F.col("event_type").isin(list(VIEW_TYPES)), F.col("progress_seconds"))).alias("progress"))
    finisher = F.col("viewer") & F.col("finished")
    # Positions are whole seconds, so an exact median keeps one count per second.
    movies = fans.groupBy("movie_id").agg(
        F.count_if("viewer").alias("viewers"), F.count_if(finisher).alias("finishers"), F.count_if("liker").alias("likers"),
        F.median(F.when(F.col("viewer") & ~F.col("finished"), F.col("progress"))).alias("give_up_s"))
    hours = view_playback_time(events).groupBy("movie_id").agg((F.sum("watched_s") / 3600).alias("watched_hours"))
    return movies.join(hours, "movie_id", "left").select(
        "movie_id", "viewers", "finishers", F.coalesce(F.try_divide("finishers", "viewers"), F.lit(0.0)).alias("completion_rate"), "likers",
        F.coalesce("watched_hours", F.lit(0.0)).alias("watched_hours"), "give_up_s")


# Reference SQL (DuckDB) over views named like the tables.
SIMILAR_MOVIES_SQL = """
WITH s AS (SELECT DISTINCT user_id, movie_id FROM movie_events WHERE event_type = 'VIEW_STARTED'),
n AS (SELECT movie_id, count(*) AS n FROM s GROUP BY movie_id),
p AS (SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared FROM s a JOIN s b USING (user_id)
      WHERE a.movie_id <> b.movie_id GROUP BY ALL),
r AS (SELECT p.movie_id, similar_movie_id, shared, shared / (x.n + y.n - shared) AS similarity
      FROM p JOIN n x ON x.movie_id = p.movie_id JOIN n y ON y.movie_id = similar_movie_id)
SELECT movie_id, row_number() OVER w AS rank, similar_movie_id, shared, similarity FROM r
WINDOW w AS (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) QUALIFY rank <= 10
"""
WEEKLY_USER_GROWTH_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS w FROM movie_events),
f AS (SELECT user_id, min(w) AS first FROM a GROUP BY user_id),
w AS (SELECT DISTINCT w FROM a),
x AS (SELECT a.w, a.user_id, f.first = a.w AS fresh, p.user_id IS NOT NULL AS kept
      FROM a JOIN f USING (user_id) LEFT JOIN a p ON p.user_id = a.user_id AND p.w = a.w - 7)
SELECT w AS week_start, count(*) AS active, count(*) FILTER (fresh) AS new_users, count(*) FILTER (kept) AS retained,
       count(*) FILTER (NOT fresh AND NOT kept) AS returning,
       (SELECT count(*) FROM a p WHERE p.w = x.w - 7 AND NOT EXISTS (FROM a q WHERE q.user_id = p.user_id AND q.w = x.w)) AS lost
FROM x GROUP BY w
"""
MOVIE_ENGAGEMENT_SQL = """
WITH newest AS (
  SELECT *, row_number() OVER (PARTITION BY event_date, user_id, event_id ORDER BY inserted_at DESC, movie_id DESC,
    event_type DESC, event_ts DESC, device_type DESC, session_id DESC, progress_seconds DESC NULLS LAST) AS n FROM movie_events),
u AS (SELECT movie_id, user_id, bool_or(event_type = 'VIEW_STARTED') AS v, bool_or(event_type = 'VIEW_FINISHED') AS f,
             bool_or(event_type = 'LIKED') AS l, max(progress_seconds) FILTER (event_type LIKE 'VIEW_%') AS p
      FROM newest WHERE n = 1 GROUP BY ALL)
SELECT movie_id, count(*) FILTER (v) AS viewers, count(*) FILTER (v AND f) AS finishers,
       coalesce(count(*) FILTER (v AND f) / nullif(count(*) FILTER (v), 0), 0) AS completion_rate,
       count(*) FILTER (l) AS likers, median(p) FILTER (v AND NOT f) AS give_up_s
FROM u GROUP BY movie_id
"""
