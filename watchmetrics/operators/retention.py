"""First-view cohorts, their day-0-to-7 retention, and the first-view registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchmetrics.functions.numeric import ratio, round_half_even
from watchmetrics.operators.metrics import restrict_days

RETENTION_HORIZON = 7


def first_view_cohorts(events: DataFrame) -> DataFrame:
    """Each user's first day with a ``VIEW_STARTED`` event, over all history."""
    return (events.where(F.col("event_type") == "VIEW_STARTED")
            .groupBy("user_id").agg(F.min("event_date").alias("cohort_date")))


def user_days(events: DataFrame) -> DataFrame:
    """Distinct (user, day) pairs with a flag for a view start that day.

    Partial aggregation collapses a heavy user's thousands of rows to one row
    per active day before anything is shuffled.
    """
    return events.groupBy("user_id", "event_date").agg(
        F.max((F.col("event_type") == "VIEW_STARTED").cast("int")).alias("started"))


def cohort_retention(events: DataFrame, cohorts=None, horizon: int = RETENTION_HORIZON) -> DataFrame:
    """For every non-empty first-view cohort, ``horizon + 1`` dense rows (day 0 to horizon).

    returned counts cohort users with any event on cohort day + day_number;
    cohort_size is the day-0 count, since every member is active on its cohort
    day. ``cohorts`` optionally restricts the output to some cohort days; the
    cohort of each user is still decided over all history.
    """
    ud = user_days(events)
    w = Window.partitionBy("user_id")
    ud = ud.withColumn("cohort_date", F.min(F.when(F.col("started") == 1, F.col("event_date"))).over(w))
    ud = ud.where(F.col("cohort_date").isNotNull())
    if cohorts is not None:
        ud = restrict_days(ud, cohorts, "cohort_date")
    ud = ud.withColumn("day_number", F.datediff("event_date", "cohort_date"))
    ud = ud.where((F.col("day_number") >= 0) & (F.col("day_number") <= horizon))
    counts = ud.groupBy("cohort_date").agg(
        *[F.count_if(F.col("day_number") == i).cast("long").alias(f"d{i}") for i in range(horizon + 1)])
    cells = F.array(*[F.struct(F.lit(i).cast("int").alias("day_number"), F.col(f"d{i}").alias("returned"))
                      for i in range(horizon + 1)])
    dense = counts.select("cohort_date", F.col("d0").alias("cohort_size"), F.inline(cells))
    return dense.select(
        "cohort_date", "day_number", "cohort_size", "returned",
        round_half_even(ratio(F.col("returned"), F.col("cohort_size")), 4).alias("retention_rate"),
    )


def retention_from_cohorts(cohorts: DataFrame, activity: DataFrame, horizon: int = RETENTION_HORIZON) -> DataFrame:
    """Retention rows from an explicit cohort table (user_id, cohort_date) and
    activity (user_id, event_date), e.g. a stored first-view registry."""
    a = activity.select("user_id", "event_date").distinct()
    j = a.join(cohorts.select("user_id", "cohort_date"), on="user_id")
    j = j.withColumn("day_number", F.datediff("event_date", "cohort_date")) \
        .where((F.col("day_number") >= 0) & (F.col("day_number") <= horizon))
    counts = j.groupBy("cohort_date").agg(
        *[F.count_if(F.col("day_number") == i).cast("long").alias(f"d{i}") for i in range(horizon + 1)])
    sizes = cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    cells = F.array(*[F.struct(F.lit(i).cast("int").alias("day_number"),
                               F.coalesce(F.col(f"d{i}"), F.lit(0).cast("long")).alias("returned"))
                      for i in range(horizon + 1)])
    dense = sizes.join(counts, on="cohort_date", how="left").select("cohort_date", "cohort_size", F.inline(cells))
    return dense.select(
        "cohort_date", "day_number", "cohort_size", "returned",
        round_half_even(ratio(F.col("returned"), F.col("cohort_size")), 4).alias("retention_rate"),
    )


def new_first_viewers(events: DataFrame, dates=None) -> DataFrame:
    """Users with a view start on the given days, each dated by its earliest such day."""
    ev = restrict_days(events, dates).where(F.col("event_type") == "VIEW_STARTED")
    return ev.groupBy("user_id").agg(F.min("event_date").alias("first_date"))


def register_new_users(events: DataFrame, registry: DataFrame, dates=None) -> DataFrame:
    """The registry updated with the days' first viewers, keeping each user's earliest date.

    A min over both sources is order-free: processing days in any order, or
    twice, ends in the same registry.
    """
    cand = new_first_viewers(events, dates)
    old = registry.select("user_id", "first_date")
    return cand.unionByName(old).groupBy("user_id").agg(F.min("first_date").alias("first_date"))


def merge_user_registry(registry: DataFrame) -> DataFrame:
    """One row per user: the earliest recorded first date and the latest computation time."""
    return registry.groupBy("user_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("computed_at").alias("computed_at"),
    )


# Reference SQL (DuckDB) over views named like the tables.
FIRST_VIEW_COHORTS_SQL = """
SELECT user_id, min(event_date) AS cohort_date FROM movie_events
WHERE event_type = 'VIEW_STARTED' GROUP BY user_id
"""

COHORT_RETENTION_SQL = f"""
WITH c AS ({FIRST_VIEW_COHORTS_SQL}),
a AS (SELECT DISTINCT user_id, event_date FROM movie_events),
sz AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date),
dn AS (SELECT CAST(range AS INTEGER) AS day_number FROM range(0, 8)),
r AS (SELECT c.cohort_date, CAST(a.event_date - c.cohort_date AS INTEGER) AS day_number, count(*) AS returned
      FROM c JOIN a USING (user_id)
      WHERE a.event_date - c.cohort_date BETWEEN 0 AND 7 GROUP BY 1, 2)
SELECT sz.cohort_date, dn.day_number, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(r.returned, 0) AS BIGINT) AS returned,
       printf('%.4f', coalesce(r.returned, 0) / sz.cohort_size)::DOUBLE AS retention_rate
FROM sz CROSS JOIN dn
LEFT JOIN r ON r.cohort_date = sz.cohort_date AND r.day_number = dn.day_number
"""

MERGE_USER_REGISTRY_SQL = """
SELECT user_id, min(first_date) AS first_date, max(computed_at) AS computed_at
FROM user_registry GROUP BY user_id
"""

REGISTER_NEW_USERS_SQL = """
SELECT user_id, min(d) AS first_date FROM (
  SELECT user_id, event_date AS d FROM movie_events WHERE event_type = 'VIEW_STARTED'
  UNION ALL SELECT user_id, first_date FROM user_registry) GROUP BY user_id
"""
