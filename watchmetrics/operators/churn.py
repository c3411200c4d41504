"""The probability that a user stays away for the next week, learned from earlier weeks.

How a user behaved up to a day is a few small whole numbers: days since the last visit
and active days in the last one, two and four weeks. Many users share the same numbers, so
the model is fitted on one weighted row per behaviour and outcome: its size is bounded
however many users there are, and every user counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchmetrics.sources.storage import stage

AHEAD = 7
#: Earlier weeks whose outcomes are learned.
WEEKS = 4
#: Absences beyond this many days are alike.
LONGEST = 90
SPANS = (7, 14, 28)
PENALTY = 1e-4
BEHAVIOUR = ("away", "tenure", *(f"active_{n}" for n in SPANS))


def visit_days(events: DataFrame) -> DataFrame:
    """The distinct days on which each user did anything. Repeated events change nothing."""
    return events.groupBy("user_id").agg(F.collect_set("event_date").alias("days"))


def _days_since(n: int) -> Column:
    return F.size(F.filter("past", lambda d: d > F.date_sub("day", n)))


def behaviour(users: DataFrame, day: Column) -> DataFrame:
    """Users known on ``day`` with their behaviour up to it, their last day until then, and
    whether they ``churned``: no visit on the seven days after it."""
    past = users.withColumn("day", day).withColumn("past", F.filter("days", lambda d: d <= F.col("day"))).where(F.size("past") > 0)
    ahead = F.exists("days", lambda d: (d > F.col("day")) & (d <= F.date_add("day", AHEAD)))
    return past.select(
        "user_id", F.array_max("past").alias("last_date"), (~ahead).cast("double").alias("churned"),
        F.least(F.datediff("day", F.array_max("past")), F.lit(LONGEST)).alias("away"),
        F.least(F.datediff("day", F.array_min("past")), F.lit(SPANS[-1])).alias("tenure"),
        *[_days_since(n).alias(f"active_{n}") for n in SPANS])


def _with_features(df: DataFrame) -> DataFrame:
    inputs = {f"_{c}": F.log1p(c) for c in BEHAVIOUR} | {"_away_linear": F.col("away").cast("double")}
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(df.withColumns(inputs)).drop(*inputs)


def churn_probability(users: DataFrame, day: dt.date) -> DataFrame:
    """Users known on ``day`` with the columns of :func:`behaviour` and their ``churn_probability``.

    Learned from the outcomes of up to four earlier weeks, all of which ended by ``day``.
    Without any earlier week everyone gets one half.
    """
    known = behaviour(users, F.lit(day))
    earlier = F.explode(F.array(*[F.lit(day - dt.timedelta(AHEAD * k)) for k in range(1, WEEKS + 1)]))
    seen = stage(behaviour(users.select("user_id", "days", earlier.alias("at")), F.col("at"))
                 .groupBy(*BEHAVIOUR, "churned").agg(F.count(F.lit(1)).cast("double").alias("users")))
    if seen.isEmpty():
        return known.withColumn("churn_probability", F.lit(0.5))
    model = LogisticRegression(labelCol="churned", weightCol="users", regParam=PENALTY).fit(_with_features(seen))
    return model.transform(_with_features(known)) \
        .select(*known.columns, vector_to_array("probability")[1].alias("churn_probability"))


def last_day(events: DataFrame) -> dt.date | None:
    return events.agg(F.max("event_date")).first()[0]


def predict_user_churn(events: DataFrame) -> DataFrame:
    """For every user the last active day and the probability of no visit in the seven days
    after the last day of the table."""
    users, day = stage(visit_days(events)), last_day(events)
    return churn_probability(users, day or dt.date(1970, 1, 1)).select("user_id", "last_date", "churn_probability")


def order_quality(scored: DataFrame, score: str) -> float | None:
    """The chance that a churned user scores above one who stayed, ties counting half.

    Scores depend on the behaviour alone, so there are few distinct ones to put in order.
    """
    by_score = scored.groupBy(F.col(score).alias("s")).agg(F.sum("churned").alias("gone"), F.sum(1 - F.col("churned")).alias("stayed"))
    below = F.coalesce(F.sum("stayed").over(Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return by_score.withColumn("below", below).agg(
        F.try_divide(F.sum(F.col("gone") * (F.col("below") + F.col("stayed") / 2)), F.sum("gone") * F.sum("stayed"))).first()[0]


def churn_quality(events: DataFrame) -> DataFrame:
    """How good the probabilities are for the last week of the table, learned without it.

    One row: the users known before that week, the chance that a churned user is put above one
    who stayed (for the probabilities and for the days since the last visit), and the mean squared
    error (of the probabilities and of giving everyone the share who churned).
    """
    day = last_day(events)
    scored = stage(churn_probability(stage(visit_days(events)), (day or dt.date(1970, 1, 1)) - dt.timedelta(AHEAD)))
    share = F.avg("churned")
    return scored.agg(
        F.count(F.lit(1)).alias("users"),
        F.lit(order_quality(scored, "churn_probability")).cast("double").alias("learned_order"),
        F.lit(order_quality(scored, "away")).cast("double").alias("days_away_order"),
        F.avg((F.col("churned") - F.col("churn_probability")) ** 2).alias("learned_error"),
        (share * (1 - share)).alias("share_error"))
