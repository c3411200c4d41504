"""Churn probabilities on made-up visits and on held-out weeks."""

import datetime as dt

from watchmetrics.operators import churn
from watchmetrics.sources.tables import read_table
from helpers import event, events_df

END = dt.date(2026, 3, 29)


def visits(user, *days_before_end):
    return [event(f"{user}{n}", user, "LIKED", day=END - dt.timedelta(n)) for n in days_before_end]


def test_behaviour_counts_whole_days_up_to_the_day(spark):
    rows = visits("a", 0, 0, 6, 7, 13, 14, 27, 28) + visits("b", 120) + visits("later", -1)
    users = churn.visit_days(events_df(spark, rows))
    found = {r["user_id"]: tuple(r)[1:] for r in churn.behaviour(users, churn.F.lit(END)).collect()}
    assert found == {"a": (END, 1.0, 0, 28, 2, 4, 6), "b": (END - dt.timedelta(120), 1.0, 90, 28, 0, 0, 0)}
    before = {r["user_id"]: r["churned"] for r in churn.behaviour(users, churn.F.lit(END - dt.timedelta(7))).collect()}
    assert before == {"a": 0.0, "b": 1.0}


def test_regular_visitors_are_likelier_to_stay(spark):
    rows = [r for u in range(10) for r in visits(f"daily{u}", *range(40)) + visits(f"gone{u}", *range(20 + u, 40))]
    found = {r["user_id"]: r for r in churn.predict_user_churn(events_df(spark, rows)).collect()}
    assert len(found) == 20 and found["gone3"]["last_date"] == END - dt.timedelta(23)
    assert max(found[f"daily{u}"]["churn_probability"] for u in range(10)) < 0.2
    assert min(found[f"gone{u}"]["churn_probability"] for u in range(10)) > 0.8


def test_short_histories_and_empty_tables(spark):
    found = churn.predict_user_churn(events_df(spark, visits("a", 0) + visits("b", 3))).collect()
    assert sorted((r["user_id"], r["churn_probability"]) for r in found) == [("a", 0.5), ("b", 0.5)]
    assert churn.predict_user_churn(events_df(spark, [])).count() == 0
    assert churn.churn_quality(events_df(spark, [])).first()["users"] == 0
    # Everyone came back in the only week to learn from.
    found = churn.predict_user_churn(events_df(spark, visits("a", 0, 7) + visits("b", 3, 8))).collect()
    assert all(0 <= r["churn_probability"] <= 0.5 for r in found)


def test_order_counts_ties_half(spark):
    scored = spark.createDataFrame([(0.1, 0.0), (0.5, 0.0), (0.5, 1.0), (0.9, 1.0)], "score double, churned double")
    assert churn.order_quality(scored, "score") == 3.5 / 4


def test_learned_probabilities_beat_plain_ones(spark, data_dir):
    q = churn.churn_quality(read_table(spark, f"{data_dir}/sf0.1", "movie_events")).first()
    assert q["users"] >= 1000 and q["learned_order"] >= q["days_away_order"] and q["learned_error"] < q["share_error"]
