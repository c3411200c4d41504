"""Playback, audiences and recommendations on small made-up event tables."""

import datetime as dt

from watchmetrics.operators import audiences, playback, recommendations
from helpers import BASE, event, events_df

DAY = BASE.replace(hour=20, minute=0)


def view(n, user, kind, seconds, movie="m1", session="s1", **more):
    ts = DAY + dt.timedelta(seconds=seconds)
    return event(f"e{n}", user, f"VIEW_{kind}", day=ts.date(), movie_id=movie, session=session, ts=ts, **more)


def test_playback_follows_starts_pauses_and_resumes(spark):
    steps = {
        "plain": [("STARTED", 0), ("PAUSED", 600), ("RESUMED", 900), ("FINISHED", 1500)],
        "equal": [("PAUSED", 0), ("STARTED", 0), ("RESUMED", 50), ("PAUSED", 50), ("FINISHED", 80)],
        "clock": [("STARTED", 0), ("RESUMED", 86_400), ("FINISHED", 172_801)],  # exactly a day counts, a second more does not
        "open": [("STARTED", 0)],
    }
    rows = [view(f"{user}{i}", user, *step) for user, all_steps in steps.items() for i, step in enumerate(all_steps)]
    rows += [rows[0], view("x", "plain", "STARTED", 0, movie="m2")]
    found = {(r["user_id"], r["movie_id"]): tuple(r)[3:] for r in playback.view_playback_time(events_df(spark, rows)).collect()}
    assert found == {("plain", "m1"): (1200, 1, True), ("equal", "m1"): (30, 2, True), ("clock", "m1"): (86_400, 0, True),
                     ("open", "m1"): (0, 0, False), ("plain", "m2"): (0, 0, False)}


def test_peaks_count_views_at_one_moment(spark):
    rows = [view(1, "a", "STARTED", 600), view(2, "a", "FINISHED", 3000), view(3, "b", "STARTED", 3000), view(4, "b", "FINISHED", 4800)]
    hour = lambda n, s=0: (DAY + dt.timedelta(hours=n, seconds=s)).replace(tzinfo=None)
    found = sorted(map(tuple, playback.peak_concurrent_views(events_df(spark, rows)).collect()))
    assert found == [(hour(0), 1, hour(0, 600), 3000), (hour(1), 1, hour(1), 1200)]
    rows += [view(5, "c", "STARTED", 3100), view(6, "c", "PAUSED", 3101), view(7, "c", "STARTED", 9000, session="s2")]
    found = sorted(map(tuple, playback.peak_concurrent_views(events_df(spark, rows)).collect()))
    assert found[0] == (hour(0), 2, hour(0, 3100), 3001)


def test_one_user_with_all_movies_changes_nothing_but_counts(spark):
    started = {"a": "123", "b": "1245", "all": "123456789", "one": "9"}
    rows = [view(f"{u}{m}", u, "STARTED", 0, movie=f"m{m}") for u, movies in started.items() for m in movies]
    results = [sorted(map(tuple, audiences.similar_movies(events_df(spark, rows), block_movies=n).collect())) for n in (1, 2, 200)]
    assert results[0] == results[1] == results[2]
    assert ("m1", 1, "m2", 3, 1.0) in results[0] and len(results[0]) == 72


def test_weeks_follow_their_laws(spark):
    day = dt.date(2026, 1, 5)  # a Monday
    active = {"a": [0, 6, 7, 21], "b": [0, 14], "c": [13], "d": [28, 35]}
    rows = [event(f"{u}{d}", u, "LIKED", day=day + dt.timedelta(days=d)) for u, days in active.items() for d in days]
    weeks = {r["week_start"]: tuple(r)[1:] for r in audiences.weekly_user_growth(events_df(spark, rows * 2)).collect()}
    week = lambda n: day + dt.timedelta(days=7 * n)
    assert weeks == {week(0): (2, 2, 0, 0, 0), week(1): (2, 1, 1, 0, 1), week(2): (1, 0, 0, 1, 2), week(3): (1, 0, 0, 1, 1),
                     week(4): (1, 1, 0, 0, 1), week(5): (1, 0, 1, 0, 0)}


def test_recommendations_are_new_to_the_user_and_follow_taste(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK_MOVIES", 7)  # several blocks of movies
    rows = []
    for u in range(60):  # two made-up groups of viewers with movies of their own
        rows += [view(f"{u}-{m}", f"u{u}", "STARTED", m, movie=f"{'xy'[u % 2]}{m}") for m in range(10) if (u // 2 + m) % 5]
    found = recommendations.recommend_movies(events_df(spark, rows), top_n=3).collect()
    started = {(r[1], r[2]) for r in rows}
    assert len(found) == 180 and not any((r["user_id"], r["movie_id"]) in started for r in found)
    first = [r for r in found if r["rank"] <= 2]
    assert all(r["movie_id"][0] == "xy"[int(r["user_id"][1:]) % 2] for r in first)
    quality = recommendations.recommendation_quality(events_df(spark, rows)).first()
    assert quality["users"] == 60 and quality["learned_rate"] >= quality["most_started_rate"] / 2
    assert recommendations.recommend_movies(events_df(spark, [])).collect() == []
