"""Builders for small event tables used across the tests."""

import datetime as dt

from watchmetrics.schemas import STORED_EVENT

BASE = dt.datetime(2026, 1, 15, 12, 0, 0, tzinfo=dt.timezone.utc)


def event(event_id, user_id, event_type, day=dt.date(2026, 1, 15), movie_id="movie_001", device="DESKTOP",
          progress=0, session="s1", inserted_at=None, ts=None):
    ts = ts or dt.datetime.combine(day, dt.time(12, 0), tzinfo=dt.timezone.utc)
    return (event_id, user_id, movie_id, event_type, ts, day, device, session, progress,
            inserted_at or ts + dt.timedelta(seconds=1))


def events_df(spark, rows):
    return spark.createDataFrame(rows, STORED_EVENT)


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}
