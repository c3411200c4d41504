import datetime as dt

from helpers import as_set, event, events_df

from watchmetrics.operators import mart, metrics as m, reports, retention as ret

D = dt.date(2026, 1, 15)


def test_dau_counts_distinct_users_and_zero_for_empty_day(spark):
    rows = [event(f"e{i}", f"user_{i % 42:04d}", "LIKED") for i in range(100)]
    df = events_df(spark, rows)
    assert as_set(m.dau(df), "metric_date", "dau") == {(D, 42)}
    out = as_set(m.dau(df, (D, D + dt.timedelta(days=1))), "metric_date", "dau")
    assert out == {(D, 42), (D + dt.timedelta(days=1), 0)}


def test_dau_is_case_and_space_sensitive(spark):
    rows = [event("a", "user_1", "LIKED"), event("b", "USER_1", "LIKED"), event("c", "user_1 ", "LIKED"),
            event("d", "user_1", "LIKED")]
    assert as_set(m.dau(events_df(spark, rows)), "dau") == {(3,)}


def test_avg_watch_time_cases(spark):
    fin = [event(f"f{i}", f"u{i}", "VIEW_FINISHED", progress=1800 + (i % 2)) for i in range(100)]
    assert as_set(m.avg_watch_time(events_df(spark, fin)), "avg_seconds", "total_views") == {(1800.5, 100)}
    # 5,000 integer positions whose mean is 1234.5678 round to 1234.57.
    vals = [1234] * 5000
    extra = int(round(0.5678 * 5000))
    for i in range(extra):
        vals[i] += 1
    rows = [event(f"g{i}", f"u{i}", "VIEW_FINISHED", progress=v) for i, v in enumerate(vals)]
    assert as_set(m.avg_watch_time(events_df(spark, rows)), "avg_seconds") == {(1234.57,)}
    # A finish without a position counts in ``finished`` but not in ``total_views``.
    rows = [event("x", "u", "VIEW_FINISHED", progress=None), event("y", "v", "VIEW_FINISHED", progress=10)]
    df = events_df(spark, rows)
    assert as_set(m.avg_watch_time(df), "avg_seconds", "total_views") == {(10.0, 1)}
    assert as_set(m.conversion(df), "finished") == {(2,)}
    empty = m.avg_watch_time(events_df(spark, [event("z", "u", "LIKED")]), [D])
    assert as_set(empty, "avg_seconds", "total_views") == {(0.0, 0)}


def test_conversion_cases(spark):
    def conv(starts, finishes):
        rows = [event(f"s{i}", f"u{i}", "VIEW_STARTED") for i in range(starts)]
        rows += [event(f"f{i}", f"u{i}", "VIEW_FINISHED") for i in range(finishes)]
        rows += [event("l", "u", "LIKED")]
        return as_set(m.conversion(events_df(spark, rows)), "started", "finished", "conversion_rate")
    assert conv(1000, 800) == {(1000, 800, 0.8)}
    assert conv(0, 0) == {(0, 0, 0.0)}
    assert conv(3, 1) == {(3, 1, 0.3333)}
    assert conv(1, 2) == {(1, 2, 2.0)}
    assert conv(0, 2) == {(0, 2, 0.0)}
    assert conv(32, 1) == {(32, 1, 0.0312)}
    assert conv(160, 1) == {(160, 1, 0.0063)}


def test_redelivery_counts_once_and_newest_version_wins(spark):
    t = dt.datetime(2026, 1, 15, 12, tzinfo=dt.timezone.utc)
    rows = [event("e1", "u1", "VIEW_STARTED", inserted_at=t),
            event("e1", "u1", "VIEW_FINISHED", inserted_at=t + dt.timedelta(hours=1)),
            event("e1", "u1", "VIEW_FINISHED", inserted_at=t + dt.timedelta(hours=1)),
            event("e1", "u2", "VIEW_STARTED", inserted_at=t),
            event("e1", "u1", "VIEW_STARTED", day=D + dt.timedelta(days=1), inserted_at=t)]
    c = as_set(m.conversion(events_df(spark, rows)), "metric_date", "started", "finished")
    assert c == {(D, 1, 1), (D + dt.timedelta(days=1), 1, 0)}


def test_top_movies_ranks_and_ties(spark):
    rows = []
    for movie, n in (("m1", 500), ("m2", 300), ("m3", 100)):
        rows += [event(f"{movie}-{i}", f"u{i}", "VIEW_STARTED", movie_id=movie) for i in range(n)]
    rows += [event("dup", "u1", "VIEW_STARTED", movie_id="m3")]  # same user again: no change
    rows += [event("t1", "x", "VIEW_STARTED", movie_id="b"), event("t2", "y", "VIEW_STARTED", movie_id="a")]
    out = m.top_movies(events_df(spark, rows), top_n=4)
    assert as_set(out, "rank", "movie_id", "view_count") == {(1, "m1", 500), (2, "m2", 300), (3, "m3", 100),
                                                             (4, "a", 1)}
    assert m.top_movies(events_df(spark, [event("l", "u", "LIKED")])).count() == 0


def test_device_distribution_sums_to_events(spark):
    rows = [event(f"d{i}", f"u{i}", "LIKED", device="DESKTOP") for i in range(500)]
    rows += [event(f"m{i}", f"u{i}", "LIKED", device="MOBILE") for i in range(300)]
    rows += [event(f"t{i}", f"u{i}", "SEARCHED", device="TV") for i in range(100)]
    out = m.device_distribution(events_df(spark, rows))
    assert as_set(out, "device_type", "event_count") == {("DESKTOP", 500), ("MOBILE", 300), ("TV", 100)}


def test_cohort_retention_example(spark):
    # A cohort of 3 with 3, 2, 2, 1, 1, 1, 0, 0 users active on days 0 to 7.
    active = [3, 2, 2, 1, 1, 1, 0, 0]
    rows = [event(f"s{u}", f"u{u}", "VIEW_STARTED") for u in range(3)]
    for day, n in enumerate(active):
        for u in range(n):
            rows.append(event(f"a{day}-{u}", f"u{u}", "SEARCHED", day=D + dt.timedelta(days=day)))
    out = ret.cohort_retention(events_df(spark, rows))
    rates = sorted((r["day_number"], r["retention_rate"], r["cohort_size"]) for r in out.collect())
    assert [r[1] for r in rates] == [1.0, 0.6667, 0.6667, 0.3333, 0.3333, 0.3333, 0.0, 0.0]
    assert {r[2] for r in rates} == {3}
    assert ret.cohort_retention(events_df(spark, [event("l", "u", "LIKED")])).count() == 0


def test_cohort_is_first_start_not_first_event(spark):
    rows = [event("a", "u", "LIKED", day=D), event("b", "u", "VIEW_STARTED", day=D + dt.timedelta(days=1)),
            event("c", "u", "SEARCHED", day=D + dt.timedelta(days=2))]
    df = events_df(spark, rows)
    assert as_set(ret.first_view_cohorts(df), "user_id", "cohort_date") == {("u", D + dt.timedelta(days=1))}
    out = {(r["day_number"], r["returned"]) for r in ret.cohort_retention(df).collect()}
    assert (1, 1) in out and (0, 1) in out and (2, 0) in out


def test_register_new_users_is_order_free(spark):
    rows = [event("a", "u1", "VIEW_STARTED", day=D + dt.timedelta(days=2)),
            event("b", "u1", "VIEW_STARTED", day=D), event("c", "u2", "VIEW_STARTED", day=D + dt.timedelta(days=1))]
    df = events_df(spark, rows)
    reg = spark.createDataFrame([("u1", D + dt.timedelta(days=5), dt.datetime(2026, 1, 1)),
                                 ("u3", D, dt.datetime(2026, 1, 1))], "user_id string, first_date date, "
                                                                        "computed_at timestamp")
    days = [D + dt.timedelta(days=k) for k in range(3)]
    one_go = as_set(ret.register_new_users(df, reg, days), "user_id", "first_date")
    step = reg
    for d in reversed(days):
        step = ret.register_new_users(df, step.withColumn("computed_at", step["first_date"].cast("timestamp")), [d])
    assert as_set(step, "user_id", "first_date") == one_go == {("u1", D), ("u2", D + dt.timedelta(days=1)),
                                                               ("u3", D)}


def test_one_day_end_to_end_summary(spark):
    # Five users start one movie on DESKTOP at noon; three of them finish at 1800 s.
    rows = [event(f"s{i}", f"user_{i}", "VIEW_STARTED", movie_id="movie_seed") for i in range(5)]
    rows += [event(f"f{i}", f"user_{i}", "VIEW_FINISHED", movie_id="movie_seed", progress=1800) for i in range(3)]
    s = mart.daily_summary(events_df(spark, rows), [D]).first()
    assert (s["dau"], s["started"], s["finished"], s["conversion_rate"]) == (5, 5, 3, 0.6)
    assert (s["avg_watch_seconds"], s["total_finished_views"]) == (1800.0, 3)
    assert [(t["movie_id"], t["view_count"], t["rank"]) for t in s["top_movies"]] == [("movie_seed", 5, 1)]
    assert [(d["device_type"], d["event_count"]) for d in s["device_distribution"]] == [("DESKTOP", 8)]
    assert [r["returned"] for r in s["retention"]] == [5, 0, 0, 0, 0, 0, 0, 0]
    assert (s["retention_d1"], s["retention_d7"], s["records_processed"]) == (0.0, 0.0, 13)
    long = mart.metrics_long(mart.daily_summary(events_df(spark, rows), [D]))
    assert long.count() == 11


def test_empty_day_summary_has_zeros_and_no_retention_rates(spark):
    df = events_df(spark, [event("a", "u", "LIKED", day=D)])
    other = D + dt.timedelta(days=3)
    s = mart.daily_summary(df, [other]).first()
    assert (s["dau"], s["conversion_rate"], s["avg_watch_seconds"], s["records_processed"]) == (0, 0.0, 0.0, 3)
    names = {r["metric_name"] for r in mart.metrics_long(mart.daily_summary(df, [other])).collect()}
    assert "retention" in names and "retention_d1" not in names and len(names) == 9


def test_reports(spark):
    rows = [event(f"s{i}", f"u{i}", "VIEW_STARTED", movie_id=f"m{i % 3}", device="TV" if i % 4 else "MOBILE")
            for i in range(12)]
    df = events_df(spark, rows)
    share = as_set(reports.device_share(m.device_distribution(df)), "device_type", "cnt", "share")
    assert share == {("TV", 9.0, 75.0), ("MOBILE", 3.0, 25.0)}
    overall = reports.top_movies_overall(m.top_movies(df), 2).collect()
    assert [(r["rank"], r["movie_id"], r["total_views"]) for r in overall] == [(1, "m0", 4.0), (2, "m1", 4.0)]
    heat = reports.retention_heatmap(ret.cohort_retention(df)).first()
    assert heat["cohort"] == "2026-01-15" and heat["day_0"] == "100%" and heat["day_7"] == "0%"


def test_dau_approx_is_within_bounds(spark, data_dir):
    import os
    from watchmetrics.sources.tables import read_table
    for sf in ("sf0.01", "odd"):
        ev = read_table(spark, os.path.join(data_dir, sf), "movie_events")
        exact = {r["metric_date"]: r["dau"] for r in m.dau(ev).collect()}
        est = {r["metric_date"]: r["dau_est"] for r in m.dau_approx(ev).collect()}
        assert set(exact) == set(est)
        for d, n in exact.items():
            assert abs(est[d] - n) <= (3 if n < 60 else 0.05 * n), (sf, d, n, est[d])
