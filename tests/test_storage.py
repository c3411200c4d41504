import datetime as dt
import os

from helpers import event, events_df
from pyspark.sql import functions as F

from watchmetrics.operators import mart
from watchmetrics.plans import daily
from watchmetrics.sources import metric_store as ms

D = dt.date(2026, 1, 15)
D2 = D + dt.timedelta(days=1)


def sample_events(spark):
    t = dt.datetime(2026, 1, 15, 12, tzinfo=dt.timezone.utc)
    rows = [event(f"s{i}", f"u{i}", "VIEW_STARTED", movie_id=f"m{i % 4}") for i in range(8)]
    rows += [event("s0", "u0", "VIEW_STARTED", inserted_at=t + dt.timedelta(hours=3))]  # redelivery
    rows += [event("s0", "u0", "VIEW_STARTED")]  # exact repeat
    rows += [event(f"f{i}", f"u{i}", "VIEW_FINISHED", day=D2, progress=100 * i) for i in range(3)]
    rows += [event("", "u9", "LIKED", day=D2), event("", "u8", "LIKED", day=D2)]
    return events_df(spark, rows)


def day_files(path, day):
    folder = os.path.join(path, f"event_date={day}")
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_metric_tables_rerun_replaces_days(spark, workdir):
    store = ms.MetricStore(workdir)
    ev = sample_events(spark)
    stamp = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)
    for top_n in (3, 1):
        daily.store_metric_tables(store, daily.compute_metrics(ev, [D, D2], top_n), [D, D2], stamp)
    top = spark.read.parquet(store.table("agg_top_movies"))
    assert top.count() == 1
    # A rerun of D with no events empties D in every day-keyed table.
    empty = ev.where(F.col("event_date") != D)
    daily.store_metric_tables(store, daily.compute_metrics(empty, [D], 10), [D], stamp)
    assert spark.read.parquet(store.table("agg_top_movies")).where(F.col("metric_date") == D).count() == 0
    dau = spark.read.parquet(store.table("agg_dau")).where(F.col("metric_date") == D).first()
    assert dau["dau"] == 0


def test_mart_upsert_export_and_daily_run(spark, workdir):
    store = ms.MetricStore(workdir)
    ev = sample_events(spark)
    old = spark.createDataFrame([(1, D, "dau", '{"value": 99}', dt.datetime(2026, 1, 1)),
                                 (2, D, "legacy", '{"value": 1}', dt.datetime(2026, 1, 1)),
                                 (3, D - dt.timedelta(days=1), "dau", '{"value": 7}', dt.datetime(2026, 1, 1))],
                                "id long, metric_date date, metric_name string, metric_value string, "
                                "computed_at timestamp")
    ms.load_mart(old, store.mart)
    rows = mart.metrics_long(mart.daily_summary(ev, [D]))
    ms.upsert_mart(spark, store.mart, rows, dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc))
    m = {(r["metric_date"], r["metric_name"]): r["metric_value"] for r in ms.read_mart(spark, store.mart).collect()}
    assert m[(D, "dau")] == '{"value":8}' and (D, "legacy") in m and m[(D - dt.timedelta(days=1), "dau")]
    out = {(r["metric_name"], r["metric_value"]) for r in daily.run_daily(spark, store, ev, D).collect()}
    names = {n for n, _ in out}
    assert "legacy" not in names and "dau" in names
    again = daily.run_daily(spark, store, ev, D)
    assert {(r["metric_name"], r["metric_value"]) for r in again.collect()} == out
    archive = spark.read.parquet(store.archive)
    assert archive.where(F.col("metric_date") == str(D)).count() == len(names)
    folder = os.path.join(store.archive, f"metric_date={D}")
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1


def test_backfill_equals_days_in_any_order(spark, workdir):
    ev = sample_events(spark)
    a = ms.MetricStore(f"{workdir}/a")
    b = ms.MetricStore(f"{workdir}/b")
    stamp = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)
    one = daily.backfill(spark, a, ev, D, D2, stamp)
    for d in (D2, D):
        daily.run_daily(spark, b, ev, d, stamp)
    two = ms.read_mart(spark, b.mart)
    key = lambda df: {(r["metric_date"], r["metric_name"], r["metric_value"]) for r in df.collect()}
    assert key(one) == key(two)
    regs = [{(r["user_id"], r["first_date"]) for r in ms.read_registry(spark, s.registry).collect()} for s in (a, b)]
    assert regs[0] == regs[1]


def test_daily_run_from_a_complete_registry_matches_the_history_scan(spark, workdir):
    ev = sample_events(spark)
    stamp = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)
    a, b = ms.MetricStore(f"{workdir}/a"), ms.MetricStore(f"{workdir}/b")
    daily.run_daily(spark, a, ev, D, stamp)
    daily.run_daily(spark, b, ev, D, stamp)
    x = {(r["metric_name"], r["metric_value"]) for r in daily.run_daily(spark, a, ev, D2, stamp).collect()}
    y = {(r["metric_name"], r["metric_value"])
         for r in daily.run_daily(spark, b, ev, D2, stamp, registry_complete=True).collect()}
    assert x == y


def test_daily_run_on_real_tables_equals_summary_of_deduplicated_events(spark, data_dir, workdir):
    import json
    from watchmetrics.operators import events as ev_ops
    from watchmetrics.sources.tables import read_table
    events = read_table(spark, os.path.join(data_dir, "sf0.01"), "movie_events")
    day = dt.date(2026, 3, 15)
    out = daily.run_daily(spark, ms.MetricStore(workdir), events, day)
    got = {(r["metric_name"], json.dumps(json.loads(r["metric_value"]), sort_keys=True)) for r in out.collect()}
    expected = mart.metrics_long(mart.daily_summary(ev_ops.dedup_events(events), [day]))
    want = {(r["metric_name"], json.dumps(json.loads(r["metric_value"]), sort_keys=True)) for r in expected.collect()}
    assert got == want


def test_mart_changes_are_seen_whole_or_not_at_all(spark, workdir):
    path, stamp = f"{workdir}/mart", dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)
    days = [D + dt.timedelta(days=i) for i in range(3)]

    def rows(value):
        return spark.createDataFrame([(d, "dau", value) for d in days], "metric_date date, metric_name string, metric_value string")

    def stored():
        return {(r["metric_date"], r["metric_value"]) for r in ms.read_mart(spark, path).collect()}

    ms.upsert_mart(spark, path, rows("old"), stamp)
    # A writer that was lost halfway: files are there, the success mark is not.
    ms.read_mart(spark, path).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{path}/version=000000000001")
    assert stored() == {(d, "old") for d in days}
    ms.upsert_mart(spark, path, rows("new").limit(2), stamp)
    assert len(stored()) == 3 and sum(v == "new" for _, v in stored()) == 2
    ms.delete_mart_days(spark, path, days[:1])
    assert {d for d, _ in stored()} == set(days[1:])
