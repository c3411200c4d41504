import random
from fractions import Fraction

from pyspark.sql import functions as F

from watchmetrics.functions.numeric import percent_text, round_half_even
from watchmetrics.functions.time import epoch_bucket, utc_date, utc_midnight


def test_round_half_even_matches_python_round(spark):
    rng = random.Random(7)
    pairs = [(1, 32), (1, 160), (1, 20000), (1, 3), (2, 3), (800, 1000), (1, 8), (3, 8), (5, 8), (1234567, 1000)]
    pairs += [(rng.randint(0, 5000), rng.randint(1, 5000)) for _ in range(3000)]
    rows = [(a, b, a / b) for a, b in pairs]
    df = spark.createDataFrame(rows, "a long, b long, x double")
    out = df.select("x", round_half_even(F.col("x"), 4).alias("r4"), round_half_even(F.col("x"), 2).alias("r2"))
    for r in out.collect():
        assert r["r4"] == round(r["x"], 4), r
        assert r["r2"] == round(r["x"], 2), r


def test_round_half_even_decides_exact_halves_by_binary_value(spark):
    # 0.125 is exactly half-way and goes to even; 1/20000 is slightly above half.
    df = spark.createDataFrame([(0.125,), (0.375,), (1 / 20000,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got[:4] == [0.12, 0.38, round(1 / 20000, 2), -0.12]
    got4 = df.select(round_half_even(F.col("x"), 4)).collect()[2][0]
    assert got4 == 0.0001 == round(1 / 20000, 4)
    assert got[4] is None


def test_percent_text(spark):
    df = spark.createDataFrame([(0.6667,), (1.0,), (0.0,), (0.3333,), (0.05,), (None,)], "x double")
    got = [r[0] for r in df.select(percent_text(F.col("x"))).collect()]
    assert got == ["66.7%", "100%", "0%", "33.3%", "5%", None]


def test_time_helpers_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1776969932,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
        r = df.select(utc_date(F.col("ts")).alias("d"), F.unix_seconds(epoch_bucket(F.col("ts"), 300)).alias("b"),
                      F.unix_seconds(utc_midnight(utc_date(F.col("ts")))).alias("m")).first()
        assert str(r["d"]) == "2026-04-23"
        assert r["b"] == 1776969932 // 300 * 300
        assert r["m"] == 1776969932 // 86400 * 86400
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fraction_sanity():
    assert Fraction(round(1 / 3, 4)).limit_denominator(10000) == Fraction(3333, 10000)
