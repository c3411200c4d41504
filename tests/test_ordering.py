import json

from watchmetrics.operators.ordering import number_rows


def test_number_rows_spreads_a_hot_group(spark):
    # One group holds most rows; a null group is a group like any other.
    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in range(7)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows[::-1], "g string, x long")
    out = number_rows(df, ["g"], ["x"], "pos", partitions=8)
    placed = {r["g"]: [] for r in out.collect()}
    for r in out.collect():
        placed[r["g"]].append((r["x"], r["pos"], r["_group_rows"]))
    assert sorted(placed["hot"]) == [(i, i, 5000) for i in range(5000)]
    assert sorted(placed["cold"]) == [(i, i, 7) for i in range(7)]
    assert sorted(placed[None]) == [(i, i, 3) for i in range(3)]
