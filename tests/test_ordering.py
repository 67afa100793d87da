import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderstar.operators.ordering import PLACE, in_order, numbered, ordered_index, running_sum


def test_numbering_in_ranges_matches_single_window(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        # one hot group holding a third of the rows, plus NULL-group rows
        g = "hot" if i % 3 == 0 else (None if i % 11 == 0 else f"g{rnd.randint(0, 40)}")
        rows.append((g, rnd.randint(0, 50), f"k{i:04d}", rnd.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(rows, "g string, t int, k string, v int")
    placed = in_order(df, ["t", "k"], ranges=24)
    got = numbered(placed, "n", ["g"]).drop(PLACE)
    sums = running_sum(placed, "v", "running", ["g"], rows=numbered(placed, "n", ["g"])).drop(PLACE)
    w = Window.partitionBy("g").orderBy("t", "k")
    want = df.select("g", "t", "k", "v", F.row_number().over(w).alias("n"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"))
    def key(r):
        return r["k"]
    assert sorted(sums.collect(), key=key) == sorted(want.collect(), key=key)
    assert sorted(got.collect(), key=key) == sorted(want.drop("running").collect(), key=key)
    assert sorted(ordered_index(df, ["t", "k"], ["g"], "n").collect(), key=key) == sorted(got.collect(), key=key)
    assert placed.select(F.shiftright(PLACE, 33)).distinct().count() > 10


def test_global_running_sum_over_ranges(spark):
    rows = [(i, None if i % 7 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "t int, v int")
    placed = in_order(df, ["t"], ranges=17)
    got = running_sum(placed, "v", "running", rows=numbered(placed, "n"))
    total = 0
    for r in got.orderBy("t").collect():
        total += r["v"] or 0
        assert r["n"] == r["t"] + 1
        assert (r["running"] or 0) == total


def test_columns_of_a_group_come_with_its_numbers(spark):
    rows = [("hot" if i % 2 else [None, "a", "b"][i % 3], i) for i in range(200)]
    placed = in_order(spark.createDataFrame(rows, "g string, t int"), ["t"], ranges=9)
    keys = spark.createDataFrame([("hot", 1), ("a", 2), ("unused", 3)], "g string, key int")
    seen, want = {}, []
    for group, t in rows:
        seen[group] = seen.get(group, 0) + 1
        want.append((t, group, seen[group], {"hot": 1, "a": 2}.get(group)))
    got = numbered(placed, "n", ["g"], groups=keys).select("t", "g", "n", "key").collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == want
