"""Lookups when one key holds a third of all rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderstar.operators import facts


@pytest.fixture
def plain_shuffles(spark):
    """Joins by shuffle only, without help from adaptive execution."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "32"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_rows_of_a_hot_key_are_dealt_to_all_tasks(spark, plain_shuffles):
    sku = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 30 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5000))
    rows = spark.range(60_000).select(F.col("id").alias("line"), sku.alias("sku"))
    costs = rows.select("sku").distinct().filter("sku is not null and sku != 's7'").withColumn("cost", F.length("sku"))
    hot = facts.hot_keys(rows, "sku", least=100)
    assert [r.hot_key for r in hot.collect()] == ["hot"]
    joined = facts.lookup(rows, costs, "sku", "line", hot=hot)
    assert joined.columns == ["line", "sku", "cost"]
    tasks = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    assert len(tasks) == 32 and tasks[-1] < 3 * tasks[16]
    plain = facts.lookup(rows, costs, "sku", "line")
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, plain.collect()))


def test_no_hot_keys_in_small_or_empty_tables(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "sku string, line int")
    costs = spark.createDataFrame([("a", 5)], "sku string, cost int")
    for table, want in ((rows, [("a", 1, 5), ("a", 2, 5), (None, 3, None)]), (rows.limit(0), [])):
        hot = facts.hot_keys(table, "sku")
        assert hot.count() == 0
        assert sorted(map(tuple, facts.lookup(table, costs, "sku", "line", hot=hot).collect()), key=str) == sorted(want, key=str)
