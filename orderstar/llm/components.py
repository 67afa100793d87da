"""Connected components of a graph given as a table of links.

Every round each node passes its smallest neighbour on to its other neighbours,
so links turn into stars around the smallest node of each component. Links are
spread over tasks and written to the shared folder between rounds; nothing is
gathered on the driver but two numbers a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.session import fresh_dir

LINKS = "a bigint, b bigint"


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's larger (or, one way, smaller) neighbours to the smallest node it knows; ``a > b`` throughout."""
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = seen.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = seen.join(least, "a")
    if both_ways:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with a smaller one in reach.

    ``links`` has the columns ``a`` and ``b``; links of a node to itself, repeated
    and null ones count for nothing.
    """
    spark, before = links.sparkSession, None
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    while True:
        folder = fresh_dir(spark, "components")
        _to_smallest(_to_smallest(links, True), False).write.parquet(folder)
        links = spark.read.schema(LINKS).parquet(folder)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
