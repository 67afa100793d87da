"""Landed record feeds: one row per JSON line, bad lines kept.

A feed row carries ``record_no`` (arrival order, unique), ``load_id``,
``extracted_at`` and the line's text. The scan exposes the record's id and
update time as columns so that bookmark filters and deduplication work on
columns rather than on JSON text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.sources.tables import read_table

ENTITIES = ("orders", "products", "customers")
FEED_TABLES = {"orders": "order_feed", "products": "product_feed", "customers": "customer_feed"}
# Order in which one batch run loads the entities.
LOAD_ORDER = ("products", "customers", "orders")

FEED_COLUMNS = ["entity", "record_no", "load_id", "extracted_at", "payload"]


def read_feed(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """The landed lines of one entity's feed, tagged with the entity name."""
    df = read_table(spark, folder, FEED_TABLES[entity])
    return df.select(F.lit(entity).alias("entity"), "record_no", "load_id", "extracted_at", "payload")


def read_feeds(spark: SparkSession, folder: str, entities=ENTITIES) -> DataFrame:
    """Lines of several feeds as one DataFrame (a union, no shuffle)."""
    return reduce(DataFrame.unionByName, [read_feed(spark, folder, e) for e in entities])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Feed rows from a JSON-line archive partitioned by entity, load date and load id.

    Each archived load holds one record per id, so the position of a line
    inside its load never decides a winner; ``record_no`` is a unique id only.
    """
    lines = spark.read.text(path)
    return lines.select(
        "entity", F.monotonically_increasing_id().alias("record_no"),
        F.col("load_id").cast("bigint").alias("load_id"),
        F.col("load_date").cast("timestamp").alias("extracted_at"),
        F.col("value").alias("payload"))


def scan_records(feed: DataFrame) -> DataFrame:
    """Feed lines with ``gid`` and ``updated_at`` exposed as columns.

    ``gid`` is the record's id when the line is a JSON object whose id is a
    string; ``updated_at`` is the instant of ``updatedAt`` when it is ISO text.
    Both are NULL otherwise; the line itself is kept unchanged.
    """
    from orderstar.operators.validate import validate_records
    judged = validate_records(feed)
    return judged.select(*feed.columns, "gid", "updated_at")
