"""The ERP cost log: SKU, unit cost, stock and a zoneless change time.

Change times are stored without a zone and mean UTC; they are read as UTC
instants. Bookmark filters compare against the stored zoneless column, so the
predicate reaches the Parquet scan (or the JDBC query) as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.sources.tables import read_table

ERP_TABLE = "cost_changes"


def read_cost_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ERP change log as landed (``updated_at`` zoneless)."""
    return read_table(spark, folder, ERP_TABLE)


def read_cost_log_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                       partition_column: str | None = None, lower: int | None = None,
                       upper: int | None = None, partitions: int = 8) -> DataFrame:
    """The same log from a relational ERP over JDBC, split on a numeric column when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load().select("sku", "unit_cost", "on_hand", "updated_at")


def as_instants(log: DataFrame) -> DataFrame:
    """Rows with ``updated_at`` read as a UTC instant; repeats kept."""
    return log.select("sku", F.col("unit_cost").cast("decimal(12,2)").alias("unit_cost"),
                      F.col("on_hand").cast("int").alias("on_hand"),
                      F.col("updated_at").cast("timestamp").alias("updated_at"))


def changed_after(log: DataFrame, bookmark: dt.datetime | None) -> DataFrame:
    """Rows changed strictly after an instant bookmark (all rows without one).

    The bookmark is turned into the log's zoneless UTC wall time so the filter
    is pushed down to the source; rows exactly at the bookmark are left out.
    """
    if bookmark is None:
        return log
    wall = bookmark.astimezone(dt.timezone.utc).replace(tzinfo=None) if bookmark.tzinfo else bookmark
    return log.filter(F.col("updated_at") > F.lit(str(wall)).cast("timestamp_ntz"))
