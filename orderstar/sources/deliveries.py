"""Order webhook deliveries as landed: one row per HTTP delivery.

A delivery carries its arrival sequence, receive time, the exact body bytes
and three headers: the signature, the webhook (event) id and the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.sources.tables import read_table

DELIVERY_TABLE = "deliveries"
DELIVERY_SCHEMA = ("seq bigint, received_at timestamp, body binary, signature string, "
                   "event_id string, topic string")


def with_headers_filled(deliveries: DataFrame) -> DataFrame:
    """Missing headers become the empty string; nothing else changes."""
    return deliveries.select(
        "seq", "received_at", "body",
        *[F.coalesce(F.col(h), F.lit("")).alias(h) for h in ("signature", "event_id", "topic")])


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of a landing folder as a batch."""
    return with_headers_filled(read_table(spark, folder, DELIVERY_TABLE))


def stream_deliveries(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries landed as Parquet files in the folder, or folders, that ``path`` names, read as a stream with a fixed schema.

    A pattern may also match single files (e.g. one table's file in a landing folder).
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_headers_filled(reader.parquet(path))
