"""Streaming queries over a landing folder's deliveries, returned as their sinks read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.plans.webhooks import DEFAULT_SECRET
from orderstar.session import ensure_session, fresh_dir
from orderstar.sources.deliveries import DELIVERY_TABLE
from orderstar.streaming import first_deliveries
from orderstar.streaming import webhook_stream as W


def _source(folder: str) -> str:
    """The delivery table as a pattern: a stream takes it whether it is one file or a folder of files."""
    return f"{folder.rstrip('/')}/{{{DELIVERY_TABLE}.parquet}}"


def delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries read as a checkpointed stream and landed unchanged; the landing read back."""
    ensure_session(spark)
    root = fresh_dir(spark, "delivery-stream")
    q = W.copy_stream(spark, _source(folder), f"{root}/deliveries", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.schema(W.DELIVERY_SCHEMA).parquet(f"{root}/deliveries")


def ingest(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> W.WebhookSink:
    """Run the ingestion stream over a folder's deliveries; its sink."""
    ensure_session(spark)
    root = fresh_dir(spark, "webhook-ingest")
    W.start_ingest(spark, _source(folder), root, secret).awaitTermination()
    return W.WebhookSink(spark, root)


def webhook_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw webhook orders after streaming every delivery."""
    return W.raw_webhook_orders(ingest(spark, folder))


def hourly_delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per received hour, topic and outcome, from the stream's outcome rows."""
    return W.hourly_outcomes(ingest(spark, folder))


def dedup_deliveries(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> DataFrame:
    """Authorized deliveries that are not redeliveries of an event id seen before, by a stream with keyed state."""
    root = fresh_dir(ensure_session(spark), "first-deliveries")
    first_deliveries.follow(spark, _source(folder), root, secret)
    return first_deliveries.first_deliveries(spark, root)
