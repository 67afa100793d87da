"""Webhook ingestion as a Structured Streaming query.

Each micro-batch runs the same outcome logic as the batch form, with one extra
input: the event ids the ledger recorded in earlier micro-batches. It writes,
in this order, the handled deliveries, processed orders (raw), rejects, hourly
counts and finally the new ledger rows, each into the batch's own partition. Of
forged deliveries and repeats only the counts remain. The ledger is split into
slots by a hash of the event id, and a micro-batch reads the slots of its own ids. A replayed
micro-batch (after a crash) overwrites exactly its own partitions and leaves
its own ledger partition out of the "seen" lookup, so a restart neither loses
nor repeats outcomes. The ledger never expires ids: a bounded-state
``dropDuplicatesWithinWatermark`` would let old redeliveries through again.

Curated tables do not change here; with ``webhooks`` of a warehouse as the root
folder, its next batch load merges the raw orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import webhooks
from orderstar.operators.current import latest_per_key
from orderstar.sources.deliveries import DELIVERY_SCHEMA, stream_deliveries, with_headers_filled

LEDGER_SLOTS = 64
SCHEMAS = {
    "outcomes": "seq bigint, received_at timestamp, topic string, event_id string, ledger_id string, outcome string, "
                "order_gid string, parse_error string, reason_path string, raw_text string, payload string, batch_id bigint",
    "raw_orders": "order_gid string, seq bigint, received_at timestamp, payload string, load_id bigint, batch_id bigint",
    "rejects": "seq bigint, entity string, payload string, reason string, load_id bigint, batch_id bigint",
    "hourly": "hour_start timestamp, topic string, outcome string, deliveries bigint, batch_id bigint",
    "ledger": "event_id string, topic string, shopify_gid string, hmac_valid boolean, status string, seq bigint, "
              "slot int, batch_id bigint",
}


class WebhookSink:
    """Tables written by the ingestion stream under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """One of the stream's tables; empty before its first row."""
        try:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], SCHEMAS[name])
            raise

    def write(self, df: DataFrame, name: str, batch_id: int, *partition_by: str) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id").parquet(self.path(name)))


def ledger_slot(event_id: str) -> Column:
    """The ledger partition that holds an event id."""
    return (F.crc32(F.col(event_id)) % LEDGER_SLOTS).cast("int")


def process_batch(sink: WebhookSink, deliveries: DataFrame, batch_id: int, secret: bytes) -> None:
    """Outcomes of one micro-batch, given the ledger of earlier ones, and its writes."""
    deliveries = with_headers_filled(deliveries)
    ids = deliveries.select(webhooks.ledger_id(F.col("event_id")).alias("ledger_id"))
    slots = [r[0] for r in ids.select(ledger_slot("ledger_id")).distinct().collect()]
    ledger = sink.read("ledger").filter(F.col("slot").isin(slots) & (F.col("batch_id") != batch_id))
    seen = ledger.select(F.col("event_id").alias("ledger_id"))
    out = webhooks.delivery_outcomes(deliveries, secret, seen=seen)
    payload = F.when(F.col("outcome").isin("processed", "validation_reject"), webhooks.canonical_record(out))
    judged = out.select("seq", "received_at", "topic", "event_id", "ledger_id", "outcome", "order_gid", "parse_error",
                        "reason_path", "raw_text", payload.alias("payload")).persist()  # signatures are checked once
    try:
        sink.write(webhooks.handled(judged), "outcomes", batch_id)
        sink.write(hourly_counts(judged), "hourly", batch_id)
    finally:
        judged.unpersist()

    written = sink.read("outcomes").filter(F.col("batch_id") == batch_id).drop("batch_id")
    processed = written.filter(F.col("outcome") == "processed").select(
        "order_gid", "seq", "received_at", "payload", F.lit(webhooks.WEBHOOK_LOAD_ID).cast("long").alias("load_id"))
    sink.write(processed, "raw_orders", batch_id)
    rejected = written.filter(F.col("outcome").isin("parse_reject", "validation_reject")).select(
        "seq", F.lit("orders").alias("entity"),
        F.when(F.col("outcome") == "parse_reject", F.to_json(F.struct(F.col("raw_text").alias("raw"))))
         .otherwise(F.col("payload")).alias("payload"),
        F.coalesce("parse_error", "reason_path").alias("reason"),
        F.lit(webhooks.WEBHOOK_LOAD_ID).cast("long").alias("load_id"))
    sink.write(rejected, "rejects", batch_id)
    new_ledger = webhooks.event_ledger(written).join(
        seen.withColumnRenamed("ledger_id", "event_id"), "event_id", "left_anti")
    sink.write(new_ledger.withColumn("slot", ledger_slot("event_id")).repartition("slot"), "ledger", batch_id, "slot")


def start_ingest(spark: SparkSession, source: str, root: str, secret: bytes,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingestion stream over Parquet deliveries landing under ``source``.

    The checkpoint lives under ``root``; restarting with the same ``root``
    resumes after the last committed micro-batch.
    """
    sink = WebhookSink(spark, root)
    stream = stream_deliveries(spark, source, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(sink, df, bid, secret))
              .option("checkpointLocation", sink.path("_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def raw_webhook_orders(sink: WebhookSink) -> DataFrame:
    """Raw webhook orders: per order GID the processed delivery with the greatest seq."""
    raw = sink.read("raw_orders")
    won = latest_per_key(raw, ["order_gid"], ["seq"], ["payload", "load_id"])
    return won.select("order_gid", "seq", "payload", "load_id")


def hourly_counts(outcomes: DataFrame) -> DataFrame:
    """Deliveries per received hour, topic and outcome."""
    return (outcomes.groupBy(F.date_trunc("hour", "received_at").alias("hour_start"), "topic", "outcome")
            .agg(F.count(F.lit(1)).alias("deliveries")))


def hourly_outcomes(sink: WebhookSink) -> DataFrame:
    """The hourly counts of all micro-batches added up."""
    return sink.read("hourly").groupBy("hour_start", "topic", "outcome").agg(F.sum("deliveries").alias("deliveries"))


def copy_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                max_files_per_trigger: int | None = None):
    """Land a delivery stream unchanged (headers filled) into Parquet with a checkpoint."""
    stream = stream_deliveries(spark, source, max_files_per_trigger)
    q = (stream.writeStream.format("parquet").option("path", target)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return q


__all__ = ["DELIVERY_SCHEMA"]
