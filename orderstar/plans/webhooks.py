"""Webhook queries over a landing folder's deliveries (batch form).

The shared secret signs every delivery; it is an argument of each function,
defaulting to the secret of the landed deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.signatures import signature_matches
from orderstar.operators import facts, merge, staging, webhooks
from orderstar.plans.model import StarModel
from orderstar.plans.warehouse import written_table
from orderstar.session import ensure_session
from orderstar.sources.deliveries import read_deliveries

# Shared secret the landed deliveries are signed with.
DEFAULT_SECRET = b"wh-secret-5f2e9c1d"


def outcomes(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> DataFrame:
    ensure_session(spark)
    return webhooks.delivery_outcomes(read_deliveries(spark, folder), secret)


def judged(spark: SparkSession, folder: str, secret: bytes, *columns: str) -> DataFrame:
    """The named columns of the outcomes, written once and read back.

    Filters on an outcome then read a column. On unwritten rows Spark would put the
    whole parse into the filter, once for each place that uses a parsed value.
    """
    return written_table(spark, "judged_deliveries", outcomes(spark, folder, secret).select(*columns))


def verify_signature(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> DataFrame:
    """Whether each delivery's signature is the HMAC of its exact body."""
    ensure_session(spark)
    d = read_deliveries(spark, folder)
    return d.select("seq", signature_matches(F.col("body"), F.col("signature"), secret).alias("valid"))


def delivery_outcomes(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> DataFrame:
    """The one outcome of every delivery."""
    return outcomes(spark, folder, secret).select("seq", "event_id", "outcome")


def parse_rejects(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> DataFrame:
    """Authorized new deliveries whose body is not an order-shaped JSON object, as written."""
    return written_table(spark, "parse_rejects", webhooks.parse_rejects(
        judged(spark, folder, secret, "seq", "raw_text", "parse_error", "outcome")))


def webhook_rejects(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> DataFrame:
    """All rejected deliveries, parse and validation."""
    return webhooks.webhook_rejects(judged(spark, folder, secret, "seq", "order_gid", "reason_path", "outcome"))


def normalize_order(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical order fields of every delivery whose body parses, signature ignored."""
    ensure_session(spark)
    n = webhooks.normalize_orders(webhooks.parse_deliveries(read_deliveries(spark, folder)))
    return n.filter(F.col("parse_error").isNull()).select(
        "seq", "order_gid", "order_name", "created_at", "processed_at", "updated_at", "currency",
        "total_amount", "subtotal_amount", "customer_gid", "line_count")


def normalize_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical line nodes of every parsed delivery, in order."""
    ensure_session(spark)
    n = webhooks.normalize_orders(webhooks.parse_deliveries(read_deliveries(spark, folder)))
    lines = n.filter(F.col("parse_error").isNull()).select("seq", F.posexplode("line_nodes").alias("position", "n"))
    return lines.select(
        "seq", F.col("position").cast("int").alias("position"), F.col("n.id").alias("line_item_gid"),
        F.col("n.title").alias("title"), F.col("n.quantity").alias("quantity"), F.col("n.sku").alias("sku"),
        F.col("n.originalUnitPriceSet.shopMoney.amount").alias("unit_price"),
        F.col("n.product.id").alias("product_gid"))


def event_ledger(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> DataFrame:
    """The event ledger after all deliveries: first handled delivery per event id, as written."""
    return written_table(spark, "event_ledger", webhooks.event_ledger(
        judged(spark, folder, secret, "ledger_id", "seq", "topic", "order_gid", "outcome")))


def _writes(spark: SparkSession, folder: str, secret: bytes):
    m = StarModel(spark, folder)
    batch = merge.batch_writes(written_table(spark, "judged_orders", m.judged("orders")))
    hooks = merge.webhook_writes(webhooks.processed_orders(judged(
        spark, folder, secret, "seq", "received_at", "outcome", *webhooks.ORDER_FIELDS)))
    return m, batch, hooks


def merge_feeds(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> DataFrame:
    """The winning write per order GID across batch loads and webhooks."""
    _, batch, hooks = _writes(spark, folder, secret)
    return merge.merge_feeds(batch, hooks).select("order_gid", "source", "load_id", "written_at", "arrival")


def stale_webhook_overwrites(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> DataFrame:
    """Orders whose winning webhook write is older than a batch record already loaded."""
    _, batch, hooks = _writes(spark, folder, secret)
    return merge.stale_webhook_overwrites(merge.merge_feeds(batch, hooks), batch)


def webhook_to_star(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> DataFrame:
    """The order fact rebuilt over raw orders merged from the batch feed and webhooks."""
    m, batch, hooks = _writes(spark, folder, secret)
    won = merge.merge_feeds(batch, hooks)
    current = won.select(F.lit("orders").alias("entity"), F.col("order_gid").alias("gid"), "payload")
    stg = staging.stg_orders(written_table(spark, "raw_orders", current))
    return facts.fact_orders(stg, m.dim_customer)


def webhook_latency(spark: SparkSession, folder: str, secret: bytes = DEFAULT_SECRET) -> DataFrame:
    """Hours between an order's change and its webhook per topic and month, to see how late raw orders are."""
    delivered = judged(spark, folder, secret, "topic", "received_at", "updated_at", "outcome")
    return webhooks.delay_summary(webhooks.arrival_delays(delivered))
