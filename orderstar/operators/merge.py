"""One keyed raw order table fed by batch loads and webhooks.

Each write carries the time it was made; per order GID the latest write wins.
At equal times a batch write counts as earlier than a webhook write, then
arrival (``record_no`` or ``seq``) decides. The load id never orders writes:
webhook rows carry load id 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.current import latest_per_key


def batch_writes(judged_orders: DataFrame) -> DataFrame:
    """Every valid order line, written at its load's extraction time."""
    return judged_orders.filter(F.col("valid")).select(
        F.col("gid").alias("order_gid"), F.lit("batch").alias("source"), "load_id",
        F.col("extracted_at").alias("written_at"), F.col("record_no").alias("arrival"),
        "payload", F.col("updated_at").alias("record_updated_at"))


def webhook_writes(processed: DataFrame) -> DataFrame:
    """Every processed delivery's normalized order, written when it was received."""
    return processed.select(
        "order_gid", F.lit("webhook").alias("source"), "load_id",
        F.col("received_at").alias("written_at"), F.col("seq").alias("arrival"),
        "payload", F.col("updated_at_ts").alias("record_updated_at"))


def merge_feeds(batch: DataFrame, webhook: DataFrame) -> DataFrame:
    """The winning write per order GID (a union, then a map-side-combined max)."""
    writes = batch.unionByName(webhook).withColumn(
        "_source_rank", F.when(F.col("source") == "batch", F.lit(0)).otherwise(F.lit(1)))
    won = latest_per_key(writes, ["order_gid"], ["written_at", "_source_rank", "arrival"],
                         ["source", "load_id", "payload", "record_updated_at"])
    return won.drop("_source_rank")


def current_writes(batch: DataFrame, webhook: DataFrame) -> DataFrame:
    """The record that counts per entity and GID: the last of the batch loads, or the last webhook if written later.

    Among batch records the load decides before the arrival. Both winners come
    from one aggregate, so a payload is shuffled once.
    """
    # "batch" sorts before "webhook": at equal times the webhook counts as the later write.
    write = F.struct("written_at", "source", "arrival", "load_id", "payload")
    order = {"batch": F.struct("load_id", "arrival"), "webhook": F.struct("written_at", "arrival")}
    last = [F.max_by(write, F.when(F.col("source") == source, by)).alias(source) for source, by in order.items()]
    won = batch.unionByName(webhook).groupBy("entity", "gid").agg(*last).select("entity", "gid", F.greatest(*order).alias("w"))
    return won.select("entity", "gid", "w.load_id", "w.payload", "w.source")


def changed_writes(added: DataFrame, earlier: DataFrame, webhook: DataFrame) -> DataFrame:
    """The records that count by a batch write of ``added`` or by a webhook; all others count as after the ``earlier`` loads.

    Each load of ``added`` comes after all ``earlier`` ones. Those take part without
    their payload, and only for orders with a webhook, to tell which of the two is later.
    """
    met = earlier.join(webhook, ["entity", "gid"], "left_semi").withColumn("payload", F.lit(None).cast("string"))
    return current_writes(added.unionByName(met), webhook).filter(F.col("payload").isNotNull())


def stale_webhook_overwrites(winners: DataFrame, batch: DataFrame) -> DataFrame:
    """Orders last written by a webhook older than the newest batch record of the same GID."""
    newest = batch.groupBy("order_gid").agg(F.max("record_updated_at").alias("batch_updated_at"))
    hooks = winners.filter(F.col("source") == "webhook")
    return (hooks.join(newest, "order_gid")
            .filter(F.col("record_updated_at") < F.col("batch_updated_at"))
            .select("order_gid", F.col("arrival").alias("webhook_seq"),
                    F.col("record_updated_at").alias("webhook_updated_at"), "batch_updated_at"))
