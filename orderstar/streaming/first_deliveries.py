"""Redelivered webhooks skipped by a stream that never forgets an event id.

For each event id the state store keeps the first delivery's ``seq``: on disk,
without expiry, and found again after a restart. A micro-batch looks up only
the ids it brings, however many were seen before. Deliveries are combined before
the shuffle, so an id that is sent over and over is no burden. Deliveries
without an id pass by the state.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.signatures import signature_matches
from orderstar.sources.deliveries import stream_deliveries

SEEN = "seq bigint, event_id string, batch_id bigint"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # many small stores would reserve space they never fill
}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]):
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def follow(spark: SparkSession, source: str, root: str, secret: bytes, max_files_per_trigger: int | None = None) -> None:
    """Take all deliveries that landed under ``source`` since the last call with the same ``root``.

    Each micro-batch writes the ids it touched with their first ``seq`` to a
    partition of its own, which a repeated micro-batch replaces.
    """
    deliveries = stream_deliveries(spark, source, max_files_per_trigger)
    authorized = deliveries.filter(signature_matches(F.col("body"), F.col("signature"), secret)).select("seq", "event_id")
    firsts = authorized.filter("event_id != ''").groupBy("event_id").agg(F.min("seq").alias("seq"))
    taken = firsts.select("seq", "event_id").unionByName(authorized.filter("event_id = ''"))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/deliveries/batch_id={number}")

    with _settings(spark, STATE_ON_DISK):
        (taken.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).foreachBatch(save).start().awaitTermination())


def first_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries that count, ``seq`` and ``event_id``: the first of each id, and all without one."""
    touched = spark.read.schema(SEEN).parquet(f"{root}/deliveries")
    return touched.select("seq", "event_id").distinct()
