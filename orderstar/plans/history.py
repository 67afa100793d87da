"""Named queries on how the raw state came about: restated revenue, rejects, gaps and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import history, payloads, staging
from orderstar.operators.current import current_records, latest_per_key
from orderstar.plans import jobs
from orderstar.plans.model import StarModel
from orderstar.plans.warehouse import Warehouse, written_table
from orderstar.session import ensure_session, fresh_dir

NAMED_DIFFERENCES = 20


class RecoveryFailed(Exception):
    """The archive does not give back the raw tables."""


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each month as reported after each load, to explain why a past month moved."""
    model = StarModel(spark, folder)
    orders = staging.stg_orders(history.load_versions(model.judged("orders")), "load_id")
    return history.revenue_restatements(orders, model.feed("orders"))


def write_line_changes(changes: DataFrame, path: str) -> None:
    """Write each load's changes as a batch of its own; a repeated run replaces the batches it wrote."""
    (changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(path))


def order_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each load added to, changed in or removed from the sold order lines, for copies kept elsewhere."""
    changes = history.order_line_changes(history.load_versions(StarModel(spark, folder).judged("orders")))
    path = f"{fresh_dir(spark, 'line-changes')}/order_lines"
    write_line_changes(changes, path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def payload_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields the records of each load carry, and of which type, to notice when the shop's API changes."""
    counts = payloads.field_counts(StarModel(spark, folder).feeds)
    return payloads.payload_drift(written_table(spark, "field_counts", counts))


def reject_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a valid copy of each rejected line arrived later, to see which rejects still need work."""
    judged = StarModel(spark, folder).validated.select("entity", "gid", "load_id", "record_no", "reason_path", "valid")
    return history.reject_resolution(written_table(spark, "judged", judged))


def incremental_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Records that incremental loads missed and a full reload would bring."""
    raw = jobs.replay_warehouse(spark, folder).raw_records()
    kept = latest_per_key(raw, ["entity", "gid"], ["load_id", "record_no"], ["updated_at", "payload"])
    return history.raw_gaps(kept, current_records(StarModel(spark, folder).validated))


def raw_state_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The raw tables rebuilt from the JSON-line archive alone, checked against the original ones.

    Raises ``RecoveryFailed``, which names some of the ids, when the two differ.
    """
    wh = Warehouse(ensure_session(spark), fresh_dir(spark, "recovery"))
    archived = spark.read.text(jobs.write_archive(spark, folder, wh.path("archive"))).select(
        "entity", F.get_json_object("value", "$.id").alias("gid"), F.col("load_id").cast("bigint").alias("load_id"),
        F.col("load_date").cast("date").alias("load_date"), F.col("value").alias("payload"))
    restored = written_table(spark, "restored", latest_per_key(archived, ["entity", "gid"], ["load_id"]))
    differing = history.raw_differences(restored, current_records(StarModel(spark, folder).validated))
    examples = [f"{r['entity']} {r['gid']}" for r in differing.limit(NAMED_DIFFERENCES).collect()]
    if examples:
        raise RecoveryFailed("archive and raw tables differ, as in " + ", ".join(examples))
    return restored.select("entity", "gid", "load_id", "load_date", "payload")
