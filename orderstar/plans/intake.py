"""Feed intake queries over a landing folder: scans, validation, bookmarks, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import intake
from orderstar.operators.current import current_records, dedup_keep_last as keep_last, latest_per_key
from orderstar.plans.model import StarModel
from orderstar.plans.warehouse import Warehouse
from orderstar.session import ensure_session, fresh_dir
from orderstar.sources.feeds import read_feeds, scan_records
from orderstar.sources.tables import read_table


def jsonl_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line of the three feeds with id and update time as columns."""
    ensure_session(spark)
    return scan_records(read_feeds(spark, folder)).select(
        "entity", "record_no", "load_id", "extracted_at", "gid", "updated_at", "payload")


def _validate(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    return StarModel(spark, folder).judged(entity).select("record_no", "gid", "valid", "reason_path")


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and first failing field of every order line."""
    return _validate(spark, folder, "orders")


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and first failing field of every product line."""
    return _validate(spark, folder, "products")


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and first failing field of every customer line."""
    return _validate(spark, folder, "customers")


def route_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines of all feeds with the first failing field."""
    return intake.rejects(StarModel(spark, folder).validated)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects per entity, load and failing field."""
    return intake.reject_summary(StarModel(spark, folder).validated)


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """The kept line per entity, load and GID."""
    return keep_last(StarModel(spark, folder).validated)


def high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate bookmark per entity and load."""
    return intake.high_watermark(StarModel(spark, folder).validated)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted, rejected, loaded and duplicate counts per load and entity."""
    return intake.load_counts(StarModel(spark, folder).validated)


def change_order(spark: SparkSession, folder: str) -> DataFrame:
    """Current records ranked by update time per entity."""
    return intake.change_order(current_records(StarModel(spark, folder).validated))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines older than a change already loaded by an earlier load."""
    return intake.late_records(StarModel(spark, folder).validated)


def read_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bookmarks as (entity, bookmark)."""
    return read_table(spark, folder, "bookmarks").select(
        "entity", F.col("last_updated_at").alias("bookmark"))


def incremental_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines at or after their entity's stored bookmark."""
    ensure_session(spark)
    lines = scan_records(read_feeds(spark, folder))
    return intake.incremental_inclusive(lines, read_bookmarks(spark, folder)).select(
        "entity", "record_no", "load_id")


def raw_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The raw tables after applying every load in turn: last valid record per GID.

    Each load's last valid record per GID is written once, and the loads are
    committed one by one: readers see a load with all its entities or not at all.
    """
    wh = Warehouse(ensure_session(spark), fresh_dir(spark, "raw-upsert"))
    judged = StarModel(spark, folder).validated
    kept = latest_per_key(judged, ["entity", "load_id", "gid"], ["valid", "record_no"], ["extracted_at", "updated_at", "payload"])
    version, load_ids = wh.stage_raw(kept.filter("valid"))
    for load_id in load_ids:
        wh.commit_raw(version, [load_id])
    current = latest_per_key(wh.raw_records(), ["entity", "gid"], ["load_id", "record_no"], ["extracted_at", "payload"])
    return current.select("entity", F.col("gid").alias("shopify_gid"), "payload", "load_id", "extracted_at")
