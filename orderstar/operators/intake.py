"""Operators on judged feed lines: bookmarks, counts, rejects and change order.

Judged lines come from ``validate_records``: the feed columns plus ``gid``,
``updated_at``, ``reason_path`` and ``valid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.ordering import ordered_index
from orderstar.sources.feeds import ENTITIES, LOAD_ORDER


def bookmark_frame(spark, bookmarks: dict) -> DataFrame:
    """A small (entity, bookmark) frame from a dict of instants or None."""
    rows = [(e, b) for e, b in bookmarks.items()]
    return spark.createDataFrame(rows, "entity string, bookmark timestamp")


def incremental_inclusive(lines: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Lines changed at or after their entity's bookmark.

    ``bookmarks`` has one row per entity (``entity``, ``bookmark``; NULL or a
    missing row means no bookmark). Lines whose update time is missing or
    unreadable, or that are not JSON objects, pass through so that validation
    sees them. The bookmark table holds one row per entity and is broadcast.
    """
    bm = F.broadcast(bookmarks.select("entity", F.col("bookmark").alias("_bookmark")))
    kept = lines.join(bm, "entity", "left").filter(
        F.col("_bookmark").isNull() | F.col("updated_at").isNull() | (F.col("updated_at") >= F.col("_bookmark")))
    return kept.drop("_bookmark")


def high_watermark(judged: DataFrame) -> DataFrame:
    """Greatest update time per entity and load over valid lines (before dedup)."""
    marks = (judged.groupBy("entity", "load_id")
             .agg(F.max(F.when(F.col("valid"), F.col("updated_at"))).alias("high_watermark")))
    return marks.filter(F.col("high_watermark").isNotNull())


def entity_counts(judged: DataFrame, keys=("entity",)) -> DataFrame:
    """Extracted, rejected and loaded (distinct valid ids) counts per key."""
    return judged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count_if(~F.col("valid")).alias("rows_rejected"),
        F.count_distinct(F.when(F.col("valid"), F.col("gid"))).alias("rows_loaded"),
        F.max(F.when(F.col("valid"), F.col("updated_at"))).alias("max_valid_updated_at"))


def load_counts(judged: DataFrame) -> DataFrame:
    """Counts per load and entity plus a 'total' row per load; the gap is duplicates."""
    per = entity_counts(judged, ("load_id", "entity")).drop("max_valid_updated_at")
    total = per.groupBy("load_id").agg(
        F.lit("total").alias("entity"),
        *[F.sum(c).cast("long").alias(c) for c in ("rows_extracted", "rows_rejected", "rows_loaded")])
    both = per.unionByName(total)
    return both.withColumn(
        "duplicates", F.col("rows_extracted") - F.col("rows_rejected") - F.col("rows_loaded"))


def change_order(current: DataFrame, ranges: int | None = None) -> DataFrame:
    """Current records as a change list: rank 1, 2, ... by update time, then GID, per entity."""
    ranked = ordered_index(current.select("entity", "gid", "updated_at"), ["updated_at", "gid"],
                           group_cols=["entity"], index_col="change_rank", ranges=ranges)
    return ranked.select("entity", "gid", "updated_at", "change_rank")


def late_records(judged: DataFrame) -> DataFrame:
    """Valid lines older than the newest valid change of an earlier load of the same feed.

    The newest change per load is aggregated first; its running maximum over
    earlier loads is a window over that small per-load table.
    """
    valid = judged.filter(F.col("valid"))
    per_load = valid.groupBy("entity", "load_id").agg(F.max("updated_at").alias("_m"))
    before = Window.partitionBy("entity").orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_load.select("entity", "load_id", F.max("_m").over(before).alias("prior_max"))
    return (valid.join(prior, ["entity", "load_id"])
            .filter(F.col("updated_at") < F.col("prior_max"))
            .select("entity", "record_no", "load_id", "gid", "updated_at", "prior_max"))


def rejects(judged: DataFrame) -> DataFrame:
    """Invalid lines with their first failing field; repeats each give a row."""
    return judged.filter(~F.col("valid")).select(
        "entity", "record_no", "load_id", "payload", "reason_path")


def reject_summary(judged: DataFrame) -> DataFrame:
    """Rejected lines per entity, load and failing field."""
    return (judged.filter(~F.col("valid")).groupBy("entity", "load_id", "reason_path")
            .agg(F.count(F.lit(1)).alias("rejects")))


def entity_load_rank(entity_col="entity"):
    """Position of an entity in a run's load order (products, customers, orders)."""
    expr = F.lit(len(LOAD_ORDER))
    for i, e in reversed(list(enumerate(LOAD_ORDER))):
        expr = F.when(F.col(entity_col) == e, F.lit(i)).otherwise(expr)
    return expr


def number_rejects(reject_rows: DataFrame, start: int = 0, ranges: int | None = None) -> DataFrame:
    """Dead-letter rows with ``reject_id`` = start + 1, 2, ... in (load, entity order, record_no)."""
    ranked = reject_rows.withColumn("_erank", entity_load_rank())
    numbered = ordered_index(ranked, ["load_id", "_erank", "record_no"], index_col="_rid", ranges=ranges)
    return numbered.select((F.col("_rid") + F.lit(start)).cast("long").alias("reject_id"),
                           "entity", "payload", "reason_path", "load_id")


__all__ = ["ENTITIES"]
