"""ERP cost table: upserts by SKU, merges and estimates.

SKU text is compared exactly: case and trailing spaces make different SKUs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.current import latest_per_key


def erp_upsert(changes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Insert or replace cost and stock per SKU; the latest change time wins.

    ``changes`` has instants in ``updated_at``; ``current`` (optional) is an
    existing cost table with ``erp_updated_at``. A pulled row replaces the
    stored one whatever their times, as an upsert does.
    """
    latest = latest_per_key(changes, ["sku"], ["updated_at"], ["unit_cost", "on_hand"]).select(
        "sku", "unit_cost", "on_hand", F.col("updated_at").alias("erp_updated_at"))
    if current is None:
        return latest
    kept = current.join(latest.select("sku"), "sku", "left_anti")
    return latest.unionByName(kept.select("sku", "unit_cost", "on_hand", "erp_updated_at"))


def high_watermark_of(changes: DataFrame, old: dt.datetime | None) -> DataFrame:
    """One-row frame: the greatest of the old bookmark and the pulled change times."""
    agg = changes.agg(F.max("updated_at").alias("m"))
    old_col = F.lit(old).cast("timestamp") if old is not None else F.lit(None).cast("timestamp")
    return agg.select(F.greatest(F.col("m"), old_col).alias("bookmark"))


def cost_merge(target: DataFrame, source: DataFrame, merge_time: dt.datetime) -> DataFrame:
    """Merge cost rows into a cost table by SKU (a MERGE as a full outer join).

    Matched SKUs take the source's values, new SKUs are inserted, and both get
    ``merge_time`` as their update time even when nothing changed; SKUs only in
    the target keep their row. Both inputs hold one row per SKU with
    ``sku, unit_cost, on_hand, updated_at``.
    """
    t = target.select("sku", F.col("unit_cost").alias("t_cost"), F.col("on_hand").alias("t_hand"),
                      F.col("updated_at").alias("t_time"))
    s = source.select("sku", F.col("unit_cost").alias("s_cost"), F.col("on_hand").alias("s_hand"),
                      F.lit(True).alias("_in_source"))
    m = t.join(s, "sku", "full")
    hit = F.col("_in_source").isNotNull()
    return m.select(
        "sku",
        F.when(hit, F.col("s_cost")).otherwise(F.col("t_cost")).alias("unit_cost"),
        F.when(hit, F.col("s_hand")).otherwise(F.col("t_hand")).alias("on_hand"),
        F.when(hit, F.lit(str(merge_time)).cast(target.schema["updated_at"].dataType))
         .otherwise(F.col("t_time")).alias("updated_at"),
    )
