"""ERP cost queries over a landing folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.timestamps import collected_instant
from orderstar.operators import costs
from orderstar.operators.current import latest_per_key
from orderstar.plans.warehouse import written_table
from orderstar.session import ensure_session
from orderstar.sources import erp
from orderstar.sources.tables import read_table

ERP_ENTITY = "erp_costs"

# DuckDB SQL stating the ERP queries' results over the landed cost log (view ``cost_changes``).
ERP_SCAN_SQL = "SELECT sku, unit_cost, on_hand, updated_at FROM cost_changes"
ERP_UPSERT_SQL = """
SELECT sku, unit_cost, on_hand, updated_at AS erp_updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC) AS rn FROM cost_changes)
WHERE rn = 1
"""
DIM_INVENTORY_SQL = f"SELECT sku, on_hand, unit_cost FROM ({ERP_UPSERT_SQL})"
COST_MERGE_SQL = """
WITH target AS (
  SELECT sku, unit_cost, on_hand, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC) AS rn
    FROM cost_changes WHERE updated_at <= TIMESTAMP '2025-07-01 02:00:00') WHERE rn = 1),
source AS (
  SELECT sku, unit_cost, on_hand FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC) AS rn
    FROM cost_changes WHERE updated_at > TIMESTAMP '2025-07-01 02:00:00') WHERE rn = 1)
SELECT coalesce(s.sku, t.sku) AS sku,
       CASE WHEN s.sku IS NOT NULL THEN s.unit_cost ELSE t.unit_cost END AS unit_cost,
       CASE WHEN s.sku IS NOT NULL THEN s.on_hand ELSE t.on_hand END AS on_hand,
       CASE WHEN s.sku IS NOT NULL THEN TIMESTAMP '2026-06-01 00:00:00' ELSE t.updated_at END AS updated_at
FROM target t FULL OUTER JOIN source s ON t.sku = s.sku
"""
# The first nightly ERP batch and the time a cost merge is stamped with.
FIRST_NIGHTLY_BATCH = dt.datetime(2025, 7, 1, 2, 0, 0)
MERGE_TIME = dt.datetime(2026, 6, 1, 0, 0, 0)


def stored_bookmark(spark: SparkSession, folder: str, entity: str) -> dt.datetime | None:
    """The stored bookmark of one entity (a single value read on the Spark driver)."""
    rows = (read_table(spark, folder, "bookmarks").filter(F.col("entity") == entity)
            .select(F.unix_micros("last_updated_at")).limit(1).collect())
    return collected_instant(rows[0][0]) if rows else None


def erp_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every ERP change row with its time as a UTC instant."""
    ensure_session(spark)
    return erp.as_instants(erp.read_cost_log(spark, folder))


def incremental_exclusive(spark: SparkSession, folder: str) -> DataFrame:
    """ERP change rows strictly after the stored erp_costs bookmark."""
    ensure_session(spark)
    log = erp.changed_after(erp.read_cost_log(spark, folder), stored_bookmark(spark, folder, ERP_ENTITY))
    return erp.as_instants(log)


def erp_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The ERP cost table built from every change row, as written."""
    ensure_session(spark)
    return written_table(spark, "erp_costs", costs.erp_upsert(erp.as_instants(erp.read_cost_log(spark, folder))))


def cost_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Changes after the first nightly batch merged into the table as of that batch, as written."""
    ensure_session(spark)
    log = erp.read_cost_log(spark, folder)
    cut = F.lit(str(FIRST_NIGHTLY_BATCH)).cast("timestamp_ntz")
    target = latest_per_key(log.filter(F.col("updated_at") <= cut), ["sku"], ["updated_at"],
                            ["unit_cost", "on_hand"])
    source = latest_per_key(log.filter(F.col("updated_at") > cut), ["sku"], ["updated_at"],
                            ["unit_cost", "on_hand"])
    return written_table(spark, "merged_costs", costs.cost_merge(target, source, MERGE_TIME))
