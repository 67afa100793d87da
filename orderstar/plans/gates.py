"""Quality gates over the star schema of a landing folder, as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.operators import dimensions, facts, quality, staging
from orderstar.plans.model import StarModel
from orderstar.plans.rebuild import write_star
from orderstar.plans.warehouse import Warehouse, written_table
from orderstar.session import ensure_session, fresh_dir


def written_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The ten tables of a landing folder's star, written in layers, by short name."""
    ensure_session(spark)
    return quality.short_names(write_star(StarModel(spark, folder), Warehouse(spark, fresh_dir(spark, "gates")), "star"))


def fact_orders_matches_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Difference between the rows of the order fact and of the staged orders."""
    m = StarModel(spark, folder).staged("stg_orders")
    return quality.fact_orders_matches_staging(m.fact_orders, m.stg_orders)


def no_orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Line items whose order is missing from the order fact."""
    m = StarModel(spark, folder).staged("stg_orders", "stg_order_items")
    return quality.no_orphan_order_items(m.fact_order_items, m.fact_orders)


def no_duplicate_gids(spark: SparkSession, folder: str) -> DataFrame:
    """GIDs that a dimension holds more than once."""
    m = StarModel(spark, folder)
    return quality.no_duplicate_gids(m.dim_product, m.dim_customer)


def item_revenue_reconciles_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose subtotal differs from their summed line revenue."""
    m = StarModel(spark, folder).staged("stg_orders", "stg_order_items")
    return quality.item_revenue_reconciles_per_order(m.fact_orders, m.fact_order_items)


def key_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Key checks of every table, counted in one pass."""
    return quality.key_constraints(written_star(spark, folder))


def foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The four star-schema links, counted in one pass."""
    return quality.foreign_keys(written_star(spark, folder))


def gate_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order that makes a check fail, with the load that brought it, so that it can be repaired."""
    m = StarModel(spark, folder)
    current = written_table(spark, "current", m.current("orders"))
    orders = staging.stg_orders(current, "load_id")
    lines = facts.priced_lines(staging.stg_order_items(current))
    return quality.gate_offenders(orders, lines, dimensions.dim_date(orders, m.as_of))
