"""Staging: current raw records flattened into typed rows.

Each function takes the current raw records (``current_records``) and reads
the payload with a fixed schema. Text is kept as is (no trimming or case
change); money text becomes ``decimal(12,2)`` with ANSI casts, which round
half away from zero and fail the rebuild on text that is not a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.timestamps import iso_instant
from orderstar.schemas import CUSTOMER_RECORD, MONEY_TYPE, ORDER_RECORD, PRODUCT_RECORD


def _records(current: DataFrame, entity: str, schema: str, *carried: str) -> DataFrame:
    rows = current.filter(F.col("entity") == entity) if "entity" in current.columns else current
    return rows.select(F.from_json("payload", schema).alias("r"), *carried)


def stg_orders(current: DataFrame, *carried: str) -> DataFrame:
    """One typed row per current order; guests have a NULL customer.

    ``carried`` names columns of the raw records to keep beside the order's own.
    """
    r = _records(current, "orders", ORDER_RECORD, *carried)
    return r.select(
        F.col("r.id").alias("order_gid"),
        F.col("r.name").alias("order_name"),
        iso_instant(F.col("r.createdAt")).alias("created_at"),
        iso_instant(F.col("r.processedAt")).alias("processed_at"),
        iso_instant(F.col("r.updatedAt")).alias("updated_at"),
        F.col("r.currencyCode").alias("currency"),
        F.col("r.totalPriceSet.shopMoney.amount").cast(MONEY_TYPE).alias("total_amount"),
        F.col("r.subtotalPriceSet.shopMoney.amount").cast(MONEY_TYPE).alias("subtotal_amount"),
        F.col("r.customer.id").alias("customer_gid"), *carried,
    )


def stg_order_items(current: DataFrame, *carried: str) -> DataFrame:
    """One typed row per line item of a current order (a lateral unnest).

    Orders whose ``lineItems`` or ``edges`` is absent, null or empty give no rows;
    the unnest is a narrow ``explode``, not a shuffle.
    """
    return sold_lines(current, *carried).drop("processed_at")


def sold_lines(current: DataFrame, *carried: str) -> DataFrame:
    """Staged line items with the time of their order, read from the same record, and its ``carried`` columns."""
    r = _records(current, "orders", ORDER_RECORD, *carried)
    lines = r.select(F.col("r.id").alias("order_gid"), F.col("r.processedAt").alias("processed"),
                     F.explode("r.lineItems.edges").alias("e"), *carried)
    n = F.col("e.node")
    return lines.select(
        "order_gid",
        n["id"].alias("line_item_gid"),
        n["title"].alias("title"),
        n["quantity"].cast("int").alias("quantity"),
        n["sku"].alias("sku"),
        n["product"]["id"].alias("product_gid"),
        n["originalUnitPriceSet"]["shopMoney"]["amount"].cast(MONEY_TYPE).alias("unit_price"),
        iso_instant(F.col("processed")).alias("processed_at"), *carried,
    )


def stg_products(current: DataFrame) -> DataFrame:
    """One typed row per current product; variants stay in raw."""
    r = _records(current, "products", PRODUCT_RECORD)
    return r.select(
        F.col("r.id").alias("product_gid"),
        F.col("r.title").alias("title"),
        F.col("r.status").alias("status"),
        F.col("r.vendor").alias("vendor"),
        F.col("r.productType").alias("product_type"),
        iso_instant(F.col("r.createdAt")).alias("created_at"),
        iso_instant(F.col("r.updatedAt")).alias("updated_at"),
    )


def stg_customers(current: DataFrame) -> DataFrame:
    """One typed row per current customer; the text order count becomes an int."""
    r = _records(current, "customers", CUSTOMER_RECORD)
    return r.select(
        F.col("r.id").alias("customer_gid"),
        F.col("r.displayName").alias("display_name"),
        F.col("r.numberOfOrders").cast("int").alias("orders_count"),
        iso_instant(F.col("r.createdAt")).alias("created_at"),
        iso_instant(F.col("r.updatedAt")).alias("updated_at"),
    )


def variant_skus(current: DataFrame) -> DataFrame:
    """SKU and price of every variant of a current product."""
    r = _records(current, "products", PRODUCT_RECORD)
    v = r.select(F.col("r.id").alias("product_gid"), F.explode("r.variants.edges").alias("e"))
    return v.select(
        "product_gid",
        F.col("e.node.id").alias("variant_gid"),
        F.col("e.node.sku").alias("sku"),
        F.col("e.node.price").cast(MONEY_TYPE).alias("price"),
    )
