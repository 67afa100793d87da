"""Staging and star-schema tables of a landing folder, as named queries.

Each function takes a session and the landing folder and returns a DataFrame;
see ``StarModel`` for how the tables derive from each other. What is put in order
is staged first: the range exchange reads its input twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.operators import facts, staging
from orderstar.plans.model import StarModel


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed header of every current order; guests have a NULL customer."""
    return StarModel(spark, folder).stg_orders


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per line item of a current order."""
    return StarModel(spark, folder).stg_order_items


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed row per current product."""
    return StarModel(spark, folder).stg_products


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed row per current customer."""
    return StarModel(spark, folder).stg_customers


def variant_skus(spark: SparkSession, folder: str) -> DataFrame:
    """SKU and price of every variant of a current product."""
    return staging.variant_skus(StarModel(spark, folder).current("products"))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar from a week before the first order to 30 days after the reporting date."""
    return StarModel(spark, folder).dim_date


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Products with dense keys in GID order."""
    return StarModel(spark, folder).dim_product


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with dense keys in GID order."""
    return StarModel(spark, folder).dim_customer


def dim_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Stock and cost of every ERP SKU."""
    return StarModel(spark, folder).dim_inventory


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order-grain fact."""
    return StarModel(spark, folder).staged("stg_orders", "stg_customers").fact_orders


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Line-grain fact with current costs and margins."""
    return StarModel(spark, folder).staged("stg_products").fact_order_items


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Wide line table following every link of the star."""
    m = StarModel(spark, folder).staged("stg_products", "stg_customers")
    return facts.star_join(m.fact_order_items, facts.keyed_orders(m.stg_orders, m.dim_customer), m.dim_product, m.dim_customer, m.dim_date)


def customer_order_seq(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's position in its customer's sequence (guests share one)."""
    m = StarModel(spark, folder)
    return facts.customer_order_seq(m.stg_orders).select("order_gid", "customer_gid", "customer_order_seq")


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """One global running total of order totals in processing order."""
    m = StarModel(spark, folder)
    return facts.running_revenue(m.stg_orders).select("order_gid", "processed_at", "running_revenue")
