"""Dimensions of the star schema.

Surrogate keys are dense, start at 1 and follow the GID's binary (UTF-8 byte)
order, so ``.../10`` sorts before ``.../2``. They are recomputed by every
rebuild, so consumers must read keys from the same build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.calendar import day_abbrev, iso_weekday, year_month
from orderstar.functions.timestamps import utc_date
from orderstar.operators.ordering import ordered_index

CALENDAR_LEAD_DAYS = 7
CALENDAR_TAIL_DAYS = 30


def dim_date(stg_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per day from a week before the first order to 30 days after ``as_of``.

    With no orders the calendar starts a week before ``as_of``. ``as_of`` is an
    argument, not the clock, so rebuilds are repeatable. A first order later
    than the last day gives an empty calendar rather than an error.
    """
    as_of_col = F.lit(as_of).cast("date")
    bounds = stg_orders.agg(F.min(utc_date(F.col("processed_at"))).alias("first_day")).select(
        F.date_sub(F.coalesce(F.col("first_day"), as_of_col), CALENDAR_LEAD_DAYS).alias("lo"),
        F.date_add(as_of_col, CALENDAR_TAIL_DAYS).alias("hi"))
    days = bounds.select(F.explode(F.when(
        F.col("lo") <= F.col("hi"),
        F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY")))).alias("date_key"))
    d = F.col("date_key")
    return days.select(
        d.alias("date_key"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        year_month(d).alias("year_month"),
        iso_weekday(d).alias("day_of_week"),
        day_abbrev(d).alias("day_name"),
    )


def dim_product(stg_products: DataFrame, ranges: int | None = None) -> DataFrame:
    """Products with dense keys by GID."""
    keyed = ordered_index(stg_products, ["product_gid"], index_col="product_key", ranges=ranges)
    return keyed.select("product_key", "product_gid", "title", "vendor", "product_type", "status")


def dim_customer(stg_customers: DataFrame, ranges: int | None = None) -> DataFrame:
    """Customers with dense keys by GID."""
    keyed = ordered_index(stg_customers, ["customer_gid"], index_col="customer_key", ranges=ranges)
    return keyed.select("customer_key", "customer_gid", "display_name", "orders_count", "created_at")


def dim_inventory(erp_costs: DataFrame) -> DataFrame:
    """Stock and cost of every SKU the ERP knows, sold or not."""
    return erp_costs.select("sku", "on_hand", "unit_cost")
