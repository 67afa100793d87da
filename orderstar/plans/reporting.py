"""Reports on the star schema of a landing folder, as named queries.

Reports that show no surrogate key or running figure are built from staged
rows, so they number nothing and look nothing up that they do not show.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderstar.operators import baskets, facts, forecast, reports, staging
from orderstar.plans.model import StarModel
from orderstar.plans.warehouse import written_table
from orderstar.sources import erp

# Sales before this instant are the history of the demand forecast.
FORECAST_FROM = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per calendar month."""
    m = StarModel(spark, folder)
    return reports.revenue_by_month(facts.dated_orders(m.stg_orders), m.dim_date)


def revenue_by_currency_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and subtotal per month and currency."""
    return reports.revenue_by_currency_month(facts.dated_orders(StarModel(spark, folder).stg_orders))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue for every calendar day, zero when none."""
    m = StarModel(spark, folder)
    return reports.daily_revenue(facts.dated_orders(m.stg_orders), m.dim_date)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten product titles with the most line revenue."""
    m = StarModel(spark, folder)
    return reports.top_products(facts.priced_lines(m.stg_order_items), m.stg_products, key="product_gid")


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, order count and average order value."""
    return reports.sales_kpis(StarModel(spark, folder).stg_orders)


def new_vs_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per position in the customer's sequence."""
    return reports.new_vs_repeat(StarModel(spark, folder).stg_orders)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue by first-order month and months since."""
    m = StarModel(spark, folder)
    return reports.customer_cohorts(m.stg_orders, m.stg_customers)


def margin_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Costed lines, revenue, margin and margin ratio."""
    m = StarModel(spark, folder)
    return reports.margin_summary(m.stg_order_items, m.dim_inventory)


def margin_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Margin summary per product."""
    m = StarModel(spark, folder)
    return reports.margin_by_product(m.stg_order_items, m.dim_inventory, m.dim_product)


def on_hand_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Stock per sold product through its distinct SKUs."""
    m = StarModel(spark, folder)
    return reports.on_hand_by_product(m.stg_order_items, m.dim_inventory, m.dim_product)


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and first and last order per customer."""
    m = StarModel(spark, folder)
    return reports.customer_summary(m.stg_orders, m.dim_customer)


def guest_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Guest checkout share of orders and revenue per month."""
    return reports.guest_share_by_month(StarModel(spark, folder).stg_orders)


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct paying customers per month."""
    return reports.approx_customers_by_month(StarModel(spark, folder).stg_orders)


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 of order totals per currency."""
    return reports.order_value_percentiles(StarModel(spark, folder).stg_orders)


def approx_top_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty best-selling SKUs by units."""
    return reports.approx_top_skus(StarModel(spark, folder).stg_order_items)


def sku_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean unit price per SKU."""
    return reports.sku_avg_price(StarModel(spark, folder).stg_order_items)


def sku_cost_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated unit cost per SKU at the default cost ratio."""
    return reports.sku_cost_estimate(StarModel(spark, folder).stg_order_items)


def sku_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold against stock per SKU."""
    m = StarModel(spark, folder)
    return reports.sku_sell_through(m.stg_order_items, m.dim_inventory)


def uncosted_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Sold SKUs without an ERP cost."""
    m = StarModel(spark, folder)
    return reports.uncosted_skus(m.stg_order_items, m.dim_inventory)


def sku_margin_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly margin per SKU at today's cost and at the cost when sold, to see cost changes reach margins."""
    m = StarModel(spark, folder)
    changes = erp.as_instants(erp.read_cost_log(spark, folder))
    return reports.sku_margin_trend(staging.sold_lines(m.current("orders")), changes, m.dim_inventory)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that sell in the same order, and how much more often than by chance."""
    return baskets.bought_together(written_table(spark, "baskets", baskets.baskets(StarModel(spark, folder).current("orders"))))


def sku_demand_forecast(spark: SparkSession, folder: str, cut_off: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Units of each SKU expected in the four weeks from ``cut_off``, beside the stock on hand, to reorder in time."""
    sold = staging.sold_lines(StarModel(spark, folder).current("orders"))
    stock = forecast.stock_at(erp.as_instants(erp.read_cost_log(spark, folder)), cut_off)
    return forecast.demand_forecast(written_table(spark, "units", forecast.units_by_period(sold, cut_off)), stock)
