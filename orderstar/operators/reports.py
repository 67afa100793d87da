"""Reports on the star schema.

Aggregates combine map-side before their shuffle, and reports aggregate before
they join (a customer's orders are summed, then the small result is keyed).
Money sums are ``decimal(22,2)``; all currencies are added together unless the
report keeps currency as a key.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.calendar import year_month
from orderstar.functions.timestamps import utc_date
from orderstar.operators.exact import scaled_ratio
from orderstar.schemas import SUM_TYPE

TOP_PRODUCTS = 10
TOP_SKUS = 20
POSITIONS_PER_STEP = 100_000


def _money_sum(col):
    return F.sum(col).cast(SUM_TYPE)


def revenue_by_month(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of the order date."""
    months = F.broadcast(dim_date.select("date_key", "year_month"))
    return (fact_orders.join(months, "date_key")
            .groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum("total_amount").alias("revenue")))


def revenue_by_currency_month(fact_orders: DataFrame) -> DataFrame:
    """Orders, revenue and subtotal per month and currency (currencies never mixed)."""
    return (fact_orders.groupBy(year_month(F.col("date_key")).alias("year_month"), "currency")
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum("total_amount").alias("revenue"),
                 _money_sum("subtotal_amount").alias("subtotal")))


def daily_revenue(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders and revenue for every calendar day, zero on days without orders."""
    per_day = fact_orders.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("total_amount").alias("revenue"))
    return (dim_date.select("date_key", "day_name").join(per_day, "date_key", "left")
            .select("date_key", "day_name",
                    F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
                    F.coalesce(F.col("revenue"), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE).alias("revenue")))


def top_products(items: DataFrame, products: DataFrame, key: str = "product_key", k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` product titles with the most line revenue; equal titles merge.

    Lines are summed per product (``key`` in both inputs) before titles are
    looked up. Ties are broken by title in binary order. The top-k runs per
    partition first and only ``k`` rows per partition meet in the final merge.
    """
    per_product = items.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("line_revenue").alias("_revenue"))
    titled = (per_product.join(products.select(key, "title"), key)
              .groupBy("title").agg(_money_sum("_revenue").alias("revenue")))
    top = titled.orderBy(F.col("revenue").desc_nulls_last(), F.col("title").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("title").asc()))
    return top.select(rank.cast("int").alias("rank"), "title", "revenue")


def sales_kpis(fact_orders: DataFrame) -> DataFrame:
    """Total revenue, order count and average order value (NULL with no orders)."""
    agg = fact_orders.agg(_money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
    avg = scaled_ratio(F.col("revenue"), 2, F.col("order_count"), 1, 2, SUM_TYPE)
    return agg.select("revenue", "order_count",
                      F.when(F.col("order_count") > 0, avg).alias("avg_order_value"))


def new_vs_repeat(orders: DataFrame) -> DataFrame:
    """Order count per position in the customer's order sequence (guests are one customer).

    Position ``k`` holds one order of every customer with at least ``k`` orders,
    so customers are counted by their number of orders and no order is ranked.
    The windows see one row per distinct number of orders, at most the square
    root of twice the order count. Long runs of positions are made in steps.
    """
    sizes = (orders.groupBy("customer_gid").agg(F.count(F.lit(1)).alias("last"))
             .groupBy("last").agg(F.count(F.lit(1)).alias("customers")))
    runs = sizes.select(
        "last", (F.lag("last", 1, 0).over(Window.orderBy("last")) + 1).alias("first"),
        F.sum("customers").over(Window.orderBy(F.col("last").desc())).alias("orders"))
    steps = runs.select(
        "last", "orders", F.explode(F.sequence("first", "last", F.lit(POSITIONS_PER_STEP).cast("long"))).alias("from"))
    until = F.least(F.col("last"), F.col("from") + POSITIONS_PER_STEP - 1)
    return steps.repartition("from").select(
        F.explode(F.sequence("from", until)).alias("customer_order_seq"), "orders")


def customer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers and revenue by first-order month and months since, known customers only.

    Orders are summed per customer and month first, so the wholesale account is
    a few rows when its first month and its customer record are looked up.
    """
    day = utc_date(F.col("processed_at"))
    monthly = (orders.filter(F.col("customer_gid").isNotNull())
               .groupBy("customer_gid", (F.year(day) * 12 + F.month(day)).alias("_month"))
               .agg(F.min(day).alias("_day"), F.sum("total_amount").alias("_revenue")))
    whole = Window.partitionBy("customer_gid")
    placed = (monthly.join(customers.select("customer_gid"), "customer_gid", "left_semi")
              .select("_revenue", F.min("_day").over(whole).alias("_first_day"),
                      (F.col("_month") - F.min("_month").over(whole)).cast("int").alias("months_since")))
    return (placed.groupBy(year_month(F.col("_first_day")).alias("cohort_month"), "months_since")
            .agg(F.count(F.lit(1)).alias("customers"), _money_sum("_revenue").alias("revenue")))


def _costed(stg_items: DataFrame, dim_inventory: DataFrame, *keys: str) -> DataFrame:
    """Lines, revenue and margin per SKU (and ``keys``), for SKUs with a cost.

    A SKU has one cost, so lines are summed before the cost is looked up.
    """
    revenue = F.col("quantity") * F.col("unit_price")
    sums = (stg_items.filter(F.col("sku").isNotNull()).groupBy("sku", *keys)
            .agg(F.count(F.lit(1)).alias("_lines"), F.sum(revenue).alias("_revenue"),
                 F.sum(F.when(revenue.isNotNull(), F.col("quantity"))).alias("_units")))
    costs = dim_inventory.filter(F.col("unit_cost").isNotNull()).select("sku", "unit_cost")
    return sums.join(costs, "sku").withColumn("_margin", F.col("_revenue") - F.col("_units") * F.col("unit_cost"))


def _margin_aggs():
    return [F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("costed_lines"),
            _money_sum("_revenue").alias("revenue"), _money_sum("_margin").alias("margin")]


def _ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("margin_ratio", F.when(
        F.col("revenue") != 0, F.col("margin").cast("double") / F.col("revenue").cast("double")))


def margin_summary(stg_items: DataFrame, dim_inventory: DataFrame) -> DataFrame:
    """Costed lines, their revenue and margin, and margin as a share of that revenue."""
    return _ratio(_costed(stg_items, dim_inventory).agg(*_margin_aggs()))


def margin_by_product(stg_items: DataFrame, dim_inventory: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The margin summary per known product over its costed lines."""
    per = _costed(stg_items, dim_inventory, "product_gid").groupBy("product_gid").agg(*_margin_aggs())
    titled = per.join(dim_product.select("product_gid", "product_key", "title"), "product_gid")
    return _ratio(titled).select("product_key", "title", "costed_lines", "revenue", "margin", "margin_ratio")


def on_hand_by_product(stg_items: DataFrame, dim_inventory: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Stock per sold product through its distinct SKUs, not multiplied by sales."""
    pairs = (stg_items.filter(F.col("product_gid").isNotNull() & F.col("sku").isNotNull())
             .select("sku", "product_gid").distinct())
    per = (pairs.join(dim_inventory.select("sku", "on_hand"), "sku").groupBy("product_gid")
           .agg(F.count(F.lit(1)).alias("skus"), F.sum("on_hand").cast("long").alias("on_hand")))
    return (per.join(dim_product.select("product_gid", "product_key", "title"), "product_gid")
            .select("product_key", "title", "skus", "on_hand"))


def customer_summary(stg_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer GID: key, order count, revenue, first and last order.

    Orders are summed per customer before the dimension lookup, so the join
    sees one row per customer however many orders the wholesale account has.
    """
    per = (stg_orders.filter(F.col("customer_gid").isNotNull())
           .groupBy("customer_gid")
           .agg(F.count(F.lit(1)).alias("orders"), _money_sum("total_amount").alias("revenue"),
                F.min("processed_at").alias("first_order_at"), F.max("processed_at").alias("last_order_at")))
    keyed = per.join(dim_customer.select("customer_gid", "customer_key"), "customer_gid", "left")
    return keyed.select("customer_gid", "customer_key", "orders", "revenue", "first_order_at", "last_order_at")


def guest_share_by_month(stg_orders: DataFrame) -> DataFrame:
    """Orders and revenue per month, and the part of each from guest checkouts."""
    guest = F.col("customer_gid").isNull()
    return (stg_orders.groupBy(year_month(utc_date(F.col("processed_at"))).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(guest).alias("guest_orders"),
                 _money_sum("total_amount").alias("revenue"),
                 F.sum(F.when(guest, F.col("total_amount"))).cast(SUM_TYPE).alias("guest_revenue")))


def approx_customers_by_month(stg_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and a HyperLogLog++ estimate of distinct known customers per month."""
    return (stg_orders.groupBy(year_month(utc_date(F.col("processed_at"))).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_gid", rsd).cast("double").alias("customers_est")))


def order_value_percentiles(fact_orders: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Exact order count and approximate p50, p90, p99 of order totals per currency.

    ``percentile_approx`` keeps a bounded summary per group (size set by
    ``accuracy``), so a currency with billions of orders needs no sort.
    """
    pct = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (fact_orders.groupBy("currency").agg(F.count(F.lit(1)).alias("orders"), pct.alias("_p"))
            .select("currency", "orders", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99")))


def sku_units(stg_items: DataFrame) -> DataFrame:
    return (stg_items.filter(F.col("sku").isNotNull()).groupBy("sku")
            .agg(F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines")))


def approx_top_skus(stg_items: DataFrame, k: int = TOP_SKUS) -> DataFrame:
    """The ``k`` SKUs with the most units sold.

    Units per SKU are summed exactly: the aggregate combines map-side and is
    bounded by the number of SKUs, so a sketch would only add error.
    """
    top = sku_units(stg_items).orderBy(F.col("units").desc(), F.col("sku").asc()).limit(k)
    return top.select("sku", F.col("units").cast("double").alias("units_est"))


def sku_avg_price(stg_items: DataFrame) -> DataFrame:
    """Line count and plain mean unit price per SKU, half-up to 6 places."""
    per = stg_items.filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("unit_price").alias("_total"),
        F.count("unit_price").alias("_priced"))
    avg = scaled_ratio(F.col("_total"), 2, F.col("_priced"), 1, 6, "decimal(16,6)")
    return per.select("sku", "line_count", F.when(F.col("_priced") > 0, avg).alias("avg_price"))


def sku_cost_estimate(stg_items: DataFrame, ratio: Decimal = Decimal("0.55")) -> DataFrame:
    """Estimated unit cost per SKU: mean price times ``ratio``, rounded half up once."""
    per = stg_items.filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.sum("unit_price").alias("_total"), F.count("unit_price").alias("_priced"))
    cost = scaled_ratio(F.col("_total"), 2, F.col("_priced"), ratio, 2, "decimal(12,2)")
    return per.select("sku", F.when(F.col("_priced") > 0, cost).alias("unit_cost"))


def sku_sell_through(stg_items: DataFrame, dim_inventory: DataFrame) -> DataFrame:
    """Units sold against stock per SKU, for every SKU sold or known to the ERP."""
    sold = sku_units(stg_items)
    inv = dim_inventory.select("sku", "on_hand", "unit_cost")
    return sold.join(inv, "sku", "full").select(
        "sku", F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"), "on_hand", "unit_cost")


def uncosted_skus(stg_items: DataFrame, dim_inventory: DataFrame) -> DataFrame:
    """Sold SKUs without an ERP cost, with their lines, units and revenue."""
    per = (stg_items.filter(F.col("sku").isNotNull()).groupBy("sku")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
                _money_sum(F.col("quantity") * F.col("unit_price")).alias("revenue")))
    known = dim_inventory.select("sku", "unit_cost", F.lit(True).alias("_in_erp"))
    return (per.join(known, "sku", "left").filter(F.col("unit_cost").isNull())
            .select("sku", "lines", "units", "revenue",
                    F.coalesce(F.col("_in_erp"), F.lit(False)).alias("in_erp")))


def sku_margin_trend(sold_lines: DataFrame, cost_changes: DataFrame, dim_inventory: DataFrame) -> DataFrame:
    """Lines, units, revenue and margin per SKU and month, at today's cost and at the cost of the time of sale.

    A cost holds from its change until the SKU's next one, so each line meets at
    most one. Today's cost is one per SKU and is looked up for the sums.
    """
    until = F.lead("updated_at").over(Window.partitionBy("sku").orderBy("updated_at"))
    periods = cost_changes.dropDuplicates(["sku", "updated_at"]).select(
        "sku", F.col("unit_cost").alias("cost_then"), F.col("updated_at").alias("since"), until.alias("until"))
    sold = sold_lines.filter(F.col("sku").isNotNull())
    at_sale = ((sold["sku"] == periods["sku"]) & (F.col("processed_at") >= F.col("since"))
               & (F.col("until").isNull() | (F.col("processed_at") < F.col("until"))))
    revenue = F.col("quantity") * F.col("unit_price")
    sums = (sold.join(periods, at_sale, "left")
            .groupBy(sold["sku"], year_month(utc_date(F.col("processed_at"))).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
                 _money_sum(revenue).alias("revenue"), F.sum(F.when(revenue.isNotNull(), F.col("quantity"))).alias("_units"),
                 _money_sum(revenue - F.col("quantity") * F.col("cost_then")).alias("margin_at_sale")))
    margin = (F.col("revenue") - F.col("_units") * F.col("unit_cost")).cast(SUM_TYPE)
    return sums.join(dim_inventory.select("sku", "unit_cost"), "sku", "left").select(
        "sku", "year_month", "lines", "units", "revenue", margin.alias("margin"), "margin_at_sale")
