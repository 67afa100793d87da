"""Facts of the star schema and the wide line table that follows its links.

Lookups into dimensions are plain left joins: unmatched rows keep a NULL key.
Adaptive execution turns them into broadcast joins when the dimension's
measured size allows and splits the partition of a hot key (the wholesale
customer) otherwise. Rows without a key are dealt to all partitions. Rebuilds,
which read written rows, find the hot keys first and deal their rows out, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.timestamps import utc_date
from orderstar.operators.ordering import PLACE, in_order, numbered, ordered_index, running_sum
from orderstar.schemas import MONEY_TYPE, SUM_TYPE

ORDER_SEQUENCE = ["processed_at", "order_gid"]
#: Rows of one key beyond this part of a task's share are dealt out.
PARTS_PER_TASK = 4
#: Keys with fewer rows than this are never dealt out.
HOT_ROWS = 10_000


def customer_order_seq(stg_orders: DataFrame, ranges: int | None = None) -> DataFrame:
    """``customer_order_seq``: 1, 2, ... per customer GID by (processed_at, order_gid).

    All guest orders (NULL customer) share one sequence; a hot customer is
    spread over several ranges of time instead of one task.
    """
    return ordered_index(stg_orders, ORDER_SEQUENCE, ["customer_gid"], "customer_order_seq", ranges)


def running_revenue(stg_orders: DataFrame, ranges: int | None = None) -> DataFrame:
    """``running_revenue``: cumulative ``total_amount`` over all orders in sequence order."""
    out = running_sum(in_order(stg_orders, ORDER_SEQUENCE, ranges), "total_amount", "running_revenue").drop(PLACE)
    return out.withColumn("running_revenue", F.col("running_revenue").cast(SUM_TYPE))


def dated_orders(stg_orders: DataFrame) -> DataFrame:
    """Staged orders with their UTC date: all that reports without keys or sequences need."""
    return stg_orders.withColumn("date_key", utc_date(F.col("processed_at")))


def priced_lines(stg_items: DataFrame) -> DataFrame:
    """Staged lines with their revenue, without product keys or costs."""
    return stg_items.withColumn("line_revenue", (F.col("quantity") * F.col("unit_price")).cast(MONEY_TYPE))


def hot_keys(rows: DataFrame, key: str, least: int = HOT_ROWS) -> DataFrame:
    """Values of ``key`` with an outsized share of the rows, and over how many ``parts`` to deal each.

    A part holds at most a fraction of what a shuffle task gets on average, so
    there are at most ``PARTS_PER_TASK`` hot keys for each task: few enough to
    broadcast whatever the data. ``rows`` are read twice.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.greatest(F.ceil(rows.agg(F.count("*")).scalar() / (tasks * PARTS_PER_TASK)), F.lit(least))
    counts = rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("hot_key")).agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") > share).select("hot_key", F.ceil(F.col("n") / share).cast("int").alias("parts"))


def lookup(rows: DataFrame, table: DataFrame, key: str, *row_id: str, hot: DataFrame | None = None) -> DataFrame:
    """``rows`` with the other columns of ``table`` at the same ``key``, NULL where there is none.

    A NULL key matches nothing; a hash of ``row_id`` stands in for it, so that
    such rows do not all meet in one task. Rows of ``hot`` keys (see
    ``hot_keys``) are dealt over parts, each of which meets its own copy of the table's row.
    """
    stand_in = F.xxhash64(*row_id).cast(rows.schema[key].dataType)
    met = (F.coalesce(F.col(key), stand_in) == F.col("_key")) & F.col(key).isNotNull()
    table = table.withColumnRenamed(key, "_key")
    if hot is not None:
        part = F.coalesce(F.pmod(F.xxhash64(*row_id), F.col("parts")), F.lit(0)).cast("int")
        rows = rows.join(F.broadcast(hot), F.col(key) == F.col("hot_key"), "left").withColumn("_part", part).drop("hot_key", "parts")
        every_part = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
        table = table.join(F.broadcast(hot), F.col("_key") == F.col("hot_key"), "left").withColumn("_copy", every_part).drop("hot_key", "parts")
        met = met & (F.col("_part") == F.col("_copy"))
    return rows.join(table, met, "left").drop("_key", "_part", "_copy")


def keyed_orders(stg_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Staged orders with their UTC date and customer key, without sequences or sums."""
    return lookup(dated_orders(stg_orders), dim_customer.select("customer_gid", "customer_key"), "customer_gid", "order_gid")


def fact_orders(stg_orders: DataFrame, dim_customer: DataFrame, ranges: int | None = None) -> DataFrame:
    """Order-grain fact with customer key, date key, sequence and running revenue.

    The orders are put in order once, for both. Customer keys come with each
    customer's numbering, which no hot customer can burden.
    """
    placed = in_order(stg_orders.drop("created_at", "updated_at"), ORDER_SEQUENCE, ranges)
    ran = running_sum(placed, "total_amount", "running_revenue")
    keys = dim_customer.select("customer_gid", "customer_key")
    return dated_orders(numbered(placed, "customer_order_seq", ["customer_gid"], rows=ran, groups=keys)).select(
        "order_gid", "order_name", "processed_at", "date_key", "customer_key", "currency", "subtotal_amount", "total_amount",
        "customer_order_seq", F.col("running_revenue").cast(SUM_TYPE).alias("running_revenue"))


def line_measures(quantity, unit_price, unit_cost):
    """Revenue, cost and margin of a line, each ``decimal(12,2)``; NULL cost without a unit cost."""
    revenue = quantity * unit_price
    cost = quantity * unit_cost
    return (revenue.cast(MONEY_TYPE), cost.cast(MONEY_TYPE), (revenue - cost).cast(MONEY_TYPE))


def fact_order_items(stg_items: DataFrame, dim_product: DataFrame, dim_inventory: DataFrame, written: bool = False) -> DataFrame:
    """Line-grain fact: product key, current ERP cost by exact SKU, line measures.

    A NULL SKU or product never matches; cost is today's, not the one at order time.
    Hot products and SKUs are looked for if ``stg_items`` are a ``written`` table.
    """
    products = dim_product.select("product_gid", "product_key")
    costs = dim_inventory.select("sku", "unit_cost")
    line = ("order_gid", "line_item_gid")
    hot = {key: hot_keys(stg_items, key) if written else None for key in ("product_gid", "sku")}
    joined = lookup(lookup(stg_items, products, "product_gid", *line, hot=hot["product_gid"]), costs, "sku", *line, hot=hot["sku"])
    revenue, cost, margin = line_measures(F.col("quantity"), F.col("unit_price"), F.col("unit_cost"))
    return joined.select(
        "line_item_gid", "order_gid", "product_key", "title", "sku", "quantity", "unit_price",
        revenue.alias("line_revenue"), "unit_cost", cost.alias("line_cost"), margin.alias("line_margin"),
    )


def star_join(items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame,
              dates: DataFrame) -> DataFrame:
    """One row per line item with its order, product, customer and date attributes.

    Every link is a left join, so a missing link leaves NULLs and never drops
    the line. Of the orders only date and customer key are needed. The calendar
    is bounded by its date span and is broadcast.
    """
    o = orders.select("order_gid", "date_key", "customer_key")
    p = products.select("product_key", F.col("title").alias("product_title"))
    c = customers.select("customer_key", "display_name")
    d = dates.select("date_key", "year_month")
    line = ("order_gid", "line_item_gid")
    ordered = items.join(o, "order_gid", "left")
    wide = (lookup(lookup(ordered, p, "product_key", *line), c, "customer_key", *line)
            .join(F.broadcast(d), "date_key", "left"))
    return wide.select("order_gid", "line_item_gid", "date_key", "year_month", "customer_key",
                       "display_name", "product_key", "product_title", "quantity", "line_revenue",
                       "line_margin")
