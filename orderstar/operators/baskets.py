"""Products that sell in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.schemas import ORDER_RECORD


def baskets(current_orders: DataFrame) -> DataFrame:
    """The distinct ``products`` of each current order, in order; empty if no line names one.

    An order's lines lie in its own record, so nothing is shuffled.
    """
    order = current_orders.select(F.from_json("payload", ORDER_RECORD).alias("r"))
    named = F.filter("r.lineItems.edges.node.product.id", lambda product: product.isNotNull())
    return order.select(F.array_sort(F.array_distinct(F.coalesce(named, F.array().cast("array<string>")))).alias("products"))


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products by the baskets that hold both, and how much more often than by chance they meet.

    ``lift`` is the number of common baskets over the number expected if the
    two sold independently. Pairs are counted before they are shuffled.
    ``baskets`` are read three times, so pass a written table.
    """
    filled = baskets.filter(F.size("products") > 0)
    sold = filled.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    later = F.expr("slice(products, at + 2, size(products))")
    pairs = (filled.select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(later).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    counted = (pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
               .join(sold.toDF("product_b", "orders_b"), "product_b"))
    everything = filled.agg(F.count("*").cast("double")).scalar()
    lift = F.col("orders_together") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
