"""DuckDB SQL stating the staging tables, star schema and reports over the landed feeds.

Checks only: tests run these over views of the landed tables and compare the
results with the Spark queries of the same names.
"""

from __future__ import annotations

from orderstar.plans.feed_sql import current_sql, instant_sql

AS_OF = "DATE '2026-06-01'"


def _money(path: str) -> str:
    return f"CAST(payload->>'$.{path}' AS DECIMAL(12,2))"

STG_ORDERS_SQL = f"""
SELECT payload->>'$.id' AS order_gid, payload->>'$.name' AS order_name,
  {instant_sql("(payload->>'$.createdAt')")} AS created_at,
  {instant_sql("(payload->>'$.processedAt')")} AS processed_at,
  {instant_sql("(payload->>'$.updatedAt')")} AS updated_at,
  payload->>'$.currencyCode' AS currency,
  {_money('totalPriceSet.shopMoney.amount')} AS total_amount,
  {_money('subtotalPriceSet.shopMoney.amount')} AS subtotal_amount,
  payload->>'$.customer.id' AS customer_gid
FROM ({current_sql('orders')})"""

STG_ORDER_ITEMS_SQL = f"""
SELECT order_gid, e->>'$.node.id' AS line_item_gid, e->>'$.node.title' AS title,
  CAST(e->>'$.node.quantity' AS INTEGER) AS quantity, e->>'$.node.sku' AS sku,
  e->>'$.node.product.id' AS product_gid,
  CAST(e->>'$.node.originalUnitPriceSet.shopMoney.amount' AS DECIMAL(12,2)) AS unit_price
FROM (SELECT payload->>'$.id' AS order_gid,
             UNNEST(CAST(json_extract(payload, '$.lineItems.edges') AS JSON[])) AS e
      FROM ({current_sql('orders')})
      WHERE json_type(payload, '$.lineItems.edges') = 'ARRAY')"""

STG_PRODUCTS_SQL = f"""
SELECT payload->>'$.id' AS product_gid, payload->>'$.title' AS title, payload->>'$.status' AS status,
  payload->>'$.vendor' AS vendor, payload->>'$.productType' AS product_type,
  {instant_sql("(payload->>'$.createdAt')")} AS created_at,
  {instant_sql("(payload->>'$.updatedAt')")} AS updated_at
FROM ({current_sql('products')})"""

STG_CUSTOMERS_SQL = f"""
SELECT payload->>'$.id' AS customer_gid, payload->>'$.displayName' AS display_name,
  CAST(payload->>'$.numberOfOrders' AS INTEGER) AS orders_count,
  {instant_sql("(payload->>'$.createdAt')")} AS created_at,
  {instant_sql("(payload->>'$.updatedAt')")} AS updated_at
FROM ({current_sql('customers')})"""

ERP_TABLE_SQL = """
SELECT sku, unit_cost, on_hand FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC) AS rn FROM cost_changes) WHERE rn = 1"""

GUEST_SHARE_BY_MONTH_SQL = f"""
SELECT strftime(processed_at::DATE, '%Y-%m') AS year_month, count(*) AS orders,
  count(*) FILTER (WHERE customer_gid IS NULL) AS guest_orders,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
  CAST(sum(total_amount) FILTER (WHERE customer_gid IS NULL) AS DECIMAL(22,2)) AS guest_revenue
FROM ({STG_ORDERS_SQL}) GROUP BY ALL"""

SKU_SELL_THROUGH_SQL = f"""
WITH sold AS (SELECT sku, sum(quantity) AS units, count(*) AS lines FROM ({STG_ORDER_ITEMS_SQL})
              WHERE sku IS NOT NULL GROUP BY sku)
SELECT coalesce(s.sku, e.sku) AS sku, coalesce(s.units, 0)::BIGINT AS units_sold,
  coalesce(s.lines, 0)::BIGINT AS lines, e.on_hand, e.unit_cost
FROM sold s FULL OUTER JOIN ({ERP_TABLE_SQL}) e ON s.sku = e.sku"""

CUSTOMER_ORDER_SEQ_SQL = f"""
SELECT order_gid, customer_gid,
  row_number() OVER (PARTITION BY customer_gid ORDER BY processed_at, order_gid) AS customer_order_seq
FROM ({STG_ORDERS_SQL})"""

RUNNING_REVENUE_SQL = f"""
SELECT order_gid, processed_at,
  CAST(sum(total_amount) OVER (ORDER BY processed_at, order_gid
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_revenue
FROM ({STG_ORDERS_SQL})"""

DIM_INVENTORY_SQL = f"SELECT sku, on_hand, unit_cost FROM ({ERP_TABLE_SQL})"

VARIANT_SKUS_SQL = f"""
SELECT product_gid, v->>'$.node.id' AS variant_gid, v->>'$.node.sku' AS sku,
  CAST(v->>'$.node.price' AS DECIMAL(12,2)) AS price
FROM (SELECT payload->>'$.id' AS product_gid,
             UNNEST(CAST(json_extract(payload, '$.variants.edges') AS JSON[])) AS v
      FROM ({current_sql('products')})
      WHERE json_type(payload, '$.variants.edges') = 'ARRAY')"""

SKU_AVG_PRICE_SQL = f"""
SELECT sku, count(*) AS line_count,
  CAST(round(sum(unit_price)::DECIMAL(38,6) / count(unit_price), 6) AS DECIMAL(16,6)) AS avg_price
FROM ({STG_ORDER_ITEMS_SQL}) WHERE sku IS NOT NULL GROUP BY sku"""

SKU_COST_ESTIMATE_SQL = f"""
SELECT sku, CAST(CAST(sign(sum(unit_price)) * floor((abs(sum(unit_price) * 100) * 55 * 2 + count(unit_price) * 100)
                     / (count(unit_price) * 100 * 2)) AS BIGINT) / 100.0 AS DECIMAL(12,2)) AS unit_cost
FROM ({STG_ORDER_ITEMS_SQL}) WHERE sku IS NOT NULL GROUP BY sku"""
