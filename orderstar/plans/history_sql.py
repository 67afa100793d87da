"""DuckDB SQL stating, state by state and line by line, what the history, gate and margin queries return."""

from __future__ import annotations

from orderstar.plans.feed_sql import ALL_JUDGED_SQL, current_sql, instant_sql, judged_sql
from orderstar.plans.star_sql import AS_OF, STG_ORDER_ITEMS_SQL, STG_ORDERS_SQL

REVENUE_RESTATEMENTS_SQL = f"""
WITH valid AS (SELECT * FROM ({judged_sql('orders')}) WHERE reason_path IS NULL),
loads AS (SELECT DISTINCT load_id FROM order_feed),
states AS (
  SELECT l.load_id, v.payload,
    row_number() OVER (PARTITION BY l.load_id, v.gid ORDER BY v.load_id DESC, v.record_no DESC) AS age
  FROM loads l JOIN valid v ON v.load_id <= l.load_id),
months AS (
  SELECT load_id, strftime({instant_sql("(payload->>'$.processedAt')")}, '%Y-%m') AS year_month,
    count(*) AS orders, sum(CAST(payload->>'$.totalPriceSet.shopMoney.amount' AS DECIMAL(12,2))) AS revenue
  FROM states WHERE age = 1 GROUP BY ALL),
grid AS (
  SELECT l.load_id, m.year_month, coalesce(s.orders, 0) AS orders, coalesce(s.revenue, 0) AS revenue,
    lag(coalesce(s.orders, 0), 1, 0) OVER past AS orders_before, lag(coalesce(s.revenue, 0), 1, 0) OVER past AS before
  FROM loads l CROSS JOIN (SELECT DISTINCT year_month FROM months) m
  LEFT JOIN months s ON s.load_id = l.load_id AND s.year_month = m.year_month
  WINDOW past AS (PARTITION BY m.year_month ORDER BY l.load_id))
SELECT load_id, year_month, orders, CAST(revenue AS DECIMAL(22,2)) AS revenue,
  CAST(revenue - before AS DECIMAL(22,2)) AS change
FROM grid WHERE orders > 0 OR orders_before > 0"""

REJECT_RESOLUTION_SQL = f"""
WITH lines AS (SELECT * FROM ({ALL_JUDGED_SQL})),
answers AS (
  SELECT r.entity, r.record_no, r.load_id, r.gid, r.reason_path, count(v.record_no) AS held,
    arg_min(v.record_no, (v.load_id, v.record_no)) FILTER (WHERE (v.load_id, v.record_no) > (r.load_id, r.record_no))
      AS replaced_by
  FROM (SELECT * FROM lines WHERE reason_path IS NOT NULL) r
  LEFT JOIN (SELECT * FROM lines WHERE reason_path IS NULL) v ON v.entity = r.entity AND v.gid = r.gid
  GROUP BY ALL)
SELECT entity, record_no, load_id, gid, reason_path,
  CASE WHEN gid IS NULL THEN 'unknown' WHEN replaced_by IS NOT NULL THEN 'replaced'
       WHEN held > 0 THEN 'outdated' ELSE 'missing' END AS resolution, replaced_by
FROM answers"""

GATE_OFFENDERS_SQL = f"""
WITH orders AS (
  SELECT o.*, c.load_id FROM ({STG_ORDERS_SQL}) o JOIN ({current_sql('orders')}) c ON c.gid = o.order_gid),
items AS (SELECT * FROM ({STG_ORDER_ITEMS_SQL})),
totals AS (SELECT order_gid, sum(quantity * unit_price) AS total FROM items GROUP BY order_gid)
SELECT 'item_revenue_reconciles_per_order' AS check_name, order_gid, order_name, load_id,
  CAST(subtotal_amount - total AS DECIMAL(22,2)) AS difference
FROM orders JOIN totals USING (order_gid) WHERE abs(subtotal_amount - total) > 0.01
UNION ALL
SELECT 'key_constraints', order_gid, order_name, load_id, NULL FROM orders
WHERE order_gid IN (SELECT order_gid FROM items WHERE line_item_gid IS NULL OR line_item_gid IN (
  SELECT line_item_gid FROM items GROUP BY line_item_gid HAVING count(*) > 1))
UNION ALL
SELECT 'foreign_keys', order_gid, order_name, load_id, NULL FROM orders
WHERE CAST(processed_at AS DATE) > {AS_OF} + 30"""

SKU_MARGIN_TREND_SQL = f"""
WITH sold AS (
  SELECT i.*, o.processed_at, i.quantity * i.unit_price AS revenue
  FROM ({STG_ORDER_ITEMS_SQL}) i JOIN ({STG_ORDERS_SQL}) o USING (order_gid) WHERE i.sku IS NOT NULL),
costed AS (
  SELECT s.*, (SELECT max_by(struct_pack(c := unit_cost), updated_at).c FROM cost_changes WHERE sku = s.sku) AS cost_now,
    (SELECT max_by(struct_pack(c := unit_cost), updated_at).c FROM cost_changes
     WHERE sku = s.sku AND updated_at <= s.processed_at) AS cost_then
  FROM sold s)
SELECT sku, strftime(processed_at, '%Y-%m') AS year_month, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue,
  CAST(sum(revenue - quantity * cost_now) AS DECIMAL(22,2)) AS margin,
  CAST(sum(revenue - quantity * cost_then) AS DECIMAL(22,2)) AS margin_at_sale
FROM costed GROUP BY ALL"""

ORDER_LINE_CHANGES_SQL = f"""
WITH valid AS (SELECT * FROM ({judged_sql('orders')}) WHERE reason_path IS NULL),
loads AS (SELECT load_id, lead(load_id) OVER (ORDER BY load_id) AS next_load FROM (SELECT DISTINCT load_id FROM order_feed)),
states AS (
  SELECT l.load_id, l.next_load, v.payload,
    row_number() OVER (PARTITION BY l.load_id, v.gid ORDER BY v.load_id DESC, v.record_no DESC) AS age
  FROM loads l JOIN valid v ON v.load_id <= l.load_id),
nodes AS (
  SELECT load_id, next_load, payload->>'$.id' AS order_gid, unnest(from_json(payload->'$.lineItems.edges', '["JSON"]'))->'$.node' AS n
  FROM states WHERE age = 1),
lines AS (
  SELECT load_id, next_load, order_gid, n->>'$.id' AS line_item_gid, n->>'$.title' AS title, CAST(n->>'$.quantity' AS INT) AS quantity,
    n->>'$.sku' AS sku, n->>'$.product.id' AS product_gid,
    CAST(n->>'$.originalUnitPriceSet.shopMoney.amount' AS DECIMAL(12,2)) AS unit_price
  FROM nodes),
counted AS (
  SELECT load_id, * EXCLUDE (load_id, next_load), 1 AS copies FROM lines
  UNION ALL SELECT next_load, * EXCLUDE (load_id, next_load), -1 FROM lines WHERE next_load IS NOT NULL)
SELECT load_id, order_gid, line_item_gid, title, quantity, sku, product_gid, unit_price, CAST(sum(copies) AS BIGINT) AS copies
FROM counted GROUP BY ALL HAVING sum(copies) <> 0"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH sold AS (SELECT DISTINCT order_gid, product_gid FROM ({STG_ORDER_ITEMS_SQL}) WHERE product_gid IS NOT NULL),
per AS (SELECT product_gid, count(*) AS n FROM sold GROUP BY ALL),
pairs AS (
  SELECT a.product_gid AS product_a, b.product_gid AS product_b, count(*) AS orders_together
  FROM sold a JOIN sold b ON a.order_gid = b.order_gid AND a.product_gid < b.product_gid GROUP BY ALL)
SELECT product_a, product_b, orders_together, pa.n AS orders_a, pb.n AS orders_b,
  orders_together * CAST((SELECT count(DISTINCT order_gid) FROM sold) AS DOUBLE) / (CAST(pa.n AS DOUBLE) * pb.n) AS lift
FROM pairs JOIN per pa ON pa.product_gid = product_a JOIN per pb ON pb.product_gid = product_b"""
