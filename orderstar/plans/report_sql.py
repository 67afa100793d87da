"""DuckDB SQL stating what the reports show, over the tables of a built star schema."""

REPORTS_SQL = {
    "revenue_by_month": """
SELECT strftime(date_key, '%Y-%m') AS year_month, count(*) AS orders, sum(total_amount) AS revenue
FROM fact_orders SEMI JOIN dim_date USING (date_key) GROUP BY 1""",
    "revenue_by_currency_month": """
SELECT strftime(date_key, '%Y-%m') AS year_month, currency, count(*) AS orders, sum(total_amount) AS revenue,
       sum(subtotal_amount) AS subtotal
FROM fact_orders GROUP BY 1, 2""",
    "daily_revenue": """
SELECT d.date_key, d.day_name, count(o.order_gid) AS orders, coalesce(sum(o.total_amount), 0) AS revenue
FROM dim_date d LEFT JOIN fact_orders o USING (date_key) GROUP BY 1, 2""",
    "top_products": """
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, title) AS rank, title, revenue
FROM (SELECT p.title, sum(line_revenue) AS revenue FROM fact_order_items JOIN dim_product p USING (product_key)
      GROUP BY 1)
ORDER BY rank LIMIT 10""",
    "sales_kpis": """
SELECT sum(total_amount) AS revenue, count(*) AS order_count,
       round(sum(total_amount) / count(*), 2) AS avg_order_value
FROM fact_orders""",
    "new_vs_repeat": "SELECT customer_order_seq, count(*) AS orders FROM fact_orders GROUP BY 1",
    "customer_cohorts": """
WITH dated AS (SELECT *, min(date_key) OVER (PARTITION BY customer_key) AS first_day
               FROM fact_orders WHERE customer_key IS NOT NULL)
SELECT strftime(first_day, '%Y-%m') AS cohort_month, date_diff('month', first_day, date_key) AS months_since,
       count(DISTINCT customer_key) AS customers, sum(total_amount) AS revenue
FROM dated GROUP BY 1, 2""",
    "margin_summary": """
SELECT count(*) AS costed_lines, sum(line_revenue) AS revenue, sum(line_margin) AS margin,
       sum(line_margin)::DOUBLE / sum(line_revenue)::DOUBLE AS margin_ratio
FROM fact_order_items WHERE unit_cost IS NOT NULL""",
    "margin_by_product": """
SELECT product_key, p.title, count(*) AS costed_lines, sum(line_revenue) AS revenue, sum(line_margin) AS margin,
       sum(line_margin)::DOUBLE / nullif(sum(line_revenue), 0)::DOUBLE AS margin_ratio
FROM fact_order_items JOIN dim_product p USING (product_key) WHERE unit_cost IS NOT NULL GROUP BY 1, 2""",
    "on_hand_by_product": """
SELECT product_key, p.title, count(*) AS skus, sum(on_hand) AS on_hand
FROM (SELECT DISTINCT product_key, sku FROM fact_order_items) JOIN dim_inventory USING (sku)
JOIN dim_product p USING (product_key) GROUP BY 1, 2""",
    "uncosted_skus": """
SELECT sku, count(*) AS lines, sum(quantity) AS units, sum(line_revenue) AS revenue,
       sku IN (SELECT sku FROM dim_inventory) AS in_erp
FROM fact_order_items WHERE sku IS NOT NULL AND unit_cost IS NULL GROUP BY 1""",
}
