"""The Spark queries against plain SQL statements of the same results, run in DuckDB."""

import datetime as dt
import os

import duckdb
import pytest

from orderstar.plans import feed_sql as FS
from orderstar.plans import gates, history, intake, reporting, star
from orderstar.plans import history_sql as HS
from orderstar.plans import star_sql as SS

TABLES = ["order_feed", "product_feed", "customer_feed", "cost_changes", "bookmarks"]

PAIRS = {
    "validate_orders": (intake.validate_orders, FS.VALIDATE_ORDERS_SQL),
    "validate_products": (intake.validate_products, FS.VALIDATE_PRODUCTS_SQL),
    "validate_customers": (intake.validate_customers, FS.VALIDATE_CUSTOMERS_SQL),
    "route_rejects": (intake.route_rejects, FS.ROUTE_REJECTS_SQL),
    "reject_summary": (intake.reject_summary, FS.REJECT_SUMMARY_SQL),
    "high_watermark": (intake.high_watermark, FS.HIGH_WATERMARK_SQL),
    "dedup_keep_last": (intake.dedup_keep_last, FS.DEDUP_KEEP_LAST_SQL),
    "load_counts": (intake.load_counts, FS.LOAD_COUNTS_SQL),
    "raw_upsert": (intake.raw_upsert, FS.RAW_UPSERT_SQL),
    "stg_orders": (star.stg_orders, SS.STG_ORDERS_SQL),
    "stg_order_items": (star.stg_order_items, SS.STG_ORDER_ITEMS_SQL),
    "stg_products": (star.stg_products, SS.STG_PRODUCTS_SQL),
    "stg_customers": (star.stg_customers, SS.STG_CUSTOMERS_SQL),
    "guest_share_by_month": (reporting.guest_share_by_month, SS.GUEST_SHARE_BY_MONTH_SQL),
    "sku_sell_through": (reporting.sku_sell_through, SS.SKU_SELL_THROUGH_SQL),
    "customer_order_seq": (star.customer_order_seq, SS.CUSTOMER_ORDER_SEQ_SQL),
    "running_revenue": (star.running_revenue, SS.RUNNING_REVENUE_SQL),
    "dim_inventory": (star.dim_inventory, SS.DIM_INVENTORY_SQL),
    "variant_skus": (star.variant_skus, SS.VARIANT_SKUS_SQL),
    "sku_avg_price": (reporting.sku_avg_price, SS.SKU_AVG_PRICE_SQL),
    "sku_cost_estimate": (reporting.sku_cost_estimate, SS.SKU_COST_ESTIMATE_SQL),
    "jsonl_scan": (intake.jsonl_scan, FS.JSONL_SCAN_SQL),
    "incremental_inclusive": (intake.incremental_inclusive, FS.INCREMENTAL_INCLUSIVE_SQL),
    "late_records": (intake.late_records, FS.LATE_RECORDS_SQL),
    "change_order": (intake.change_order, FS.CHANGE_ORDER_SQL),
    "revenue_restatements": (history.revenue_restatements, HS.REVENUE_RESTATEMENTS_SQL),
    "reject_resolution": (history.reject_resolution, HS.REJECT_RESOLUTION_SQL),
    "gate_offenders": (gates.gate_offenders, HS.GATE_OFFENDERS_SQL),
    "order_line_changes": (history.order_line_changes, HS.ORDER_LINE_CHANGES_SQL),
    "products_bought_together": (reporting.products_bought_together, HS.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "sku_margin_trend": (reporting.sku_margin_trend, HS.SKU_MARGIN_TREND_SQL),
}


def _norm(rows):
    def cell(v):
        if isinstance(v, dt.datetime) and v.tzinfo:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            return round(v, 9)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=str)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, landed, name):
    folder, con = landed
    fn, sql = PAIRS[name]
    assert _norm(fn(spark, folder).collect()) == _norm(con.execute(sql).fetchall())
