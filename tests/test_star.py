import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderstar.operators import costs, reports
from orderstar.plans.loads import run_gates
from orderstar.plans.model import StarModel
from tests.fixtures import shop_feed

AS_OF = dt.date(2026, 5, 4)


def _model(spark, **kw):
    erp = spark.createDataFrame([("LAMP-72", Decimal("11.10"), 40, dt.datetime(2026, 4, 1))],
                                "sku string, unit_cost decimal(12,2), on_hand int, updated_at timestamp")
    return StarModel(spark, "unused", as_of=AS_OF, feeds=shop_feed(spark),
                     erp_costs=costs.erp_upsert(erp), **kw)


def test_order_fact_by_hand(spark):
    facts = {r["order_name"]: (r["customer_key"], r["customer_order_seq"], r["running_revenue"])
             for r in _model(spark).fact_orders.collect()}
    assert facts == {"F-9001": (2, 1, Decimal("295.10")), "F-9002": (None, 1, Decimal("324.10")),
                     "F-9003": (1, 1, Decimal("360.50")), "F-9004": (2, 2, Decimal("367.75"))}


def test_item_fact_by_hand(spark):
    items = {r["line_item_gid"][-2:]: (r["product_key"], r["line_revenue"], r["line_cost"], r["line_margin"])
             for r in _model(spark).fact_order_items.collect()}
    assert items == {
        "81": (1, Decimal("240.50"), None, None), "82": (2, Decimal("54.60"), Decimal("33.30"), Decimal("21.30")),
        "83": (3, Decimal("29.00"), None, None), "84": (2, Decimal("36.40"), Decimal("22.20"), Decimal("14.20")),
        "85": (3, Decimal("7.25"), None, None)}


def test_calendar_and_reports_by_hand(spark):
    m = _model(spark)
    days = {r["date_key"]: (r["day_of_week"], r["day_name"], r["year_month"]) for r in m.dim_date.collect()}
    assert (len(days), min(days), max(days)) == (100, dt.date(2026, 2, 24), dt.date(2026, 6, 3))
    assert days[dt.date(2026, 3, 2)] == (1, "Mon", "2026-03")
    months = {r["year_month"]: (r["orders"], r["revenue"]) for r in reports.revenue_by_month(m.fact_orders, m.dim_date).collect()}
    assert months == {"2026-03": (2, Decimal("324.10")), "2026-04": (2, Decimal("43.65"))}
    top = {r["title"]: r["revenue"] for r in reports.top_products(m.fact_order_items, m.dim_product).collect()}
    assert top == {"Walnut Desk": Decimal("240.50"), "Reading Lamp": Decimal("91.00"), "Cork Board": Decimal("36.25")}
    assert reports.sales_kpis(m.fact_orders).first()["avg_order_value"] == Decimal("91.94")


def test_gates_count_planted_faults(spark):
    tables = dict(_model(spark).tables())
    assert all(v == 0 for _, v in run_gates(tables))
    tables["curated.fact_orders"] = tables["curated.fact_orders"].filter("order_name != 'F-9002'")
    wrong = F.when(F.col("sku") == "DESK-71", F.lit(Decimal("1.00"))).otherwise(F.col("line_revenue"))
    tables["curated.fact_order_items"] = tables["curated.fact_order_items"].withColumn("line_revenue", wrong.cast("decimal(12,2)"))
    found = dict(run_gates(tables))
    for check in ("fact_orders_matches_staging", "no_orphan_order_items", "item_revenue_reconciles_per_order", "foreign_keys"):
        assert found[check] == 1, check


def test_sequences_do_not_depend_on_ranges(spark):
    a = _model(spark).fact_orders
    b = _model(spark, ranges=3).fact_orders
    cols = ["order_gid", "customer_order_seq", "running_revenue", "customer_key"]
    assert sorted(a.select(cols).collect(), key=str) == sorted(b.select(cols).collect(), key=str)


def test_facts_in_many_ranges_equal_one_range_on_landed_data(spark, data_dir):
    import os
    folder = os.path.join(data_dir, "odd")
    cols = ["order_gid", "customer_order_seq", "running_revenue", "customer_key"]
    one = StarModel(spark, folder).fact_orders.select(cols).collect()
    many = StarModel(spark, folder, ranges=34).fact_orders.select(cols)
    assert sorted(one, key=str) == sorted(many.collect(), key=str)
    keys = StarModel(spark, folder, ranges=60).dim_customer
    assert sorted(keys.collect(), key=str) == sorted(StarModel(spark, folder).dim_customer.collect(), key=str)
