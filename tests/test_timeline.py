"""Loads and webhooks in turn, with a run in the middle that cannot be built; the orders are made up for the test."""

import datetime as dt
import json
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderstar.operators import webhooks
from orderstar.plans import erp, loads, timeline
from orderstar.plans.warehouse import Warehouse
from orderstar.session import fresh_dir
from tests.fixtures import FEED, money, order_records, shop_feed

DAYS = [dt.datetime(2026, 5, n, 6, tzinfo=dt.timezone.utc) for n in (4, 5, 6, 7)]


def _feed(spark):
    """Load 1 brings the shop; load 2 an order whose amount is no number; load 3 nothing new; load 4 repairs it."""
    broken = order_records()[3] | {"id": "gid://shopify/Order/9005", "name": "F-9005", "updatedAt": "2026-05-05T01:00:00Z"}
    broken["lineItems"] = {"edges": []}
    repaired = broken | {"updatedAt": "2026-05-07T01:00:00Z"}
    late = [(2, broken | {"totalPriceSet": money("abc")}), (3, order_records()[0]), (4, repaired)]
    rows = [("orders", 200 + load, load, DAYS[load - 1], json.dumps(record)) for load, record in late]
    return shop_feed(spark).unionByName(spark.createDataFrame(rows, FEED))


def _outcomes(spark):
    """Two writes of one order after the first load, the later one older than the batch record; one before all loads."""
    at = lambda day, hour: dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, at(1, 0), "gid://shopify/Order/9001", "early", "2026-05-01T00:00:00Z", "1.00"),
            (2, at(4, 9), "gid://shopify/Order/9002", "newer", "2026-05-04T08:00:00Z", "30.00"),
            (3, at(4, 8), "gid://shopify/Order/9002", "older", "2026-03-01T08:00:00Z", "31.00")]
    schema = "seq long, received_at timestamp, order_gid string, order_name string, updated_at string, total_amount string"
    nodes = F.array().cast("array<struct<id: string, title: string, quantity: int>>")
    return spark.createDataFrame(rows, schema).select(
        "*", F.col("updated_at").alias("created_at"), F.col("updated_at").alias("processed_at"), F.lit("GBP").alias("currency"),
        F.col("total_amount").alias("subtotal_amount"), F.lit(None).cast("string").alias("customer_gid"), nodes.alias("line_nodes"),
        F.lit("processed").alias("outcome"), F.col("seq").cast("string").alias("ledger_id"), F.lit("orders/updated").alias("topic"),
        F.lit(None).cast("string").alias("parse_error"), F.lit(None).cast("string").alias("reason_path"), F.lit("").alias("raw_text"))


def test_failed_run_in_the_middle_publishes_nothing_and_is_repaired(spark):
    wh = Warehouse(spark, fresh_dir(spark, "timeline"))
    rows = timeline.run_timeline(spark, wh, _feed(spark), _outcomes(spark)).collect()
    first = (1, 4, Decimal("367.75"))  # the early webhook order was replaced by the first load
    assert [tuple(r) for r in rows] == [
        (1, "SUCCESS", 4, 0, 0, *first),
        (2, "FAILED", None, None, None, *first),
        (3, "FAILED", None, None, None, *first),
        (4, "SUCCESS", 5, 1, 1, 4, 5, Decimal("377.00"))]  # F-9002 has 31.00 instead of 29.00, F-9005 adds 7.25
    audit = wh.audit_rows().filter("event = 'finish' and load_id = 2").first()
    assert audit.status == "FAILED" and "abc" in audit.error
    with pytest.raises(loads.LoadFailed):
        loads.run_load(spark, Warehouse(spark, fresh_dir(spark, "single")), _feed(spark).filter("load_id = 2"), 2, wh.erp_costs())
    assert wh._read("webhooks/ledger", "event_id string").count() == 3


def test_bookmarks_do_not_depend_on_the_hosts_time_zone(spark, data_dir):
    folder, zone = os.path.join(data_dir, "sf0.01"), os.environ.get("TZ")
    bookmark = spark.read.parquet(os.path.join(folder, "bookmarks.parquet")).filter("entity = 'erp_costs'")
    changes = spark.read.parquet(os.path.join(folder, "cost_changes.parquet"))
    want = changes.crossJoin(bookmark).filter("cast(updated_at as timestamp) > last_updated_at").count()
    try:
        for name in ("America/New_York", "Asia/Tokyo"):
            os.environ["TZ"] = name
            time.tzset()
            assert erp.incremental_exclusive(spark, folder).count() == want > 0
            wh = Warehouse(spark, fresh_dir(spark, "zones"))
            autumn = dt.datetime(2025, 11, 2, 6, 30, tzinfo=dt.timezone.utc)  # an hour that New York's clocks show twice
            loads.seed_bookmarks(wh, {"orders": autumn})
            assert loads.current_bookmarks(wh) == {"orders": autumn}
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()


def test_every_event_is_in_the_ledger_once(spark):
    assert webhooks.event_ledger(_outcomes(spark)).count() == 3
