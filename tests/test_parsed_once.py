"""Queries on deliveries and order lines filter what was parsed and written, never the parse itself."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from orderstar.functions.signatures import hmac_sha256_base64
from orderstar.plans import model, warehouse, webhooks
from orderstar.sources.deliveries import DELIVERY_SCHEMA
from tests.fixtures import gid, shop_feed

QUERIES = [("webhook_latency", 1), ("stale_webhook_overwrites", 1), ("parse_rejects", 1), ("merge_feeds", 4),
           ("webhook_to_star", 4), ("webhook_rejects", 1), ("event_ledger", 2)]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The made-up shop's feeds, and two deliveries made up for the test: a later copy of an order, and no JSON."""
    folder = str(tmp_path_factory.mktemp("landing"))
    for entity, table in (("orders", "order_feed"), ("products", "product_feed"), ("customers", "customer_feed")):
        shop_feed(spark).filter(F.col("entity") == entity).drop("entity").write.parquet(f"{folder}/{table}.parquet")
    at = "2026-04-01T00:00:00Z"
    order = {"admin_graphql_api_id": gid("Order", 9003), "name": "F-9003", "created_at": at, "processed_at": at,
             "updated_at": at, "currency": "GBP", "total_price": "1.00", "subtotal_price": "1.00"}
    rows = [(n, dt.datetime(2026, 5, 9), bytearray(text.encode()), "", f"event-{n}", "orders/updated")
            for n, text in ((1, json.dumps(order)), (2, "no order"))]
    sent = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    sent.withColumn("signature", hmac_sha256_base64(F.col("body"), webhooks.DEFAULT_SECRET)).write.parquet(f"{folder}/deliveries.parquet")
    return folder


@pytest.mark.parametrize("query,rows", QUERIES)
def test_no_filter_parses_again(spark, landing, monkeypatch, query, rows):
    plans = []

    def watched(session, label, df):
        plans.append(df)
        return warehouse.written_table(session, label, df)

    for module in (model, webhooks):
        monkeypatch.setattr(module, "written_table", watched)
    result = getattr(webhooks, query)(spark, landing)
    assert result.count() == rows
    for plan in [*plans, result]:
        lines = plan._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert not [line for line in lines if "Filter" in line and "from_json" in line]
