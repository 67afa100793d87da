"""A rebuild after later loads stages only what changed, and gives the tables of a rebuild from scratch; the orders are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from orderstar.operators.current import latest_per_key
from orderstar.operators.validate import validate_records
from orderstar.plans import loads
from orderstar.plans.warehouse import WEBHOOK_ORDER_SCHEMA, Warehouse
from orderstar.schemas import ERP_COSTS
from orderstar.session import fresh_dir
from tests.fixtures import FEED, gid, money, order_records, shop_feed

DAYS = [dt.datetime(2026, 5, n, 6, tzinfo=dt.timezone.utc) for n in (4, 5, 6, 7)]


def _land(spark, wh, load_id):
    """Load 1 brings the shop; load 2 an order again with one line less, and a renamed customer; load 3 a webhook's order again."""
    first, second, third, _ = order_records()
    first["lineItems"]["edges"].pop()
    renamed = {"id": gid("Customer", 501), "displayName": "Noor Haddad-Berg", "createdAt": "2026-02-01T09:00:00Z", "updatedAt": "2026-05-01T09:00:00Z"}
    later = {2: [("orders", first | {"subtotalPriceSet": money("240.50")}), ("customers", renamed)],
             3: [("orders", third | {"name": "F-9003b"}), ("orders", second | {"name": "F-9002b"})]}
    rows = [(entity, 100 * load_id + n, load_id, DAYS[load_id - 1], json.dumps(record)) for n, (entity, record) in enumerate(later.get(load_id, []))]
    feed = spark.createDataFrame(rows, FEED) if rows else shop_feed(spark)
    wh.write_raw(latest_per_key(validate_records(feed).filter("valid"), ["entity", "gid"], ["load_id", "record_no"],
                                ["extracted_at", "updated_at", "payload"]))


def _webhooks(spark, wh, step, rows):
    (spark.createDataFrame([(gid("Order", number), seq, at, json.dumps(order_records()[number - 9001] | {"name": name}), 0)
                            for number, seq, at, name in rows], WEBHOOK_ORDER_SCHEMA)
     .write.parquet(wh.path("webhooks/raw_orders", f"batch_id={step}")))


def _content(tables):
    return {name: sorted(map(str, df.select(*sorted(df.columns)).collect())) for name, df in tables.items()}


def test_later_rebuilds_take_over_staged_rows(spark):
    costs = spark.createDataFrame([], ERP_COSTS)
    wh = Warehouse(spark, fresh_dir(spark, "later"))
    staged = []
    for load_id in (1, 2, 3):
        _land(spark, wh, load_id)
        if load_id == 2:  # 9004 is written after its load; 9003 too, until load 3 brings it again
            _webhooks(spark, wh, 2, [(9004, 1, DAYS[1], "hook"), (9003, 2, DAYS[1], "hook")])
        if load_id == 3:  # 9002 comes again with the load, but the webhook is later
            _webhooks(spark, wh, 3, [(9002, 3, DAYS[3], "late hook")])
        tables = loads.rebuild(spark, wh, f"build-{load_id}", costs)
        current = spark.read.parquet(wh.build_path(f"build-{load_id}", "raw.current"))
        staged.append(sorted(r.gid.rsplit("/", 1)[1] for r in current.collect()))
        whole = Warehouse(spark, fresh_dir(spark, "whole"))
        whole.write_raw(wh.raw_records())
        if load_id > 1:
            wh.webhook_orders().write.parquet(whole.path("webhooks/raw_orders"))
        assert _content(tables) == _content(loads.rebuild(spark, whole, "build", costs))
    assert len(staged[0]) == 9 and staged[1:] == [["501", "9001", "9003", "9004"], ["9002", "9003", "9004"]]
    names = {r.order_gid[-4:]: r.order_name for r in tables["staging.orders"].collect()}
    assert names == {"9001": "F-9001", "9002": "late hook", "9003": "F-9003b", "9004": "hook"}
    assert tables["staging.order_items"].filter(F.col("order_gid") == gid("Order", 9001)).count() == 1


def test_a_load_that_was_repeated_is_staged_from_scratch(spark):
    wh, costs = Warehouse(spark, fresh_dir(spark, "repeated")), spark.createDataFrame([], ERP_COSTS)
    for load_id in (1, 2):
        _land(spark, wh, load_id)
    loads.rebuild(spark, wh, "first", costs)
    _land(spark, wh, 1)
    loads.rebuild(spark, wh, "second", costs)
    assert spark.read.parquet(wh.build_path("second", "raw.current")).count() == 9
