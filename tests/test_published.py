"""What a warehouse publishes after a load, a later webhook order, and an unfinished run."""

import datetime as dt
import json
from decimal import Decimal

from orderstar.operators import intake
from orderstar.plans import loads
from orderstar.plans.warehouse import RAW_SCHEMA, WEBHOOK_ORDER_SCHEMA, Warehouse, fold_audit
from orderstar.session import fresh_dir
from tests.fixtures import FEED, feed_rows, money, order_records, shop_feed


def test_successful_build_is_published_with_webhook_orders(spark):
    wh = Warehouse(spark, fresh_dir(spark, "published"))
    assert wh.published("curated.fact_orders") is None
    # Made up for the test: one order renamed by a webhook after the batch was taken, one older write.
    renamed, old = order_records()[:2]
    rows = [(renamed["id"], 7, dt.datetime(2026, 5, 5), json.dumps(renamed | {"name": "F-later"}), 0),
            (old["id"], 8, dt.datetime(2026, 5, 1), json.dumps(old | {"name": "F-earlier"}), 0)]
    spark.createDataFrame(rows, WEBHOOK_ORDER_SCHEMA).write.parquet(wh.path("webhooks/raw_orders/batch_id=0"))

    result = loads.run_load(spark, wh, shop_feed(spark), 1, wh.erp_costs(), archive=False)
    assert (result.status, result.error) == ("SUCCESS", None)
    names = {r[0] for r in wh.published("curated.fact_orders").select("order_name").collect()}
    assert names == {"F-later", "F-9002", "F-9003", "F-9004"}

    # The same load again, now with an order whose lines do not add up to its subtotal: readers keep the first build.
    short = order_records()[3]
    short["subtotalPriceSet"] = money("1.00")
    faulty = shop_feed(spark).unionByName(spark.createDataFrame(feed_rows("orders", [json.dumps(short)], 200), FEED))
    again = loads.run_load(spark, wh, faulty, 1, wh.erp_costs(), full=True, archive=False)
    assert again.status == "FAILED" and "item_revenue_reconciles_per_order" in again.error
    assert wh.published("staging.orders").agg({"subtotal_amount": "min"}).first()[0] == Decimal("7.25")

    marks = loads.current_bookmarks(wh)
    assert marks["orders"] is not None
    wh.append_watermarks([("orders", dt.datetime(2030, 1, 1), 2, dt.datetime(2030, 1, 1))])
    assert loads.current_bookmarks(wh) == marks


def test_the_newest_commit_counts_whatever_the_clocks_say(spark):
    wh = Warehouse(spark, fresh_dir(spark, "clocks"))
    numbers = [wh.take_number() for _ in range(3)]
    assert numbers == [1, 2, 3]
    for load, day in ((1, 9), (2, 3)):  # the second run's host is days behind
        at = dt.datetime(2026, 5, day, tzinfo=dt.timezone.utc)
        wh.write_build(f"build-{load}", {"staging.orders": spark.range(load)})
        wh.append_watermarks([("orders", dt.datetime(2026, 4, load, tzinfo=dt.timezone.utc), load, at)])
        wh.append_audit([(load, "finish", "SUCCESS", at, 1, 1, 0, None, f"build-{load}")])
        wh.append_audit([(7, "finish", "FAILED" if load == 1 else "SUCCESS", at, 1, 1, 0, None, "build-1" if load == 1 else "build-2")])
    assert wh.published("staging.orders").count() == 2
    assert loads.current_bookmarks(wh) == {"orders": dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc)}
    assert {r.load_id: r.status for r in fold_audit(wh.audit_rows()).collect()} == {1: "SUCCESS", 2: "SUCCESS", 7: "SUCCESS"}


def test_a_load_counts_with_all_entities_or_not_at_all(spark):
    wh = Warehouse(spark, fresh_dir(spark, "commits"))
    rows = lambda load, *payloads: spark.createDataFrame(
        [("g1", n, None, None, payload, entity, load) for n, (entity, payload) in enumerate(payloads)], RAW_SCHEMA)
    seen = lambda: sorted((r.load_id, r.entity, r.payload) for r in wh.raw_records().collect())
    assert seen() == []
    wh.write_raw(rows(1, ("orders", "old"), ("products", "old")))
    before = seen()
    wh.stage_raw(rows(2, ("orders", "new")))  # stopped before its products were written
    assert seen() == before == [(1, "orders", "old"), (1, "products", "old")]
    wh.write_raw(rows(2, ("orders", "new"), ("products", "new")))
    assert seen() == [*before, (2, "orders", "new"), (2, "products", "new")]
    wh.write_raw(rows(2, ("orders", "again")))  # a repeated load replaces what it wrote
    assert seen() == [*before, (2, "orders", "again")]


def test_repeated_load_adds_its_rejects_under_new_ids(spark):
    wh = Warehouse(spark, fresh_dir(spark, "rejects"))
    bad = spark.createDataFrame([("orders", n, "{}", "$.id", 4) for n in (1, 2, 3)],
                                "entity string, record_no bigint, payload string, reason_path string, load_id bigint")
    for _ in range(2):
        numbered = intake.number_rejects(bad, start=wh.last_reject_id())
        wh.append_rejects(numbered.withColumnRenamed("reason_path", "reason"))
    assert sorted(r["reject_id"] for r in wh.rejects().collect()) == [1, 2, 3, 4, 5, 6]
