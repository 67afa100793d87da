"""Payload fields, line changes, baskets and forecasts against plain Python and over repeated runs."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from orderstar.operators import baskets, forecast, payloads, staging
from orderstar.plans import history, reporting, star
from orderstar.plans.model import StarModel
from orderstar.session import fresh_dir

FEED = "entity string, load_id bigint, payload string"


def test_fields_by_load(spark):
    rows = [("orders", 1, '{"a": {"b.c": [1, "x", [null]]}, "t": true, "a2": 1, "a2": "last"}'), ("orders", 1, '{"t": 1e400}'),
            ("orders", 2, "[1]"), ("orders", 2, None), ("orders", 3, '{"t": false, "\\ud800": {}}'), ("orders", 3, '{"t": NaN}'),
            ("products", 3, '{"": {"a": 123456789012345678901234567890}}'), ("products", 2, "")]
    counts = payloads.field_counts(spark.createDataFrame(rows, FEED).repartition(3))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in payloads.payload_drift(counts).collect()}
    first = {("a", "object"), ("a.b.c", "array"), ("a.b.c[]", "number"), ("a.b.c[]", "string"), ("a.b.c[]", "array"),
             ("a.b.c[][]", "null"), ("a2", "string"), ("t", "boolean"), ("t", "number")}
    want = {("orders", 1, *field): (1, 0.5) for field in first} | {("orders", 2, *field): (0, None) for field in first}
    want |= {("orders", 3, *field): (0, 0.0) for field in first} | {("orders", 3, "t", "boolean"): (1, 1.0), ("orders", 3, "?", "object"): (1, 1.0)}
    assert got == want | {("products", 3, "", "object"): (1, 1.0), ("products", 3, ".a", "number"): (1, 1.0)}
    assert payloads.payload_drift(payloads.field_counts(spark.createDataFrame([], FEED))).count() == 0


def test_line_changes_add_up_and_repeat_safely(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    changes = history.order_line_changes(spark, folder)
    line = [c for c in changes.columns if c not in ("load_id", "copies")]
    left = changes.groupBy(*line).agg(F.sum("copies").alias("n")).filter("n != 0")
    assert Counter({tuple(r)[:-1]: r.n for r in left.collect()}) == Counter(map(tuple, star.stg_order_items(spark, folder).select(*line).collect()))
    path, rows = fresh_dir(spark, "changes"), changes.count()
    for _ in range(2):
        history.write_line_changes(changes, path)
        assert spark.read.parquet(path).count() == rows > 0


def test_pairs_add_up_over_baskets(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sizes = [len(r.products) for r in baskets.baskets(StarModel(spark, folder).current("orders")).collect()]
    pairs = reporting.products_bought_together(spark, folder).agg(F.sum("orders_together")).first()[0]
    assert pairs == sum(n * (n - 1) // 2 for n in sizes) > 0


def test_forecast_beats_a_plain_mean_and_ignores_later_sales(spark, data_dir):
    folder, cut_off = os.path.join(data_dir, "sf0.01"), reporting.FORECAST_FROM
    got = {r.sku: r.units_forecast for r in reporting.sku_demand_forecast(spark, folder).collect()}
    sold = staging.sold_lines(StarModel(spark, folder).current("orders")).filter("sku is not null").select("sku", "quantity", F.unix_micros("processed_at").alias("at"))
    day, start = 86_400_000_000, int(cut_off.timestamp()) * 1_000_000
    past, plain, real = set(), Counter(), Counter()
    for sku, quantity, at in sold.collect():
        if at < start:
            past.add(sku)
        if start - 84 * day <= at < start:
            plain[sku] += quantity / 3
        if start <= at < start + 28 * day:
            real[sku] += quantity
    assert got.keys() == past and min(got.values()) >= 0
    error = lambda guess: sum((guess[sku] - real[sku]) ** 2 for sku in past)
    assert error(got) <= error(plain)


def test_forecast_of_odd_sales(spark):
    cut_off = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    at = lambda days: cut_off - dt.timedelta(days=days)
    rows = [("steady", 2, at(28 * i + 1)) for i in range(15)] + [("returned", -5, at(3)), ("old", 9, at(900)), ("next", 4, at(0)), (None, 1, at(2)),
                                                                 ("unknown", None, at(2))]
    units = forecast.units_by_period(spark.createDataFrame(rows, "sku string, quantity int, processed_at timestamp"), cut_off)
    changes = [("steady", 7, at(5)), ("steady", None, at(4)), ("steady", 8, at(0)), ("old", 3, at(1))]
    stock = forecast.stock_at(spark.createDataFrame(changes, "sku string, on_hand int, updated_at timestamp"), cut_off)
    got = {r.sku: (r.units_forecast, r.on_hand) for r in forecast.demand_forecast(units, stock).collect()}
    assert got == {"steady": (2.0, None), "returned": (0.0, None), "old": (0.0, 3), "unknown": (0.0, None)}
    assert forecast.demand_forecast(units.limit(0), stock).count() == 0
