import datetime as dt
import os
from decimal import Decimal

import duckdb

from orderstar.operators import costs
from orderstar.plans import erp
from orderstar.sources.erp import as_instants, changed_after


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW cost_changes AS SELECT * FROM read_parquet('{folder}/cost_changes.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    def cell(v):
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=str)


def test_erp_queries_match_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pairs = [(erp.erp_scan, erp.ERP_SCAN_SQL), (erp.erp_upsert, erp.ERP_UPSERT_SQL),
             (erp.cost_merge, erp.COST_MERGE_SQL)]
    for fn, sql in pairs:
        assert _norm(fn(spark, folder).collect()) == _norm(_duck(folder, sql)), fn.__name__


def test_changes_after_a_bookmark_exclude_it_and_the_newest_row_counts(spark):
    day = lambda n: dt.datetime(2026, 2, n, 2)
    log = spark.createDataFrame(
        [("BOLT", Decimal("0.40"), 900, day(3)), ("BOLT", None, 870, day(9)), ("bolt", Decimal("0.55"), -4, day(6)),
         ("HINGE", Decimal("3.10"), 12, day(6))], "sku string, unit_cost decimal(12,2), on_hand int, updated_at timestamp_ntz")
    newest = {r["sku"]: (r["unit_cost"], r["on_hand"]) for r in costs.erp_upsert(as_instants(log)).collect()}
    assert newest == {"BOLT": (None, 870), "bolt": (Decimal("0.55"), -4), "HINGE": (Decimal("3.10"), 12)}
    later = changed_after(log, day(6).replace(tzinfo=dt.timezone.utc))
    assert [(r["sku"], r["on_hand"]) for r in later.collect()] == [("BOLT", 870)]


def test_cost_estimate_rounds_once(spark):
    from orderstar.operators.reports import sku_cost_estimate, sku_avg_price
    items = spark.createDataFrame([("A", Decimal("15.00")), ("B", Decimal("20.00")), ("C", Decimal("0.01")),
                                   ("C", Decimal("0.02")), (None, Decimal("1.00"))], "sku string, unit_price decimal(12,2)")
    got = {r["sku"]: r["unit_cost"] for r in sku_cost_estimate(items).collect()}
    assert got == {"A": Decimal("8.25"), "B": Decimal("11.00"), "C": Decimal("0.01")}
    avg = {r["sku"]: r["avg_price"] for r in sku_avg_price(items).collect()}
    assert avg["C"] == Decimal("0.015000")
