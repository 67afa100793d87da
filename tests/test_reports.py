"""Every report, built from staged rows, against plain SQL over the star schema."""

import os
from decimal import Decimal

import duckdb
import pytest

from orderstar.operators import reports
from orderstar.plans import reporting
from orderstar.plans.model import StarModel
from orderstar.plans.report_sql import REPORTS_SQL

STAR_TABLES = ["fact_orders", "fact_order_items", "dim_date", "dim_product", "dim_inventory"]


@pytest.fixture(scope="module")
def star(spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("star")
    model = StarModel(spark, os.path.join(data_dir, "odd"))
    con = duckdb.connect()
    for name in STAR_TABLES:
        getattr(model, name).write.parquet(f"{root}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}/*.parquet')")
    return con


def _plain(rows):
    def value(v):
        if isinstance(v, (float, Decimal)):
            return round(float(v), 6)
        return v
    return sorted((tuple(value(v) for v in row) for row in rows), key=str)


@pytest.mark.parametrize("name", REPORTS_SQL)
def test_report_equals_sql(spark, data_dir, star, name):
    got = getattr(reporting, name)(spark, os.path.join(data_dir, "odd"))
    want = star.execute(REPORTS_SQL[name])
    assert got.columns == [c[0] for c in want.description]
    assert _plain(got.collect()) == _plain(want.fetchall())


def test_long_sequences_are_made_in_steps(spark, monkeypatch):
    monkeypatch.setattr(reports, "POSITIONS_PER_STEP", 3)
    orders = spark.createDataFrame([(g,) for g, n in (("a", 8), ("b", 3), (None, 10)) for _ in range(n)],
                                   "customer_gid string")
    got = {r[0]: r[1] for r in reports.new_vs_repeat(orders).collect()}
    assert got == {k: 3 if k <= 3 else 2 if k <= 8 else 1 for k in range(1, 11)}
