"""The steps of a load keep all tasks busy, whatever the order its lines and tables come in."""

import os
import threading

from orderstar.plans import loads
from orderstar.plans.model import StarModel
from orderstar.plans.rebuild import write_star
from orderstar.plans.warehouse import Warehouse
from orderstar.schemas import ERP_COSTS
from orderstar.session import fresh_dir
from tests.fixtures import shop_feed


def test_lines_that_lie_together_are_parsed_by_several_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1b")  # as if the few lines were many
    try:
        wh = Warehouse(spark, fresh_dir(spark, "parsed"))
        assert loads.run_load(spark, wh, shop_feed(spark).coalesce(1), 1, wh.erp_costs(), archive=False).status == "SUCCESS"
    finally:
        spark.conf.set(setting, before)
    assert len([name for name in os.listdir(wh.path("work/load_id=1/judged").removeprefix("file:")) if name.endswith(".parquet")]) > 1


def test_a_table_waits_only_for_those_it_is_built_from(spark):
    lines_written = threading.Event()

    class Slow(Warehouse):
        def write_build(self, build, tables):
            if "staging.customers" in tables:
                assert lines_written.wait(120), "order lines waited for the customers"
            written = super().write_build(build, tables)
            if "curated.fact_order_items" in tables:
                lines_written.set()
            return written

    model = StarModel(spark, "unused", feeds=shop_feed(spark), erp_costs=spark.createDataFrame([], ERP_COSTS))
    tables = write_star(model, Slow(spark, fresh_dir(spark, "slow")), "star")
    assert len(tables) == 10 and tables["curated.fact_orders"].count() == 4
