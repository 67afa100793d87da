"""Setting aside the records that would stop a rebuild or fail its checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators import dimensions, quality, staging
from orderstar.operators.strict import broken_records
from orderstar.plans.warehouse import Warehouse

RECORD = ["entity", "gid"]


def set_aside(wh: Warehouse, build: str, current: DataFrame, as_of: dt.date) -> DataFrame:
    """The current records that can be built, without those named in the build's table ``raw.quarantine``.

    Records with values that cannot be cast go first. The orders left are then
    judged together, as the checks do; ``reason`` is the first check, by name,
    that an order fails. Raw tables are not touched, so a record comes back
    with the first build after it was replaced by a good one.
    """
    broken = wh.write_build(build, {"raw.broken": broken_records(current)})["raw.broken"]
    readable = current.join(broken, RECORD, "left_anti")
    staged = wh.write_build(build, {"raw.readable_orders": staging.stg_orders(readable, "load_id"),
                                    "raw.readable_lines": staging.stg_order_items(readable)})
    orders = staged["raw.readable_orders"]
    # Revenue keeps its full width here: an amount that money columns cannot hold is a fault to name, not an error.
    lines = staged["raw.readable_lines"].withColumn("line_revenue", F.col("quantity") * F.col("unit_price"))
    failing = (quality.gate_offenders(orders, lines, dimensions.dim_date(orders, as_of))
               .groupBy(F.lit("orders").alias("entity"), F.col("order_gid").alias("gid"), "load_id")
               .agg(F.min("check_name").alias("reason")))
    quarantine = wh.write_build(build, {"raw.quarantine": broken.unionByName(failing)})["raw.quarantine"]
    return current.join(quarantine, RECORD, "left_anti")
