"""The warehouse's history run by run: webhooks land between loads, and readers see only successful builds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.timestamps import collected_instant
from orderstar.operators import costs, webhooks
from orderstar.plans import loads
from orderstar.plans.warehouse import Warehouse, written_table
from orderstar.plans.webhooks import DEFAULT_SECRET
from orderstar.session import ensure_session, fresh_dir
from orderstar.sources import erp
from orderstar.sources.deliveries import with_headers_filled
from orderstar.sources.feeds import read_feeds
from orderstar.sources.tables import read_table

LATE_DELIVERIES = "late_deliveries"
BEFORE_ALL = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
TIMELINE = ("load_id bigint, status string, orders bigint, webhook_orders bigint, stale_orders bigint, published_load bigint, "
            "published_orders bigint, published_revenue decimal(22,2)")


def take_deliveries(wh: Warehouse, outcomes: DataFrame, since: dt.datetime | None, until: dt.datetime, step: int) -> None:
    """Land the deliveries received from ``since`` up to, not including, ``until``: orders, rejects and ledger.

    An order counts as written when it is taken, right after the load of
    ``since``; within a step the delivery with the greatest ``seq`` is the last.
    A repeated step replaces what it wrote.
    """
    due = outcomes.filter(F.col("received_at") < F.lit(until))
    if since is not None:
        due = due.filter(F.col("received_at") >= F.lit(since))
    orders = webhooks.processed_orders(due).withColumn("received_at", F.lit(since or BEFORE_ALL))
    for name, rows in (("raw_orders", orders.drop("updated_at_ts")), ("rejects", webhooks.reject_payloads(due)),
                       ("ledger", webhooks.event_ledger(due))):
        rows.write.mode("overwrite").parquet(wh.path("webhooks", name, f"batch_id={step}"))


def _order_counts(spark: SparkSession, wh: Warehouse, build: str) -> tuple[int, int, int]:
    """Orders of a build, those last written by a webhook, and those of them older than a batch record taken so far."""
    current = spark.read.parquet(wh.build_path(build, "raw.current"))
    hooks = current.filter("entity = 'orders' and source = 'webhook'").select(F.col("gid").alias("order_gid"))
    staged = spark.read.parquet(wh.build_path(build, "staging.orders")).select("order_gid", "updated_at")
    taken = spark.read.option("basePath", wh.path("work")).parquet(wh.path("work", "load_id=*", "judged"))
    newest = taken.filter("valid and entity = 'orders'").groupBy(F.col("gid").alias("order_gid")).agg(F.max("updated_at").alias("newest"))
    stale = hooks.join(staged, "order_gid").join(newest, "order_gid", "left").agg(
        F.count("*").alias("hooks"), F.count_if(F.col("updated_at") < F.col("newest")).alias("stale")).first()
    return spark.read.parquet(wh.build_path(build, "curated.fact_orders")).count(), stale["hooks"], stale["stale"]


def run_timeline(spark: SparkSession, wh: Warehouse, lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Replay all loads of ``lines`` on one warehouse, each after the deliveries that came before it.

    One row per load: its status and orders (NULL if it built none), and what
    readers see after it: the newest successful build. ``outcomes`` are the
    judged deliveries. The loop is over load ids; each step is distributed.
    """
    times = lines.groupBy("load_id").agg(F.unix_micros(F.max("extracted_at")).alias("at")).orderBy("load_id").collect()
    rows, since, published = [], None, (None, None, None)
    for load_id, micros in times:
        until = collected_instant(micros)
        take_deliveries(wh, outcomes, since, until, load_id)
        since = until if since is None else max(since, until)
        result = loads.audited_load(spark, wh, lines.filter(F.col("load_id") == load_id), load_id, wh.erp_costs())
        counts = _order_counts(spark, wh, result.build) if result.checked else (None, None, None)
        if result.status == "SUCCESS":
            seen = wh.published("curated.fact_orders").agg(F.count("*"), F.sum("total_amount").cast("decimal(22,2)")).first()
            published = (load_id, *seen)
        rows.append((load_id, result.status, *counts, *published))
    return spark.createDataFrame(rows, TIMELINE)


def warehouse_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """What each load of a landing folder built and published, with late webhooks landing in between."""
    wh = Warehouse(ensure_session(spark), fresh_dir(spark, "timeline"))
    wh.write_erp_costs(costs.erp_upsert(erp.as_instants(erp.read_cost_log(spark, folder))))
    judged = webhooks.delivery_outcomes(with_headers_filled(read_table(spark, folder, LATE_DELIVERIES)), DEFAULT_SECRET)
    return run_timeline(spark, wh, read_feeds(spark, folder), written_table(spark, "judged_deliveries", judged))
