"""Queries over landed API response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import costs, history
from orderstar.operators.current import current_records, latest_per_key
from orderstar.operators.ordering import ordered_index
from orderstar.operators.validate import validate_records
from orderstar.plans import loads
from orderstar.plans.model import StarModel
from orderstar.plans.warehouse import Warehouse, written_table
from orderstar.session import ensure_session, fresh_dir
from orderstar.sources import erp
from orderstar.sources import pages as P
from orderstar.sources.tables import read_table


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    ensure_session(spark)
    return read_table(spark, folder, "api_pages")


def page_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Entity records of every successful extraction run, in page order."""
    return P.page_records(_pages(spark, folder))


def page_scan_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction runs that gave no records, with their error code."""
    return P.failed_runs(_pages(spark, folder))


def judged_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Page records judged by their entity's rules (rejects have a reason)."""
    recs = P.page_records(_pages(spark, folder)).withColumnRenamed("record", "payload")
    return validate_records(recs)


def page_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tables loaded from pages: per entity and GID the latest valid record, as written.

    Failed runs and rejected records are written as tables of their own.
    """
    written_table(spark, "failed_runs", page_scan_failures(spark, folder))
    judged = written_table(spark, "judged_records", judged_page_records(spark, folder))
    written_table(spark, "page_rejects", _rejected(judged))
    valid = judged.filter("valid")
    won = latest_per_key(valid, ["entity", "gid"], ["run_id", "page_no", "position"], ["payload"])
    return written_table(spark, "page_records", won.select(
        "entity", "gid", "run_id", "page_no", "position", "payload"))


def _rejected(judged: DataFrame) -> DataFrame:
    return judged.filter(~F.col("valid")).select(
        "entity", "run_id", "page_no", "position", "payload", "reason_path")


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Page records that break their entity's rules, with the failing field."""
    return _rejected(judged_page_records(spark, folder))


def refresh(spark: SparkSession, wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Write the records of API pages over a warehouse's raw tables and rebuild it, as a load of its own.

    Records replace what is held whatever their update time, and the feeds'
    bookmarks stay. One row per entity: counts of records, what they changed,
    and the status of the build, which is published if it passes every check.
    Runs that failed are stored with their error code under ``control/failed_runs``.
    """
    raw = wh.raw_records()
    load_id = (raw.agg(F.max("load_id")).first()[0] or 0) + 1
    P.failed_runs(pages).write.parquet(wh.path("control/failed_runs", f"load_id={load_id}"))
    records = written_table(spark, "page_records", P.page_records(pages))
    lines = ordered_index(records, ["run_id", "page_no", "position"], index_col="record_no").select(
        "entity", "record_no", F.lit(load_id).cast("bigint").alias("load_id"),
        F.current_timestamp().alias("extracted_at"), F.col("record").alias("payload"))
    result = loads.run_load(spark, wh, lines, load_id, wh.erp_costs(), full=True, archive=False, move_bookmarks=False)

    raw = wh.raw_records()
    held = latest_per_key(raw.filter(F.col("load_id") < load_id), ["entity", "gid"], ["load_id", "record_no"], ["payload"])
    effects = history.written_over(raw.filter(F.col("load_id") == load_id), held)
    counts = loads.result_frame(spark, result).select("entity", "rows_extracted", "rows_rejected", "status")
    return counts.join(effects, "entity", "left").fillna(0, ["added", "changed", "unchanged"]).select(
        "entity", "rows_extracted", "rows_rejected", "added", "changed", "unchanged", "status")


def api_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """What a refresh from the landed API pages changes in a warehouse loaded from the feeds."""
    wh = Warehouse(ensure_session(spark), fresh_dir(spark, "api-refresh"))
    wh.write_raw(current_records(StarModel(spark, folder).validated))
    wh.write_erp_costs(costs.erp_upsert(erp.as_instants(erp.read_cost_log(spark, folder))))
    return refresh(spark, wh, _pages(spark, folder))
