"""Jobs over a landing folder that write a warehouse, returned as rows read back.

Every job writes under a fresh folder of the shared folder the session names
in ``spark.checkpoint.dir`` (see ``orderstar.session.fresh_dir``).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.timestamps import collected_instant
from orderstar.operators import costs, intake, quality
from orderstar.operators.current import current_records, latest_per_key
from orderstar.plans import loads
from orderstar.plans.erp import ERP_ENTITY, stored_bookmark
from orderstar.plans.model import DEFAULT_AS_OF, StarModel
from orderstar.plans.rebuild import write_star
from orderstar.plans.warehouse import Warehouse, committed_bookmarks, fold_audit
from orderstar.schemas import RAW_RECORDS
from orderstar.session import ensure_session, fresh_dir
from orderstar.sources import erp
from orderstar.sources.feeds import ENTITIES, FEED_COLUMNS, read_feeds
from orderstar.sources.tables import read_table


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    ensure_session(spark)
    return Warehouse(spark, fresh_dir(spark, label))


def _erp_table(spark: SparkSession, folder: str) -> DataFrame:
    return costs.erp_upsert(erp.as_instants(erp.read_cost_log(spark, folder)))


def _stored_feed_bookmarks(spark: SparkSession, folder: str) -> dict:
    rows = read_table(spark, folder, "bookmarks").select("entity", F.unix_micros("last_updated_at").alias("at")).collect()
    found = {r["entity"]: collected_instant(r["at"]) for r in rows}
    return {e: found.get(e) for e in ENTITIES}


def _one_run(spark: SparkSession, folder: str, full: bool, label: str) -> DataFrame:
    wh = _warehouse(spark, label)
    costs_table = _erp_table(spark, folder)
    wh.write_erp_costs(costs_table)
    if not full:
        loads.seed_bookmarks(wh, _stored_feed_bookmarks(spark, folder))
    result = loads.run_load(spark, wh, read_feeds(spark, folder), 1, wh.erp_costs(), full=full)
    return loads.result_frame(spark, result)


def batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental load of every feed line from the stored bookmarks."""
    return _one_run(spark, folder, full=False, label="batch-load")


def full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """One full load: bookmarks ignored, every line taken, bookmarks set from the data."""
    return _one_run(spark, folder, full=True, label="full-reload")


def replay_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse after replaying every load of the feeds in order."""
    wh = _warehouse(spark, "replay")
    wh.write_erp_costs(_erp_table(spark, folder))
    lines = read_feeds(spark, folder)
    ids = [r[0] for r in lines.select("load_id").distinct().orderBy("load_id").collect()]
    results = loads.replay(spark, wh, lines, ids, wh.erp_costs())
    rows = [(r.load_id, *row) for r in results for row in r.rows]
    spark.createDataFrame(rows, "load_id bigint, " + loads.RUN_COLUMNS).write.parquet(wh.path("control/run_results"))
    return wh


def incremental_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and entity: counts, run status and the bookmark after the run."""
    wh = replay_warehouse(spark, folder)
    return spark.read.parquet(wh.path("control/run_results"))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One folded audit row per replayed run."""
    wh = replay_warehouse(spark, folder)
    return fold_audit(wh.audit_rows()).select(
        "load_id", "status", "rows_extracted", "rows_loaded", "rows_rejected", "error")


def latest_load(spark: SparkSession, folder: str) -> DataFrame:
    """Status of the most recent replayed run."""
    wh = replay_warehouse(spark, folder)
    return fold_audit(wh.audit_rows()).orderBy(F.col("load_id").desc()).limit(1).select("load_id", "status")


def watermark_state(spark: SparkSession, folder: str) -> DataFrame:
    """Committed bookmark per entity after the replay; NULL before any successful load."""
    wh = replay_warehouse(spark, folder)
    entities = spark.createDataFrame([(e,) for e in ENTITIES], "entity string")
    return entities.join(committed_bookmarks(wh.watermark_rows(), wh.audit_rows()), "entity", "left").select(
        "entity", "last_updated_at", "set_by_load")


def _rebuilt(spark: SparkSession, folder: str, label: str) -> dict[str, DataFrame]:
    wh = _warehouse(spark, label)
    return write_star(StarModel(spark, folder), wh, "star")


def star_schema_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four staging and six curated tables; one row per table with its row count."""
    built = _rebuilt(spark, folder, "rebuild")
    rows = [(name, df.count()) for name, df in built.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every gate's violation count over the written star schema."""
    return quality.gates(quality.short_names(_rebuilt(spark, folder, "quality")))


def run_quality_report(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """The quality job: counts every gate and raises one error naming all failures."""
    counts = [(r["check_name"], r["violations"]) for r in quality_report(spark, folder).collect()]
    quality.require_clean(counts)
    return counts


def rebuild_with_quarantine(spark: SparkSession, wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild and publish a warehouse from its raw tables as a run of its own; returns the records set aside."""
    run = (wh.raw_records().agg(F.max("load_id")).first()[0] or 0) + 1
    nothing = spark.createDataFrame([], RAW_RECORDS).select(*FEED_COLUMNS)
    result = loads.run_load(spark, wh, nothing, run, wh.erp_costs(), full=True, as_of=as_of, archive=False,
                            move_bookmarks=False, quarantine=True)
    return spark.read.parquet(wh.build_path(result.build, "raw.quarantine"))


def quarantine_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Records that would break the warehouse, with the reason; all others are rebuilt, checked and published."""
    wh = _warehouse(spark, "quarantine")
    wh.write_raw(current_records(StarModel(spark, folder).validated))
    wh.write_erp_costs(_erp_table(spark, folder))
    return rebuild_with_quarantine(spark, wh)


def reject_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Append every invalid feed line to a dead-letter table per load; rows read back."""
    wh = _warehouse(spark, "rejects")
    numbered = intake.number_rejects(intake.rejects(StarModel(spark, folder).validated), start=wh.last_reject_id())
    wh.append_rejects(numbered.withColumnRenamed("reason_path", "reason"))
    return wh.rejects().select("reject_id", "entity", "payload", F.col("reason").alias("reason_path"), "load_id")


def write_archive(spark: SparkSession, folder: str, path: str) -> str:
    """Write each load's valid, deduplicated records of every feed as JSON lines under ``path``."""
    valid = StarModel(spark, folder).validated.filter("valid")
    kept = latest_per_key(valid, ["entity", "load_id", "gid"], ["record_no"], ["extracted_at", "payload"])
    loads.archive_records(kept, path)
    return path


def jsonl_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each load's valid deduplicated records as JSON lines; the archive read back."""
    wh = _warehouse(spark, "archive")
    back = spark.read.text(write_archive(spark, folder, wh.path("archive")))
    return back.select(
        "entity", F.col("load_date").cast("date").alias("load_date"), F.col("load_id").cast("long").alias("load_id"),
        F.get_json_object("value", "$.id").alias("gid"), F.col("value").alias("payload"))


def erp_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Pull ERP changes after the erp_costs bookmark, upsert them by SKU, advance the bookmark."""
    wh = _warehouse(spark, "erp-sync")
    result = sync_costs(spark, wh, erp.read_cost_log(spark, folder), stored_bookmark(spark, folder, ERP_ENTITY))
    return result[0]


def sync_costs(spark: SparkSession, wh: Warehouse, log: DataFrame, bookmark: dt.datetime | None):
    """The ERP sync job: returns (synced rows read back, rows synced, new bookmark).

    The pull is pushed down to the source as ``updated_at > bookmark``; an empty
    pull keeps the bookmark. The bookmark row is written once the cost table is.
    """
    pulled = erp.as_instants(erp.changed_after(log, bookmark))
    synced = costs.erp_upsert(pulled)
    merged = costs.erp_upsert(pulled, wh.erp_costs())
    wh.write_erp_costs(merged)
    newest = collected_instant(pulled.agg(F.unix_micros(F.max("updated_at"))).first()[0])
    new_mark = max([b for b in (bookmark, newest) if b is not None], default=None)
    if newest is not None:
        wh.append_watermarks([(ERP_ENTITY, new_mark, None, dt.datetime.now(dt.timezone.utc))])
    synced_back = wh.erp_costs().join(synced.select("sku"), "sku", "left_semi")
    return synced_back, synced_back.count(), new_mark


__all__ = ["DEFAULT_AS_OF"]


def domain_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL and allowed-value checks on the replay's raw and control tables and the event ledger."""
    from orderstar.plans.webhooks import event_ledger
    with ThreadPoolExecutor(max_workers=1) as pool:  # the ledger needs nothing of the replay
        ledger = pool.submit(event_ledger, spark, folder)
        wh = replay_warehouse(spark, folder)
    checks = [
        quality.domain_violations("raw.records", wh.raw_records(),
                                  ["gid", "payload", "load_id", "extracted_at"]),
        quality.domain_violations("raw.rejects", wh.rejects(), ["reject_id", "entity", "payload", "reason", "load_id"]),
        quality.domain_violations("meta.load_audit", wh.audit_rows(), ["load_id", "status", "at"],
                                  {"status": quality.LOAD_STATUSES}),
        quality.domain_violations("meta.watermarks", wh.watermark_rows(), ["entity"]),
        quality.domain_violations("meta.webhook_events", ledger.result(),
                                  ["event_id", "hmac_valid", "status"], {"status": quality.EVENT_STATUSES}),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
