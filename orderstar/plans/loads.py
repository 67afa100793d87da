"""Batch loads into a warehouse: incremental, full and replayed.

One run loads products, customers, then orders:

1. append a RUNNING audit row;
2. take feed lines at or after each entity's committed bookmark (all lines in
   a full run), judge them, and write the judged lines once, so every later
   step reads storage instead of re-parsing (and a lost executor only re-reads);
3. append rejects to the dead-letter table, never deduplicated;
4. keep the last valid record per GID and write it as this load's raw
   partition; optionally archive it as JSON lines;
5. rebuild staging and curated tables from the whole raw state, write them
   under the load, and run every quality gate over what was written;
6. only on success append new bookmarks; finish the audit row either way.

Only counts, bookmarks and gate results reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.timestamps import collected_instant
from orderstar.operators import intake, merge, quality
from orderstar.operators.current import latest_per_key
from orderstar.operators.validate import validate_records
from orderstar.plans.model import DEFAULT_AS_OF
from orderstar.plans.quarantine import set_aside
from orderstar.plans.rebuild import rebuild_from
from orderstar.plans.warehouse import Warehouse, committed_bookmarks
from orderstar.sources.feeds import ENTITIES, LOAD_ORDER

RUN_COLUMNS = ("entity string, rows_extracted bigint, rows_rejected bigint, rows_loaded bigint, "
               "status string, bookmark_after timestamp")


@dataclass
class RunResult:
    load_id: int
    status: str
    error: str | None
    rows: list[tuple]  # (entity, extracted, rejected, loaded, status, bookmark_after)
    build: str
    checked: bool = True  # all tables were built, whether or not they passed the checks


class LoadFailed(Exception):
    """A run that stopped at an error other than a failed check; ``result`` is what was audited."""

    def __init__(self, result: RunResult):
        self.result = result
        super().__init__(f"load {result.load_id}: {result.error}")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def current_bookmarks(wh: Warehouse) -> dict[str, dt.datetime | None]:
    rows = committed_bookmarks(wh.watermark_rows(), wh.audit_rows()).select("entity", F.unix_micros("last_updated_at").alias("at"))
    return {r["entity"]: collected_instant(r["at"]) for r in rows.collect()}


def archive_records(records: DataFrame, path: str) -> None:
    """Write records' original JSON text as UTF-8 lines per entity, load date and load id.

    Line breaks, which JSON allows between tokens only, become spaces. A
    partitioned write of no rows creates no partition folder, so an empty
    batch archives nothing.
    """
    one_line = F.translate("payload", "\r\n", "  ").alias("payload")
    (records.select("entity", F.to_date("extracted_at").alias("load_date"), "load_id", one_line)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("entity", "load_date", "load_id").text(path))


def rebuild(spark: SparkSession, wh: Warehouse, build: str, erp_costs: DataFrame,
            as_of: dt.date = DEFAULT_AS_OF, quarantine: bool = False) -> dict[str, DataFrame]:
    """Rebuild the ten star-schema tables from the whole raw state; returns them as written.

    Orders that arrived by webhook take part: per order the write made last wins.
    The winning records are written first, as the build's table ``raw.current``. If only
    later loads came since the last rebuild, it leaves out batch records that already
    counted then, whose staged rows are taken over. With ``quarantine``, records
    that would stop the build are set aside in ``raw.quarantine``.
    """
    def batch(loads: dict[int, str]) -> DataFrame:
        return wh.raw_records(loads).select(
            "entity", "gid", F.lit("batch").alias("source"), "load_id", F.col("extracted_at").alias("written_at"),
            F.col("record_no").alias("arrival"), "payload")

    hooks = wh.webhook_orders().select(
        F.lit("orders").alias("entity"), F.col("order_gid").alias("gid"), F.lit("webhook").alias("source"), "load_id",
        F.col("received_at").alias("written_at"), F.col("seq").alias("arrival"), "payload")
    loads = wh.committed_loads()
    earlier, built = (None, {}) if quarantine else wh.last_rebuild()
    added = {load_id: version for load_id, version in loads.items() if built.get(load_id) != version}
    if earlier is not None and built.keys() <= loads.keys() and all(load_id > max(built) for load_id in added):
        writes = merge.changed_writes(batch(added), batch(built), hooks)
    else:
        earlier, writes = None, merge.current_writes(batch(loads), hooks)
    current = wh.write_build(build, {"raw.current": writes})["raw.current"]
    if quarantine:
        current = set_aside(wh, build, current, as_of)
    tables = rebuild_from(spark, wh, build, current=current, erp_costs=erp_costs, as_of=as_of, earlier=earlier)
    if not quarantine:
        wh.note_rebuild(build, loads)
    return tables


def run_gates(tables: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Every gate's violation count over written tables."""
    return [(r["check_name"], r["violations"]) for r in quality.gates(quality.short_names(tables)).collect()]


def _take_in(wh: Warehouse, judged: DataFrame, kept: DataFrame, load_id: int, counts: dict) -> tuple[str, list[int]]:
    """Count a load's written lines by entity, append its rejects and stage its raw records, side by side.

    ``counts`` is filled even if another step fails: the audit names them.
    """
    def count() -> None:
        counted = intake.entity_counts(judged).withColumn("newest", F.unix_micros("max_valid_updated_at")).drop("max_valid_updated_at")
        counts.update({r["entity"]: r for r in counted.collect()})

    def reject() -> None:
        rejects = intake.number_rejects(
            intake.rejects(judged).withColumn("load_id", F.lit(load_id).cast("long")), start=wh.last_reject_id())
        wh.append_rejects(rejects.withColumnRenamed("reason_path", "reason"))

    with ThreadPoolExecutor(max_workers=3) as pool:
        staged = pool.submit(wh.stage_raw, kept.withColumn("load_id", F.lit(load_id).cast("long")))
        for step in (pool.submit(count), pool.submit(reject)):
            step.result()
        return staged.result()


def run_load(spark: SparkSession, wh: Warehouse, lines: DataFrame, load_id: int, erp_costs: DataFrame,
             full: bool = False, as_of: dt.date = DEFAULT_AS_OF, archive: bool = True,
             move_bookmarks: bool = True, quarantine: bool = False) -> RunResult:
    """One batch run over ``lines`` (feed rows of any of the three entities).

    ``move_bookmarks=False`` is for lines from elsewhere than the feeds, which say
    nothing about how far the feeds were read. ``quarantine=True`` publishes the
    rest when some records would stop the build.
    """
    wh.append_audit([(load_id, "start", "RUNNING", _now(), None, None, None, None, None)])
    old = dict.fromkeys(ENTITIES) | ({} if full else current_bookmarks(wh))
    counts: dict = {}
    build = f"load-{load_id}-{uuid.uuid4().hex[:12]}"
    try:
        # The lines of one load lie together in a feed's files: dealt out, all tasks take part in parsing them.
        judged = validate_records(lines.repartition("record_no"))
        if not full:
            judged = intake.incremental_inclusive(judged, intake.bookmark_frame(spark, old))
        work = wh.path("work", f"load_id={load_id}", "judged")
        judged.write.mode("overwrite").parquet(work)
        judged = spark.read.parquet(work)

        kept = latest_per_key(judged.filter("valid"), ["entity", "gid"], ["load_id", "record_no"],
                              ["extracted_at", "updated_at", "payload"])
        wh.commit_raw(*_take_in(wh, judged, kept, load_id, counts))
        if archive:
            archive_records(kept.withColumn("load_id", F.lit(load_id).cast("long")), wh.path("archive"))

        tables = rebuild(spark, wh, build, erp_costs, as_of, quarantine)
        quality.require_clean(run_gates(tables))
        failure = None
    except Exception as exc:  # audited below; anything but a rejected build is then raised again
        failure = exc
    error = f"{type(failure).__name__}: {failure}" if failure else None
    status = "FAILED" if failure else "SUCCESS"

    rows, marks = [], []
    for entity in LOAD_ORDER:
        c = counts.get(entity)
        extracted = c["rows_extracted"] if c else 0
        rejected = c["rows_rejected"] if c else 0
        loaded = c["rows_loaded"] if c else 0
        newest = collected_instant(c["newest"]) if c and move_bookmarks else None
        if status == "SUCCESS":
            after = newest if newest is not None else old.get(entity)
            if newest is not None:
                marks.append((entity, newest, load_id, _now()))
        else:
            after = None if full else old.get(entity)
        rows.append((entity, extracted, rejected, loaded, status, after))
    wh.append_watermarks(marks if status == "SUCCESS" else [])
    wh.append_audit([(load_id, "finish", status, _now(), sum(r[1] for r in rows),
                      sum(r[3] for r in rows), sum(r[2] for r in rows), error, build)])
    stopped = failure is not None and not isinstance(failure, quality.BuildRejected)
    result = RunResult(load_id, status, error, rows, build, checked=not stopped)
    if stopped:
        raise LoadFailed(result) from failure
    return result


def seed_bookmarks(wh: Warehouse, bookmarks: dict[str, dt.datetime | None]) -> None:
    """Store bookmarks left by an earlier system as committed rows of load 0."""
    wh.append_watermarks([(e, b, 0, _now()) for e, b in bookmarks.items() if b is not None])


def result_frame(spark: SparkSession, result: RunResult) -> DataFrame:
    return spark.createDataFrame(result.rows, RUN_COLUMNS)


def replay(spark: SparkSession, wh: Warehouse, lines: DataFrame, load_ids: list[int], erp_costs: DataFrame,
           as_of: dt.date = DEFAULT_AS_OF) -> list[RunResult]:
    """Runs load by load, each with the bookmarks the last successful run left.

    The loop is over load ids on the Spark driver; each run is distributed.
    Late lines below the bookmark are dropped; a failed run leaves bookmarks
    as they were, and raw rows are never deleted: what stops a rebuild stops the
    later ones, too, until a newer record replaces it.
    """
    return [audited_load(spark, wh, lines.filter(F.col("load_id") == load_id), load_id, erp_costs, as_of)
            for load_id in load_ids]


def audited_load(spark: SparkSession, wh: Warehouse, lines: DataFrame, load_id: int, erp_costs: DataFrame,
                 as_of: dt.date = DEFAULT_AS_OF) -> RunResult:
    """One incremental run of a series, which goes on after a failed one: errors stand in the audit."""
    try:
        return run_load(spark, wh, lines, load_id, erp_costs, as_of=as_of, archive=False)
    except LoadFailed as failed:
        return failed.result
