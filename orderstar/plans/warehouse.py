"""Folder layout of a warehouse on shared storage, and its table I/O.

Layout under the warehouse root::

    raw/records/version=<v>/load_id=<n>/entity=<e>/   deduplicated valid records of one load
    control/raw_commits/                  which version of each load counts
    control/rebuilds/                     which raw versions the tables of a rebuild were made from
    raw/rejects/load_id=<n>/              dead-letter rows of one load
    raw/erp_costs/<version>/              ERP cost table, a new version by each sync
    webhooks/                             tables of the webhook ingestion stream
    archive/entity=<e>/load_date=<d>/load_id=<n>/   JSON-line archive
    build/<build>/<table>/                staging and curated tables of one rebuild
    control/audit/                        start and finish rows of every run
    control/watermarks/                   bookmark rows, which count once their run succeeded
    control/erp_costs/                    versions of the ERP cost table, the newest is current
    control/numbers/                      one empty file per commit number

The raw records of a load count, for all entities at once, when its commit is
written: a load that stops half-way leaves readers the old state, and a repeated
one replaces exactly what it wrote before; only its rejects are added again. Raw
rows are never deleted. A build counts only once its run's audit row says SUCCESS:
``published`` reads the newest such build. Every run writes a build of its own,
so repeating a load never touches what readers see. What is newest follows the
numbers of commits, each of which only one run can take, never a host's clock.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.schemas import ERP_COSTS
from orderstar.session import ensure_session, fresh_dir

AUDIT_SCHEMA = ("load_id bigint, event string, status string, at timestamp, rows_extracted bigint, "
                "rows_loaded bigint, rows_rejected bigint, error string, build string, number bigint")
WATERMARK_SCHEMA = "entity string, last_updated_at timestamp, load_id bigint, at timestamp, number bigint"
RAW_SCHEMA = ("gid string, record_no bigint, extracted_at timestamp, updated_at timestamp, "
              "payload string, entity string, load_id bigint")
RAW_COLUMNS = [column.split()[0] for column in RAW_SCHEMA.split(", ")]
WEBHOOK_ORDER_SCHEMA = "order_gid string, seq bigint, received_at timestamp, payload string, load_id bigint"
COMMIT_SCHEMA = "number bigint, load_id bigint, version string"
VERSION_SCHEMA = "version string, at timestamp, number bigint"
REBUILD_SCHEMA = "number bigint, build string, load_id bigint, version string"
REJECT_SCHEMA = "reject_id bigint, entity string, payload string, reason string, load_id bigint"
#: Orders control rows; those written before commits were numbered come first, by time.
COMMIT_ORDER = ["number", "at"]


class Warehouse:
    """Paths and readers of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, rel: str, schema: str) -> DataFrame:
        """A table, or an empty one of ``schema`` when nothing was written yet."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(rel))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def take_number(self) -> int:
        """A commit number above all taken so far; its file can be created only once."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(self.path("control/numbers"))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.mkdirs(folder)
        number = max((int(file.getPath().getName()) for file in files.listStatus(folder)), default=0)
        while True:
            number += 1
            taken = hadoop.Path(folder, str(number))
            try:
                files.create(taken, False).close()
                return number
            except Py4JJavaError:
                if not files.exists(taken):
                    raise

    # raw layer
    def committed_loads(self) -> dict[int, str]:
        """The version that counts of each committed load: that of its newest commit."""
        commits = self._read("control/raw_commits", COMMIT_SCHEMA).groupBy("load_id").agg(F.max_by("version", "number").alias("version"))
        return {r.load_id: r.version for r in commits.collect()}

    def raw_records(self, loads: dict[int, str] | None = None) -> DataFrame:
        """The records of all committed loads, or of the given ones only."""
        loads = self.committed_loads() if loads is None else loads
        paths = [self.path("raw/records", f"version={version}", f"load_id={load_id}") for load_id, version in loads.items()]
        if not paths:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        return (self.spark.read.schema(f"{RAW_SCHEMA}, version string").option("basePath", self.path("raw/records")).parquet(*paths)
                .drop("version"))

    def stage_raw(self, records: DataFrame) -> tuple[str, list[int]]:
        """Write records that no reader sees yet: their version, and the loads they belong to."""
        version = uuid.uuid4().hex
        path = self.path("raw/records", f"version={version}")
        records.select(*RAW_COLUMNS).write.partitionBy("load_id", "entity").parquet(path)
        loads = self.spark.read.schema(RAW_SCHEMA).parquet(path).select("load_id").distinct().orderBy("load_id")
        return version, [r.load_id for r in loads.collect()]

    def commit_raw(self, version: str, loads: list[int]) -> None:
        """Make staged loads count, all of them with one file."""
        if loads:
            number = self.take_number()
            rows = [(number, load_id, version) for load_id in loads]
            self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("control/raw_commits"))

    def write_raw(self, records: DataFrame) -> None:
        """Write and commit the records of one or more loads."""
        self.commit_raw(*self.stage_raw(records))

    def rejects(self) -> DataFrame:
        return self._read("raw/rejects", REJECT_SCHEMA)

    def last_reject_id(self) -> int:
        """The greatest id among stored rejects; numbering goes on after it."""
        return self.rejects().agg(F.max("reject_id")).first()[0] or 0

    def append_rejects(self, rows: DataFrame) -> None:
        """Add dead-letter rows; a repeated load adds its rejects again, under new ids."""
        (rows.select("reject_id", "entity", "payload", "reason", "load_id").write.mode("append")
         .partitionBy("load_id").parquet(self.path("raw/rejects")))

    def erp_costs(self) -> DataFrame:
        """The current version of the cost table."""
        newest = self._read("control/erp_costs", VERSION_SCHEMA).agg(F.max_by("version", F.struct(*COMMIT_ORDER))).first()[0]
        if newest is None:
            return self.spark.createDataFrame([], ERP_COSTS)
        return self._read(f"raw/erp_costs/{newest}", ERP_COSTS)

    def write_erp_costs(self, costs: DataFrame) -> None:
        """Write a new version, then name it as current: readers never see a half-written table."""
        version = uuid.uuid4().hex
        costs.select("sku", "unit_cost", "on_hand", "erp_updated_at").write.parquet(
            self.path("raw/erp_costs", version))
        now = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(version, now, self.take_number())], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path("control/erp_costs"))

    def webhook_orders(self) -> DataFrame:
        """Orders that the ingestion stream under ``webhooks`` processed."""
        return self._read("webhooks/raw_orders", WEBHOOK_ORDER_SCHEMA)

    # control tables
    def audit_rows(self) -> DataFrame:
        return self._read("control/audit", AUDIT_SCHEMA)

    def append_audit(self, rows: list[tuple]) -> None:
        number = self.take_number()
        self.spark.createDataFrame([(*row, number) for row in rows], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path("control/audit"))

    def watermark_rows(self) -> DataFrame:
        return self._read("control/watermarks", WATERMARK_SCHEMA)

    def append_watermarks(self, rows: list[tuple]) -> None:
        if rows:
            number = self.take_number()
            self.spark.createDataFrame([(*row, number) for row in rows], WATERMARK_SCHEMA).coalesce(1).write.mode("append").parquet(
                self.path("control/watermarks"))

    # builds
    def build_path(self, build: str, table: str) -> str:
        return self.path("build", build, table.replace(".", "_"))

    def write_build(self, build: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write every table of a rebuild and return them read back from storage."""
        out = {}
        for name, df in tables.items():
            df.write.parquet(self.build_path(build, name))
            out[name] = self.spark.read.parquet(self.build_path(build, name))
        return out

    def note_rebuild(self, build: str, loads: dict[int, str]) -> None:
        """Remember which raw versions a build holds, once all its tables are written."""
        if loads:
            number = self.take_number()
            rows = [(number, build, load_id, version) for load_id, version in loads.items()]
            self.spark.createDataFrame(rows, REBUILD_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("control/rebuilds"))

    def last_rebuild(self) -> tuple[str | None, dict[int, str]]:
        """The newest build whose tables are all written, and the raw versions it holds."""
        noted = self._read("control/rebuilds", REBUILD_SCHEMA).groupBy("number", "build").agg(
            F.collect_list(F.struct("load_id", "version")).alias("loads"))
        newest = noted.agg(F.max_by(F.struct("build", "loads"), "number").alias("r")).first().r
        return (None, {}) if newest is None else (newest.build, dict(map(tuple, newest.loads)))

    def published(self, table: str) -> DataFrame | None:
        """A staging or curated table of the newest successful build; None before the first one."""
        newest = succeeded(self.audit_rows()).agg(F.max_by("build", F.struct(*COMMIT_ORDER))).first()[0]
        return None if newest is None else self.spark.read.parquet(self.build_path(newest, table))


def written_table(spark: SparkSession, label: str, rows: DataFrame) -> DataFrame:
    """``rows`` written as a table in a new folder of the shared folder, and read back."""
    ensure_session(spark)
    path = f"{fresh_dir(spark, label)}/{label}"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def succeeded(audit: DataFrame) -> DataFrame:
    """Finish rows of successful runs."""
    return audit.filter((F.col("event") == "finish") & (F.col("status") == "SUCCESS"))


def committed_bookmarks(watermarks: DataFrame, audit: DataFrame) -> DataFrame:
    """The current bookmark per entity: its latest appended row (setting overwrites).

    A run's bookmarks count once the run succeeded; those of an earlier system
    (load 0) and of the ERP sync (no load) always do.
    """
    loads = succeeded(audit).select("load_id").distinct()
    outside = F.coalesce(F.col("load_id"), F.lit(0)) == 0
    counted = watermarks.filter(outside).unionByName(
        watermarks.filter(~outside).join(loads, "load_id", "left_semi"))
    latest = counted.groupBy("entity").agg(
        F.max_by(F.struct("last_updated_at", "load_id"), F.struct(*COMMIT_ORDER, "load_id")).alias("w"))
    return latest.select("entity", F.col("w.last_updated_at").alias("last_updated_at"),
                         F.col("w.load_id").alias("set_by_load"))


def fold_audit(audit: DataFrame) -> DataFrame:
    """One row per run: its finish row if any, else its RUNNING start row."""
    ranked = audit.withColumn("_final", F.when(F.col("event") == "finish", 1).otherwise(0))
    latest = ranked.groupBy("load_id").agg(
        F.max_by(F.struct("status", "rows_extracted", "rows_loaded", "rows_rejected", "error"),
                 F.struct("_final", *COMMIT_ORDER)).alias("a"),
        F.min(F.when(F.col("event") == "start", F.col("at"))).alias("started_at"),
        F.max(F.when(F.col("event") == "finish", F.col("at"))).alias("finished_at"))
    return latest.select("load_id", "a.status", "a.rows_extracted", "a.rows_loaded", "a.rows_rejected",
                         "a.error", "started_at", "finished_at")
