"""Exact deduplication as a stateful stream.

Digests of the texts are landed in the shared folder and streamed through keyed
state on disk that never expires. For each digest the state holds a stable
identifier (the document that stays), the locator of its content (the file it
was read from) and a count; copies are combined in each task before the
shuffle, so no key is hot. Where a digest was hit again, the full texts are
compared, so that two texts that share a digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.session import fresh_dir
from orderstar.sources.tables import read_table

ARRIVALS = "doc_id bigint, digest binary, file string"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else each of the many small stores reserves megabytes of disk that it never fills.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def stream_classes(spark: SparkSession, arrivals: str, root: str, max_files: int | None = None) -> DataFrame:
    """Run landed digests through the state under ``root``; one row per digest seen so far.

    A later call with the same folders goes on where the last one ended.
    """
    reader = spark.readStream.schema(ARRIVALS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    classes = reader.parquet(arrivals).groupBy("digest").agg(
        F.max(F.struct("doc_id", "file")).alias("keeper"), F.count("*").alias("copies"))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/classes/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        (classes.writeStream.outputMode("update").option("checkpointLocation", f"{root}/state")
         .trigger(availableNow=True).foreachBatch(save).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    seen = spark.read.schema("digest binary, keeper struct<doc_id: bigint, file: string>, copies bigint, batch int")
    return seen.parquet(f"{root}/classes").groupBy("digest").agg(
        F.max("keeper").alias("keeper"), F.max("copies").alias("copies"))


def _repeated(docs: DataFrame, digest: Callable[[Column], Column], root: str, max_files: int | None = None) -> DataFrame:
    """The digests that several rows have, with the file of the one that stays; what arrived is left under ``root``."""
    (docs.select(F.col("doc_id").cast("long"), digest(F.col("text")).alias("digest"), F.input_file_name().alias("file"),
                 F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")).write.parquet(f"{root}/arrivals"))
    classes = stream_classes(docs.sparkSession, f"{root}/arrivals", root, max_files)
    return classes.filter("copies > 1").select("digest", F.col("keeper.file").alias("keep_file"))


def find_copies(docs: DataFrame, digest=text_digest, max_files: int | None = None) -> DataFrame:
    """Which documents have equal texts; the one with the largest ``doc_id`` stays.

    One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256,
    keep_file``. Null and empty texts are equal; rows that repeat a ``doc_id``
    count each, and one row of each text is kept; an empty table gives no rows.
    """
    spark = docs.sparkSession
    root = fresh_dir(spark, "exact-dedup")
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select(F.col("doc_id").cast("long"), digest(F.col("text")).alias("digest"), text.alias("text"))
    hit = _repeated(docs, digest, root, max_files)
    hashed.join(hit, "digest").withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/members")
    members = spark.read.schema("digest binary, doc_id bigint, text string, keep_file string, row bigint").parquet(f"{root}/members")
    equal = members.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("group_size"))
    judged = (members.join(equal, ["digest", "text"])
              .select("doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keeper.row")).alias("kept"),
                      F.sha2("text", 256).alias("text_sha256"), "keep_file"))
    arrived = spark.read.schema(f"{ARRIVALS}, text_sha256 string").parquet(f"{root}/arrivals")
    single = (arrived.join(hit, "digest", "left_anti")
              .select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                      F.lit(True).alias("kept"), "text_sha256", F.col("file").alias("keep_file")))
    return single.unionByName(judged)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row of each text, that with the largest ``doc_id``; all columns stay.

    Whole rows are chosen, so ``doc_id`` may be null or repeated.
    """
    hit = _repeated(docs, text_digest, fresh_dir(docs.sparkSession, "exact-dedup")).select("digest")
    rows = docs.select(text_digest(F.col("text")).alias("digest"), F.struct(*docs.columns).alias("row"))
    chosen = (rows.join(hit, "digest").groupBy("digest", F.coalesce("row.text", F.lit("")).alias("text"))
              .agg(F.max_by("row", F.struct("row.doc_id")).alias("row")))
    return rows.join(hit, "digest", "left_anti").select("row.*").unionByName(chosen.select("row.*"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The decision on every document of a corpus folder."""
    return find_copies(read_table(spark, folder, "documents"))
