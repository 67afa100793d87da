"""Landed API response pages turned into entity records.

A run extracts one entity page by page. Its records are the edges of its data
pages in (page, position) order, up to and including the first page whose
``pageInfo.hasNextPage`` is false. Throttled pages carry no data and give no
rows. A run gives nothing and is reported as failed when its entity is not
known, when a page before its end carries any other error, or when no page
ends it. Node JSON is kept as text (read as a string, so extra keys survive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources.feeds import ENTITIES

THROTTLED = "THROTTLED"
PAGE_SCHEMA = (
    "data map<string, struct<edges: array<struct<node: string>>, "
    "pageInfo: struct<hasNextPage: boolean, endCursor: string>>>, "
    "errors array<struct<message: string, extensions: struct<code: string>>>"
)


def page_status(pages: DataFrame) -> DataFrame:
    """Per page: parsed edges, whether it ends its run, and its first non-throttle error code."""
    unique = pages.dropDuplicates(["run_id", "page_no"])
    p = unique.withColumn("_p", F.from_json("body", PAGE_SCHEMA))
    conn = F.col("_p.data")[F.col("entity")]
    errors = F.coalesce(F.col("_p.errors"), F.array())
    other = F.filter(errors, lambda e: F.coalesce(e["extensions"]["code"], F.lit("")) != F.lit(THROTTLED))
    answered = (F.size(errors) == 0) | (F.size(other) > 0)  # else throttled: such a page gives nothing
    return p.select(
        "run_id", "entity", "page_no",
        F.when(answered, conn["edges"]).alias("edges"),
        (answered & conn.isNotNull() & (conn["pageInfo"]["hasNextPage"] == F.lit(False))).alias("ends"),
        F.when(F.size(other) > 0, F.coalesce(other[0]["extensions"]["code"], F.lit("UNKNOWN")))
         .when(F.col("_p").isNull(), F.lit("UNPARSEABLE_PAGE")).alias("error_code"),
    )


def run_status(status: DataFrame) -> DataFrame:
    """Per run: its last kept page and, when it failed, why."""
    runs = status.groupBy("run_id", "entity").agg(
        F.min(F.when(F.col("ends"), F.col("page_no"))).alias("end_page"),
        F.min_by("error_code", F.when(F.col("error_code").isNotNull(), F.col("page_no"))).alias("_code"),
        F.min(F.when(F.col("error_code").isNotNull(), F.col("page_no"))).alias("_error_page"))
    failure = (F.when(~F.col("entity").isin(*ENTITIES), F.lit("unknown entity"))
               .when(F.col("_error_page").isNotNull()
                     & (F.col("end_page").isNull() | (F.col("_error_page") < F.col("end_page"))), F.col("_code"))
               .when(F.col("end_page").isNull(), F.lit("no final page")))
    return runs.select("run_id", "entity", "end_page", failure.alias("failure"))


def failed_runs(pages: DataFrame) -> DataFrame:
    """Runs that give no records, with their error code."""
    return run_status(page_status(pages)).filter(F.col("failure").isNotNull()).select(
        "run_id", "entity", F.col("failure").alias("error_code"))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per edge of the kept pages of successful runs: run, entity, page, position, record."""
    status = page_status(pages)
    ok = run_status(status).filter(F.col("failure").isNull()).select("run_id", "end_page")
    kept = status.join(ok, "run_id").filter(F.col("page_no") <= F.col("end_page"))
    rows = kept.select("run_id", "entity", "page_no", F.posexplode("edges").alias("position", "e"))
    return rows.select("run_id", "entity", "page_no", F.col("position").cast("int").alias("position"),
                       F.col("e.node").alias("record"))
