"""How records and reports changed from load to load, and what the raw tables lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.calendar import year_month
from orderstar.functions.timestamps import utc_date
from orderstar.operators import staging
from orderstar.operators.current import latest_per_key
from orderstar.schemas import SUM_TYPE

RECORDS_PER_BLOCK = 1_000_000


def load_versions(judged: DataFrame) -> DataFrame:
    """The last valid record of each id in each load."""
    won = latest_per_key(judged, ["entity", "gid", "load_id"], ["valid", "record_no"], ["payload"])
    return won.filter("valid").drop("valid")


def revenue_restatements(versions: DataFrame, loads: DataFrame) -> DataFrame:
    """Orders and revenue of each month as they stood after each load, and the change since the load before.

    ``versions`` holds one row per ``order_gid`` and ``load_id`` with
    ``processed_at`` and ``total_amount``; ``loads`` every ``load_id`` to report.
    A version adds to its month when it lands and is taken off again when the
    order's next version replaces it, so only changes are summed, and no state
    of any load is built in full. Months that a load did not touch repeat their figures.
    """
    next_version = F.lead("load_id").over(Window.partitionBy("order_gid").orderBy("load_id"))
    dated = versions.select("load_id", year_month(utc_date(F.col("processed_at"))).alias("year_month"),
                            "total_amount", next_version.alias("replaced_in"))
    lands = F.struct("load_id", F.lit(1).alias("n"), F.col("total_amount").alias("amount"))
    leaves = F.struct(F.col("replaced_in").alias("load_id"), F.lit(-1).alias("n"), (-F.col("total_amount")).alias("amount"))
    changes = (dated.select("year_month", F.explode(F.array(lands, leaves)).alias("c"))
               .filter(F.col("c.load_id").isNotNull())
               .groupBy("c.load_id", "year_month").agg(F.sum("c.n").alias("n"), F.sum("c.amount").alias("amount")))

    # One row per load: small enough for a window over all of them.
    runs = loads.select("load_id").distinct().select(
        "load_id", F.row_number().over(Window.orderBy("load_id")).alias("run"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("last_run"))
    month = Window.partitionBy("year_month").orderBy("run")
    steps = changes.join(runs, "load_id").select(
        "year_month", "run", "n", "amount", F.sum("n").over(month).alias("orders"),
        F.sum("amount").over(month).alias("revenue"),
        F.coalesce(F.lead("run").over(month) - 1, F.col("last_run")).alias("until"))
    filled = steps.withColumn("at", F.explode(F.sequence("run", "until")))
    changed = F.col("at") == F.col("run")
    listed = filled.filter((F.col("orders") > 0) | (changed & (F.col("orders") > F.col("n"))))
    return listed.join(runs.select("load_id", F.col("run").alias("at")), "at").select(
        "load_id", "year_month", F.col("orders").cast("bigint").alias("orders"),
        F.col("revenue").cast(SUM_TYPE).alias("revenue"),
        F.when(changed, F.col("amount")).otherwise(0).cast(SUM_TYPE).alias("change"))


def order_line_changes(versions: DataFrame) -> DataFrame:
    """By load, each distinct order line whose number of copies changed, and by how much.

    ``versions`` are the records of ``load_versions``. A version's lines come with
    its load and go when the order's next version lands, so no state is built
    in full, and lines that stay the same cancel out.
    """
    next_version = F.lead("load_id").over(Window.partitionBy("gid").orderBy("load_id"))
    lines = staging.stg_order_items(versions.withColumn("replaced_in", next_version), "load_id", "replaced_in")
    line = [c for c in lines.columns if c not in ("load_id", "replaced_in")]
    steps = F.array(F.struct("load_id", F.lit(1).alias("copies")), F.struct(F.col("replaced_in").alias("load_id"), F.lit(-1).alias("copies")))
    changes = lines.select(*line, F.explode(steps).alias("c")).filter(F.col("c.load_id").isNotNull())
    return (changes.groupBy("c.load_id", *line).agg(F.sum("c.copies").alias("copies"))
            .filter(F.col("copies") != 0))


def reject_resolution(judged: DataFrame, records_per_block: int = RECORDS_PER_BLOCK) -> DataFrame:
    """What became of each rejected line: ``replaced``, ``outdated``, ``missing`` or ``unknown``.

    ``replaced``: a valid line of the same id came later (``replaced_by`` is the
    first such); ``outdated``: only earlier ones exist; ``missing``: there is
    none; ``unknown``: the rejected line has no readable id. ``judged`` is read
    twice, so pass a written table. The next valid line is looked up within
    blocks of record numbers and then between blocks, so an id with very many
    lines is never sorted in one task.
    """
    lines = judged.select("entity", "gid", "load_id", "record_no", "reason_path", "valid",
                          F.floor(F.col("record_no") / records_per_block).alias("block"))
    rejected = lines.filter(~F.col("valid"))
    ids = rejected.filter(F.col("gid").isNotNull()).select("entity", "gid").distinct()
    related = lines.join(ids, ["entity", "gid"], "left_semi")

    block = ["entity", "gid", "load_id", "block"]
    valid_no = F.when(F.col("valid"), F.col("record_no"))
    from_end = Window.partitionBy(*block).orderBy(F.desc("record_no")).rowsBetween(Window.unboundedPreceding, -1)
    near = related.withColumn("next_near", F.last(valid_no, ignorenulls=True).over(from_end)).filter(~F.col("valid"))
    firsts = related.groupBy(*block).agg(F.min(valid_no).alias("first_valid"))
    later = (Window.partitionBy("entity", "gid").orderBy(F.desc("load_id"), F.desc("block"))
             .rowsBetween(Window.unboundedPreceding, -1))
    far = firsts.select(*block, F.last("first_valid", ignorenulls=True).over(later).alias("next_far"),
                        F.max("first_valid").over(Window.partitionBy("entity", "gid")).isNotNull().alias("held"))

    known = near.join(far, block).withColumn("replaced_by", F.coalesce("next_near", "next_far"))
    resolution = (F.when(F.col("replaced_by").isNotNull(), "replaced").when(F.col("held"), "outdated")
                  .otherwise("missing"))
    columns = ["entity", "record_no", "load_id", "gid", "reason_path", "resolution", "replaced_by"]
    unknown = rejected.filter(F.col("gid").isNull()).select(
        *columns[:5], F.lit("unknown").alias("resolution"), F.lit(None).cast("bigint").alias("replaced_by"))
    return known.withColumn("resolution", resolution).select(*columns).unionByName(unknown)


def raw_gaps(kept: DataFrame, full: DataFrame) -> DataFrame:
    """Records of the full raw state that the kept one lacks or holds with another text.

    Both hold one row per ``entity`` and ``gid`` with ``record_no``, ``updated_at`` and ``payload``.
    """
    held = kept.select("entity", "gid", F.col("record_no").alias("kept_record_no"),
                       F.col("updated_at").alias("kept_updated_at"), F.col("payload").alias("kept_payload"))
    both = full.join(held, ["entity", "gid"], "left").filter(~F.col("payload").eqNullSafe(F.col("kept_payload")))
    return both.select("entity", "gid", "kept_record_no", "kept_updated_at",
                       F.col("record_no").alias("full_record_no"), F.col("updated_at").alias("full_updated_at"))


def json_value(payload: str) -> Column:
    """A digest that equal JSON values share, whatever their key order, spacing or escapes."""
    return F.sha2(F.to_json(F.parse_json(payload)), 256)


def written_over(written: DataFrame, raw: DataFrame) -> DataFrame:
    """Per entity, how many written records are new to ``raw``, change its JSON value, or leave it as it was."""
    old = raw.select("entity", "gid", json_value("payload").alias("old"))
    both = written.select("entity", "gid", json_value("payload").alias("new")).join(old, ["entity", "gid"], "left")
    return both.groupBy("entity").agg(
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("old") != F.col("new")).alias("changed"),
        F.count_if(F.col("old") == F.col("new")).alias("unchanged"))


def raw_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Ids that two raw states do not hold alike: missing in one, of another load, or with another JSON value."""
    def state(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("entity", "gid", F.struct("load_id", json_value("payload").alias("value")).alias(name))

    both = state(left, "left").join(state(right, "right"), ["entity", "gid"], "full")
    return both.filter(~F.col("left").eqNullSafe(F.col("right"))).select("entity", "gid")
