"""Numbering and running sums over a global order, without a single-task window.

A window with no PARTITION BY (dense surrogate keys, one running total over all
orders) or with one huge partition (a wholesale customer, all guests) runs in a
single task. Here Spark's range exchange deals the rows, in order, to ranges.
They are written once with their place: the number of their range, and their
position in it. Numbers and sums are then taken range by range, and each range
starts from the totals of the ranges before it: a table with one row per range,
or per range and group.

As the places are written, a lost executor never changes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.session import fresh_dir

PLACE = "_place"
#: ``monotonically_increasing_id`` keeps the partition above, and the position below, this bit.
POSITION_BITS = 33


def _range() -> Column:
    return F.shiftright(PLACE, POSITION_BITS)


def in_order(df: DataFrame, order_cols: Sequence[str], ranges: int | None = None) -> DataFrame:
    """The rows, written in ascending order with their ``_place``.

    ``ranges`` fixes the number of ranges; by default it follows the size of the data.
    """
    spark, folder = df.sparkSession, fresh_dir(df.sparkSession, "in-order")
    dealt = df.repartitionByRange(ranges, *order_cols) if ranges else df.repartitionByRange(*order_cols)
    dealt.sortWithinPartitions(*order_cols).withColumn(PLACE, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.schema(T.StructType([*df.schema.fields, T.StructField(PLACE, T.LongType())])).parquet(folder)


def _with_earlier(rows: DataFrame, placed: DataFrame, group_cols: Sequence[str], total: Column, groups: DataFrame | None = None) -> DataFrame:
    """Add ``_earlier``: the total of the group's rows in earlier ranges, NULL where there are none.

    With it come the other columns of ``groups``, a table keyed by the group columns.
    """
    totals = placed.groupBy(_range().alias("_at"), *group_cols).agg(total.alias("_total"))
    before = Window.partitionBy(*group_cols).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.withColumn("_earlier", F.sum("_total").over(before)).drop("_total")
    earlier = earlier.filter("_earlier is not null") if groups is None else earlier.join(groups, list(group_cols), "left")
    earlier = earlier.withColumnsRenamed({g: f"_of_{i}" for i, g in enumerate(group_cols)})
    if not group_cols:
        earlier = F.broadcast(earlier)  # one row per range
    same = _range() == F.col("_at")
    for i, group in enumerate(group_cols):
        same &= F.col(group).eqNullSafe(F.col(f"_of_{i}"))
    return rows.join(earlier, same, "left").drop("_at", *[f"_of_{i}" for i in range(len(group_cols))])


def numbered(placed: DataFrame, index_col: str, group_cols: Sequence[str] = (), rows: DataFrame | None = None,
             groups: DataFrame | None = None) -> DataFrame:
    """Add 1, 2, ... in order, within each group if there are any; a NULL group counts as one.

    ``rows`` are the placed rows with further columns, if not ``placed`` itself.
    ``groups`` holds columns to add to the rows of each group: they come with the
    group's totals, so even those of a huge group are looked up range by range.
    """
    rows = placed if rows is None else rows
    if group_cols:
        own = F.row_number().over(Window.partitionBy(_range(), *group_cols).orderBy(PLACE))
    else:
        own = F.col(PLACE).bitwiseAND((1 << POSITION_BITS) - 1) + 1
    joined = _with_earlier(rows.withColumn("_own", own), placed, group_cols, F.count(F.lit(1)), groups)
    return joined.withColumn(index_col, (F.col("_own") + F.coalesce("_earlier", F.lit(0))).cast("long")).drop("_own", "_earlier")


def running_sum(placed: DataFrame, column: str, out: str, group_cols: Sequence[str] = (), rows: DataFrame | None = None) -> DataFrame:
    """Add the sum of ``column`` up to and including each row, within its group; NULLs are passed over, as by SQL ``sum``."""
    rows = placed if rows is None else rows
    so_far = Window.partitionBy(_range(), *group_cols).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = _with_earlier(rows.withColumn("_own", F.sum(column).over(so_far)), placed, group_cols, F.sum(column))
    return joined.withColumn(out, F.coalesce(F.col("_earlier") + F.col("_own"), "_own", "_earlier")).drop("_own", "_earlier")


def ordered_index(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (), index_col: str = "idx",
                  ranges: int | None = None) -> DataFrame:
    """Add ``row_number()`` over ``PARTITION BY group_cols ORDER BY order_cols``.

    Order keys should be unique within a group, or ties are numbered arbitrarily.
    """
    return numbered(in_order(df, order_cols, ranges), index_col, group_cols).drop(PLACE)
