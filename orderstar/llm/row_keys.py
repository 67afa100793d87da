"""Keys of single rows, for decisions that no column of theirs can carry: ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.session import fresh_dir

ROW = "_row_of_this_run"


def keyed_rows(rows: DataFrame) -> DataFrame:
    """The rows with a key of their own, which is unique and never null.

    They are written to the shared folder, so that a row has the same key whenever it is read.
    """
    folder = fresh_dir(rows.sparkSession, "keyed-rows")
    rows.withColumn(ROW, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(T.StructType([*rows.schema.fields, T.StructField(ROW, T.LongType())])).parquet(folder)
