"""Deduplication and current state of keyed records.

"Last write wins" needs an arrival order, which DataFrames do not have, so the
order columns are always explicit (for feeds: ``load_id`` then ``record_no``).
The latest row per key is taken with ``max_by`` in a grouped aggregate rather
than a window: the aggregate combines map-side, so a key holding a third of
all rows never has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order`` (lexicographic).

    Returns the key columns, the order columns and ``values`` (default: all
    other columns) of the winning row.
    """
    keys, order = list(keys), list(order)
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order]
    carried = list(order) + [v for v in values if v not in order]
    winner = F.max_by(F.struct(*carried), F.struct(*order)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in carried])


def dedup_keep_last(validated: DataFrame) -> DataFrame:
    """Per entity, load and GID, the ``record_no`` of the last valid line.

    Validation comes first, so an invalid later copy leaves the valid earlier
    one. Validity is folded into the aggregate rather than filtered first: a
    filter on a derived column would be pushed below the projection and parse
    every line twice.
    """
    kept = (validated.groupBy("entity", "load_id", "gid")
            .agg(F.max(F.when(F.col("valid"), F.col("record_no"))).alias("record_no")))
    return kept.filter(F.col("record_no").isNotNull())


def current_records(validated: DataFrame) -> DataFrame:
    """Raw state: per entity and GID the last valid line by (load_id, record_no).

    Columns: entity, gid, load_id, record_no, extracted_at, updated_at, payload.
    An older record sent later still wins: arrival order, not update time, decides.
    Validity leads the ordering key, so a GID's winner is valid whenever it has
    a valid line; groups without one are dropped after the aggregate. (A valid
    line always has a GID. Filtering on the GID itself would be pushed below the
    aggregate into the parse and evaluate it twice.)
    """
    won = latest_per_key(validated, ["entity", "gid"], ["valid", "load_id", "record_no"],
                         ["extracted_at", "updated_at", "payload"])
    return won.filter(F.col("valid")).drop("valid")
