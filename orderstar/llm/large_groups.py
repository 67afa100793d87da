"""Joins of rows with the groups they belong to, where a few groups may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it holds at least one in so many of all grouped rows; there are never more of them than this.
LARGE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row per ``key``, with its number of rows in ``size``.

    Large groups are sent to all tasks, so that their rows stay where they are;
    only the others are shuffled. ``groups`` is read several times: pass a written table.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * LARGE_SHARE >= total
    large, small = groups.filter(is_large), groups.filter(~is_large)
    met = rows.join(F.broadcast(large), key)
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(small, key, how)
    return met.unionByName(others)
