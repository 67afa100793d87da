"""Shop global ids: ``gid://shopify/<Kind>/<n>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GID_PREFIX = "gid://shopify/"


def build_gid(kind: str, digits: Column) -> Column:
    """GID of ``kind`` from exact integer digits; '/None' when there are none."""
    return F.concat(F.lit(f"{GID_PREFIX}{kind}/"), F.coalesce(digits, F.lit("None")))


def supplied_or_built(supplied: Column, kind: str, digits: Column) -> Column:
    """The supplied GID when it is a non-empty string, else one built from the id."""
    return F.when(F.coalesce(F.length(supplied) > 0, F.lit(False)), supplied).otherwise(
        build_gid(kind, digits))
