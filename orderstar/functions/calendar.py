"""Calendar attributes of a date key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(d: Column) -> Column:
    """'YYYY-MM' label of a date."""
    return F.date_format(d, "yyyy-MM")


def iso_weekday(d: Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def day_abbrev(d: Column) -> Column:
    """English three-letter day name with a capital first letter (Mon ... Sun)."""
    return F.date_format(d, "EEE")
