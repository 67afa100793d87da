"""ISO 8601 instants from text.

Only the form ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and an optional
``Z`` or ``+HH:MM``/``-HH:MM`` offset is an instant; text without a zone is
read as UTC. Epoch numbers, bare dates and bare times are not instants, and
neither is an impossible calendar date such as February 30th.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def iso_instant(text: Column) -> Column:
    """The UTC instant named by ``text``, or NULL when it is not one."""
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def collected_instant(micros: int | None) -> dt.datetime | None:
    """The instant of collected ``unix_micros``, with its zone.

    A collected timestamp itself would be the host's local time, without a zone
    and ambiguous where clocks go back.
    """
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant; sessions run in UTC (see ``ensure_session``)."""
    return F.to_date(ts)
