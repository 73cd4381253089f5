"""Calendar expressions that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_day(timestamp: str) -> Column:
    """The UTC calendar date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(DAY_MICROS)).cast("int"))
