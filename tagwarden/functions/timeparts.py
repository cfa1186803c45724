"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / MICROS_PER_DAY).cast("int"))
