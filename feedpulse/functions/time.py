"""Time expressions that do not depend on the session time zone.

Days and fifteen-minute buckets are UTC.  They are computed from ``unix_micros`` so a
session set to another zone still gets UTC days; filters on the raw ``time`` column
use instant literals so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) / MICROS_PER_DAY).cast("int"))


def bucket_start(ts: Column | str, minutes: int = 15) -> Column:
    """Start of the ``minutes``-long bucket holding ``ts``, aligned to UTC midnight."""
    col = F.col(ts) if isinstance(ts, str) else ts
    width = minutes * MICROS_PER_MINUTE
    return F.timestamp_micros(F.floor(F.unix_micros(col) / width) * width)


def hm_label(ts: Column | str) -> Column:
    """``'HH:mm'`` of a timestamp in UTC (24-hour clock)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    minute_of_day = F.pmod(F.floor(F.unix_micros(col) / MICROS_PER_MINUTE), 1440)
    return F.format_string("%02d:%02d", (minute_of_day / 60).cast("int"), (minute_of_day % 60).cast("int"))


def in_instants(ts: Column | str, start, end) -> Column:
    """``start <= ts < end`` with instant literals (pushed down to Parquet)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= F.lit(start)) & (col < F.lit(end))
