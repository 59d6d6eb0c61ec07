"""Calendar expressions on zone-less timestamps.

All timestamps of the shop are ``TIMESTAMP_NTZ``.  These expressions only use
functions that treat NTZ values as local wall-clock time, so results do not
depend on the session time zone or daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds in one week, the unit of the retention offset.
SECONDS_PER_WEEK = 7 * 24 * 60 * 60
MICROS_PER_WEEK = SECONDS_PER_WEEK * 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ts: Column | str) -> Column:
    """Date of the Monday on or before the timestamp's date."""
    return F.trunc(_col(ts).cast("date"), "week")


def month_label(ts: Column | str) -> Column:
    """Year and month as ``yyyy-MM`` text."""
    return F.date_format(_col(ts).cast("date"), "yyyy-MM")


def week_offset(signup: Column | str, activity_week: Column | str) -> Column:
    """Whole weeks from the exact signup instant to 00:00 of ``activity_week``.

    Floors toward minus infinity, so activity in the signup week gives -1
    unless the signup was exactly Monday 00:00:00.
    """
    monday = _col(activity_week).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", _col(signup), monday)
    return F.floor(micros / F.lit(MICROS_PER_WEEK)).cast("int")


def ntz_literal(value: str) -> Column:
    """A zone-less timestamp literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(value).cast("timestamp_ntz")
