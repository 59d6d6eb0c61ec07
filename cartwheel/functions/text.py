"""Expressions for the search log's text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A local date-time as the search store exports it: date, a literal 'T',
# time, and an optional fraction of one to six digits; no zone.
LOCAL_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_local_datetime(text: Column | str) -> Column:
    """Parse ISO local date-time text to ``TIMESTAMP_NTZ``; NULL if unreadable.

    The pattern check rejects other shapes (a bare date, a zone, a space
    instead of 'T'); the cast then rejects impossible dates such as
    February 30th.  Parsing to NTZ never consults the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(LOCAL_DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def click_count(ids: Column | str) -> Column:
    """Number of entries of a click list, repeats counted; 0 when missing."""
    c = F.col(ids) if isinstance(ids, str) else ids
    return F.when(c.isNotNull(), F.size(c)).otherwise(F.lit(0)).cast("int")
