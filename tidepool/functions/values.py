"""Typed readings of text leaves, shared by the JSON and CSV decoders.

Messages carry every field as text; these expressions turn one text column
into a typed value, or NULL when the text is not of the accepted form.  They
are plain Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits.
INT_TEXT = r"^[+-]?[0-9]+\z"
# yyyy-MM-dd HH:mm:ss with an optional point and 1 to 6 fraction digits.
WALL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def int32_from_text(text: Column) -> Column:
    """Signed decimal text inside the 32-bit range as INT, else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def int64_from_text(text: Column) -> Column:
    """Signed decimal text inside the 64-bit range as BIGINT, else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("bigint"))


def wall_time_utc(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` read as a UTC wall time, else NULL.

    The zone is appended to the text before the cast, so the reading does not
    depend on the session time zone; impossible dates give NULL.
    """
    return F.when(text.rlike(WALL_TIME_TEXT), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def event_time_or_epoch(ts: Column) -> Column:
    """The event time, or 1970-01-01 00:00:00 UTC when it is NULL."""
    return F.coalesce(ts, F.timestamp_seconds(F.lit(0)))


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    return F.floor(
        (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)
    ).cast("bigint")
