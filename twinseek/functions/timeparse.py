"""Hour of day of the bid log's local ``time`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



# The second single-space token of a time, up to its first colon, is an
# integer surrounded only by control characters: one anchored pattern reads it.
_HOUR_TEXT = r"^[^ ]* [\x00-\x1f]*([+-]?[0-9]{1,9})[\x00-\x1f]*(?::| |\z)"


def hour_of_day(time: Column) -> Column:
    """Hour 0-23 of a ``yyyy-MM-dd HH:mm:ss`` text, or null when unreadable.

    The hour is the second single-space token, up to its first colon, trimmed.
    It must be a plain integer within 0-23: a ``T`` separator, a double space, a
    missing time or an hour such as 25 all give null. An unpadded ``7:5:3`` is
    read as 7. One regular-expression match per row.
    """
    text = F.regexp_extract(time, _HOUR_TEXT, 1)
    value = F.when(text != "", text.cast("int"))
    return F.when((value >= 0) & (value <= 23), value).cast("int")


def is_late(time: Column, dt: Column, hour: Column) -> Column:
    """A readable time whose calendar day is earlier than the day folder."""
    return F.coalesce(hour.isNotNull() & (F.substring(time, 1, 10) < dt), F.lit(False))
