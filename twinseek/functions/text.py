"""Splitting and trimming rules of the raw text logs.

The logs were produced by JVM tools whose ``split`` drops trailing empty fields
and whose ``trim`` removes every leading and trailing character with code <= 32
(spaces, tabs, carriage returns and other control characters). Spark's own
``split`` keeps trailing empty fields and ``trim`` removes spaces only, so both
rules are spelled out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of characters with code 0-32.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def trim_control(col: Column) -> Column:
    """Remove leading and trailing characters of code 0-32."""
    return F.regexp_replace(col, _CONTROL_EDGES, "")


def drop_trailing_empty_split(col: Column, sep: str) -> Column:
    """Split on a single-character separator, dropping trailing empty fields.

    Removing the trailing run of separators first leaves exactly the fields a
    JVM ``split`` keeps (a line of separators only gives one empty field, which
    every reader here treats as too short either way).
    """
    escaped = "\\" + sep if sep in ".|[]()*+?^$\\{}" else sep
    return F.split(F.regexp_replace(col, escaped + "+\\z", ""), escaped)
