"""Parsers of the raw text logs: conversions, identity map and audience files.

Each parser returns a pair ``(rows, quarantine)``: the parsed rows and the raw
lines that are too short to read, with the folder columns that locate them.
Both are lazy DataFrames over the same scan; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.functions.text import drop_trailing_empty_split, trim_control

# Zero-based positions of the conversion line fields that the jobs read.
CONVERSION_FIELDS = {"cid": 0, "agsid": 6, "evid": 11, "channel": 23, "device": 24}
CONVERSION_MIN_FIELDS = 25


#: Position of the field that says when the conversion took place.
CONVERSION_TIME_FIELD = 1


def parse_conversions(conversion_log: DataFrame, **more: int) -> tuple[DataFrame, DataFrame]:
    """Typed conversion rows, one per well-formed line, repeats kept.

    Returns ``(rows, quarantine)``. ``rows`` has ``hour, cid_dir, cid, agsid,
    evid, channel, device, label`` (label is always 1), and further fields that ``more``
    names with their positions; ``quarantine`` keeps ``hour, cid_dir, line`` of lines
    with fewer than 25 fields.
    """
    parts = drop_trailing_empty_split(F.col("line"), "\t")
    base = conversion_log.select(
        F.col("hour"), F.col("cid").alias("cid_dir"), F.col("line"), parts.alias("_f"))
    good = F.size("_f") >= CONVERSION_MIN_FIELDS
    rows = base.where(good).select(
        "hour", "cid_dir",
        *[trim_control(F.col("_f")[i]).alias(name) for name, i in (CONVERSION_FIELDS | more).items()],
        F.lit(1).alias("label"),
    )
    quarantine = base.where(~good).select("hour", "cid_dir", "line")
    return rows, quarantine


def parse_id_map(id_map_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``(day, agsid, aguserid)`` pairs of the identity-map snapshots.

    Fields are trimmed of control characters; the empty ``aguserid`` is a
    valid value. Lines with fewer than two fields go to the quarantine with
    their day. Repeated lines of a day give one pair.
    """
    parts = drop_trailing_empty_split(F.col("line"), "\t")
    base = id_map_log.select("day", "line", parts.alias("_f"))
    good = F.size("_f") >= 2
    rows = (base.where(good)
            .select("day",
                    trim_control(F.col("_f")[0]).alias("agsid"),
                    trim_control(F.col("_f")[1]).alias("aguserid"))
            .distinct())
    quarantine = base.where(~good).select("day", "line")
    return rows, quarantine


def id_pairs(id_map_log: DataFrame, day: str) -> DataFrame:
    """Distinct ``(agsid, aguserid)`` pairs of one snapshot day."""
    pairs, _ = parse_id_map(id_map_log.where(F.col("day") == day))
    return pairs.select("agsid", "aguserid")


def parse_audience_lines(audience_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``agsid,tag`` pairs of staged audience files, without trimming.

    A line is kept when it splits on commas, trailing empty fields dropped,
    into exactly two fields; the agsid may be empty and repeats stay. Returns
    ``(rows, dropped)``; ``rows`` keeps the other input columns.
    """
    parts = drop_trailing_empty_split(F.col("line"), ",")
    others = [c for c in audience_lines.columns if c != "line"]
    base = audience_lines.select(*others, "line", parts.alias("_f"))
    good = F.size("_f") == 2
    rows = base.where(good).select(*others, F.col("_f")[0].alias("agsid"), F.col("_f")[1].alias("tag"))
    dropped = base.where(~good).select(*others, "line")
    return rows, dropped
