"""Behaviour profiles: per person, active hours, distinct sites and bid volume.

The bid log is first reduced to one row per ``(aguserid, site)`` holding a
24-bit mask of active hours and a bid count. That reduction runs map-side
before any shuffle, so a bot device with a tenth of all rows shrinks to one row
per site it visited before it meets the identity map. The person-level
profile then needs only mergeable aggregates: OR of hour masks, count of
site groups (a null site is one group), sum of bids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinseek.functions.bins import bid_bin, bid_hour_rate, site_bin, site_hour_rate

PROFILE_COLUMNS = ("hourcount", "sitecount", "sitenum", "bidcount", "bidnum",
                   "bidhourrate", "sitehourrate")


def site_activity(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, aguserid, site, hours_mask, bids)`` from ``aguserid, site, hour`` rows.

    Rows without an hour are not counted; a group with none left is dropped.
    Doing that inside the aggregation evaluates the hour once per row.
    """
    return rows.groupBy(*by, "aguserid", "site").agg(
        F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours_mask"),
        F.count("hour").alias("bids"),
    ).where(F.col("bids") > 0)


def profile_counts(pairs: DataFrame, activity: DataFrame, keys: Sequence[str],
                   on: Sequence[str] = ("aguserid",)) -> DataFrame:
    """Raw ``hourcount, sitecount, bidcount`` per key over the joined activity.

    ``pairs`` maps keys to devices (it must have ``aguserid``); every device's
    activity is credited once to each key it maps to. Keys without activity
    give no row. ``on`` are the join columns (the device, plus a day column
    when several days are profiled at once).

    There is one join, on the device. A device brings one row per site to it,
    however many bids it made, and adaptive execution splits the rows of a
    device that very many keys share.
    """
    links = pairs.select(*dict.fromkeys([*keys, *on]))
    return credited_counts(links.join(activity, list(on)), keys)


def credited_counts(credited: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``hourcount, sitecount, bidcount`` per key from activity rows that carry the keys."""
    per_site = credited.groupBy(*keys, "site").agg(F.bit_or("hours_mask").alias("hours_mask"), F.sum("bids").alias("bids"))
    return per_site.groupBy(*keys).agg(
        F.bit_count(F.bit_or("hours_mask")).cast("bigint").alias("hourcount"),
        F.count(F.lit(1)).alias("sitecount"),
        F.sum("bids").cast("bigint").alias("bidcount"),
    )


def with_bins(counts: DataFrame, bid_weight: Column | None = None) -> DataFrame:
    """Adds the four model bins to raw counts.

    ``bid_weight`` multiplies ``bidcount`` first (a seed's repeat conversions).
    """
    df = counts
    if bid_weight is not None:
        df = df.withColumn("bidcount", (F.col("bidcount") * bid_weight).cast("bigint"))
    return df.select(
        *[c for c in df.columns if c not in PROFILE_COLUMNS],
        "hourcount", "sitecount",
        site_bin(F.col("sitecount")).alias("sitenum"),
        "bidcount",
        bid_bin(F.col("bidcount")).alias("bidnum"),
        bid_hour_rate(F.col("bidcount"), F.col("hourcount")).alias("bidhourrate"),
        site_hour_rate(F.col("sitecount"), F.col("hourcount")).alias("sitehourrate"),
    )


def profile(pairs: DataFrame, activity: DataFrame, keys: Sequence[str] = ("agsid",),
            on: Sequence[str] = ("aguserid",)) -> DataFrame:
    """Full profile (counts and bins) per key."""
    return with_bins(profile_counts(pairs, activity, keys, on))
