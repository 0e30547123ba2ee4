"""Bid-log views: identified web traffic and the training and scoring rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.functions.timeparse import hour_of_day, is_late

BID_COLUMNS = ("source", "dt", "aguserid", "site", "time", "ip", "browser", "ua")


def web_bids(bid_log: DataFrame, day: str | None = None) -> DataFrame:
    """Identified web traffic of one day (or of all days).

    ``app`` must be false (a null ``app`` is dropped) and ``aguserid`` not null;
    the empty ``aguserid`` is kept. Both predicates and the day reach the
    Parquet scan as pushed filters.
    """
    cond = (F.col("app") == F.lit(False)) & F.col("aguserid").isNotNull()
    if day is not None:
        cond = (F.col("dt") == day) & cond
    return bid_log.where(cond).select(*BID_COLUMNS)


def with_hour(bids: DataFrame) -> DataFrame:
    """Adds ``hour`` (null when the time is missing or unreadable)."""
    return bids.withColumn("hour", hour_of_day(F.col("time")))


def training_bids(bid_log: DataFrame, day: str) -> DataFrame:
    """Rows a training profile counts: web bids of the day with ``site``,
    ``time``, ``ip`` and ``browser`` all present (the empty ``aguserid`` stays),
    and a readable hour. Columns ``aguserid, site, hour``; ``hour`` is null
    for an unreadable time, and ``site_activity`` skips those rows."""
    rows = web_bids(bid_log, day).where(
        F.col("site").isNotNull() & F.col("time").isNotNull()
        & F.col("ip").isNotNull() & F.col("browser").isNotNull())
    return with_hour(rows).select("aguserid", "site", "hour")


def scoring_rows(bid_log: DataFrame, day: str | None = None) -> DataFrame:
    """Web bids with a non-empty ``aguserid`` and their parsed ``hour``; nulls
    elsewhere are kept."""
    return with_hour(web_bids(bid_log, day).where(F.col("aguserid") != ""))


def scoring_bids(bid_log: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """Rows a candidate profile counts, and the rows set aside.

    Returns ``(rows, malformed)``: ``rows`` has ``aguserid, site, hour``
    (``site_activity`` skips rows whose hour is null); ``malformed`` keeps the
    full web-bid rows whose time is missing or unreadable.
    """
    rows = scoring_rows(bid_log, day)
    good = rows.select("aguserid", "site", "hour")
    bad = rows.where(F.col("hour").isNull()).select(*BID_COLUMNS)
    return good, bad


def typed_bids(bid_log: DataFrame) -> DataFrame:
    """Every bid row with its parsed ``hour`` and a ``late`` flag (time on a
    day before ``dt``)."""
    hour = hour_of_day(F.col("time"))
    return bid_log.select(*bid_log.columns, hour.alias("hour")).withColumn(
        "late", is_late(F.col("time"), F.col("dt"), F.col("hour")))
