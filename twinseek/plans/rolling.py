"""Profiles over the last days, from stored daily activity."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.operators.cohorts import CANDIDATE_COLUMNS
from twinseek.operators.profile import credited_counts, site_activity, with_bins
from twinseek.plans.stages import StageStore
from twinseek.session import fresh_dir
from twinseek.sources.bids import scoring_rows
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import parse_id_map

WINDOWS = (3, 7)


class ActivityStore:
    """Web activity per day, device and site below ``root``, dealt into buckets by device.

    A day's bids are read once, when the day is added. Later days only read what was stored, and
    joins on the device do not move it, as all days are dealt alike. ``buckets`` must stay the same
    for a root; size it so that a bucket of the longest window fits a task.
    """

    COLUMNS = "day string, aguserid string, site string, hours_mask int, bids bigint"

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.store = StageStore(spark, self.root)

    def add(self, bid_log: DataFrame, days: Sequence[str]) -> list[str]:
        """Store the activity of those days that are not stored yet; returns them."""
        new = [d for d in days if self.store.committed(f"day={d}") is None]
        if new:
            rows = scoring_rows(bid_log.where(F.col("dt").isin(new))).select(F.col("dt").alias("day"), "aguserid", "site", "hour")
            attempt, name = self.store.new_attempt("data"), f"activity_{uuid.uuid4().hex}"
            (site_activity(rows, ["day"]).repartition(self.buckets, "aguserid").write.bucketBy(self.buckets, "aguserid")
             .option("path", attempt).saveAsTable(name))
            self.spark.sql(f"DROP TABLE {name}")  # only the name; the files stay
            for day in new:
                self.store.commit(f"day={day}", attempt)
        return new

    def read(self, days: Sequence[str]) -> DataFrame:
        """Stored activity of the given days."""
        found: dict[str, list[str]] = {}
        for day in days:
            if attempt := self.store.committed(f"day={day}"):
                found.setdefault(attempt, []).append(day)
        out = None
        for attempt, mine in found.items():
            name = f"activity_{uuid.uuid4().hex}"
            self.spark.sql(f"CREATE TABLE {name} ({self.COLUMNS}) USING parquet CLUSTERED BY (aguserid) INTO {self.buckets} BUCKETS "
                           f"LOCATION '{attempt}'")
            rows = self.spark.table(name).where(F.col("day").isin(mine))
            self.spark.sql(f"DROP TABLE {name}")
            out = rows if out is None else out.unionByName(rows)
        return self.spark.createDataFrame([], self.COLUMNS) if out is None else out


def rolling_profiles(pairs: DataFrame, activity: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """``(day, window, ...candidate columns)``: profiles of each day's people over the days that end with it.

    ``pairs`` (``day, agsid, aguserid``) say who is profiled and who holds a device that day; earlier
    activity of the device counts for them. One join serves all days and windows.
    """
    age = F.datediff(F.to_date("day"), F.to_date("active_day"))
    joined = pairs.join(activity.withColumnRenamed("day", "active_day"), "aguserid").where(age.between(0, max(windows) - 1))
    fitting = F.filter(F.array(*map(F.lit, windows)), lambda w: w > age)
    credited = joined.select("day", F.explode(fitting).alias("window"), "agsid", "site", "hours_mask", "bids")
    return with_bins(credited_counts(credited, ["day", "window", "agsid"])).select("day", "window", *CANDIDATE_COLUMNS)


def rolling_profile(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Profiles of every day's people over its last three and last seven days of web bids.

    One day shows little of people who browse now and then. ``out`` keeps the daily activity, so a
    later run over more days reads only the new days' bids.
    """
    tables = Tables(spark, folder)
    days = [r.dt for r in tables.bid_log.select("dt").distinct().where(
        F.col("dt").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date("dt", "yyyy-MM-dd").isNotNull()).collect()]
    store = ActivityStore(spark, out or fresh_dir(spark, "activity"))
    store.add(tables.bid_log, sorted(days))
    pairs, _ = parse_id_map(tables.id_map_log.where(F.col("day").isin(days)))
    return rolling_profiles(pairs, store.read(sorted(days)))
