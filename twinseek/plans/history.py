"""Tables maintained by merging one day at a time: the person-device pair
history and each campaign's current tagged audience.

A table lives in a folder of versions. Merging day D reads the latest
committed version, combines it with D's rows, writes the result as a new
version and commits it together with the list of merged days. A day that is
already merged is skipped, so re-merging is harmless, and merging all days in
one step gives the same table as merging them one by one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.plans.stages import StageStore
from twinseek.session import fresh_dir
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import parse_audience_lines, parse_id_map


class MergedTable:
    """A day-merged table in ``root`` with its list of merged days."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = StageStore(spark, root)

    def _state(self) -> tuple[str | None, list[str]]:
        marker = self.store.committed("table")
        if marker is None:
            return None, []
        info = json.loads(marker)
        return info["path"], info["days"]

    def merged_days(self) -> list[str]:
        return self._state()[1]

    def read(self) -> DataFrame | None:
        path, _ = self._state()
        return None if path is None else self.spark.read.parquet(path)

    def commit(self, df: DataFrame, days: list[str]) -> None:
        attempt = self.store.new_attempt("table")
        df.write.parquet(attempt)
        self.store.commit("table", json.dumps({"path": attempt, "days": sorted(days)}))


# -- pair history -------------------------------------------------------------

def merge_pair_days(history: DataFrame | None, new_pairs: DataFrame) -> DataFrame:
    """Fold distinct ``(day, agsid, aguserid)`` pairs of one or more snapshot
    days into the history."""
    new = new_pairs.groupBy("agsid", "aguserid").agg(
        F.min("day").alias("f"), F.max("day").alias("l"), F.count(F.lit(1)).alias("n"))
    if history is None:
        return new.select("agsid", "aguserid", F.col("f").alias("first_day"), F.col("l").alias("last_day"),
                          F.col("n").cast("int").alias("days"))
    j = history.join(new, ["agsid", "aguserid"], "full")
    return j.select(
        "agsid", "aguserid",
        F.least(F.coalesce("first_day", "f"), F.coalesce("f", "first_day")).alias("first_day"),
        F.greatest(F.coalesce("last_day", "l"), F.coalesce("l", "last_day")).alias("last_day"),
        (F.coalesce("days", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("int").alias("days"))


def merge_snapshots(table: MergedTable, pairs: DataFrame, days: list[str]) -> list[str]:
    """Merge the given snapshot days that are not merged yet; returns them."""
    done = table.merged_days()
    pending = sorted(set(days) - set(done))
    if pending:
        table.commit(merge_pair_days(table.read(), pairs.where(F.col("day").isin(pending))), [*done, *pending])
    return pending


def id_pair_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge every identity snapshot not merged yet into the pair history.

    Pending days are folded in one step, which gives the same table as
    merging them one at a time in day order, for one table rewrite.
    """
    tables = Tables(spark, folder)
    pairs, _ = parse_id_map(tables.id_map_log)
    table = MergedTable(spark, out or fresh_dir(spark, "pair_history"))
    days = [r.day for r in tables.id_map_log.select("day").distinct().collect()]
    merge_snapshots(table, pairs, days)
    return table.read()


# -- audience upsert ----------------------------------------------------------

def merge_audience_days(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Fold staged audience lines of one or more days into the current audiences.

    Per key the latest day's tag wins, and within a day the greatest tag; an
    earlier day never replaces a later one.
    """
    new = rows.groupBy("cid", "agsid").agg(
        F.max(F.struct("day", "tag")).alias("t"), F.min("day").alias("f"), F.max("day").alias("l"))
    if current is None:
        return new.select("cid", "agsid", F.col("t.tag").alias("tag"), F.col("f").alias("first_day"),
                          F.col("l").alias("last_day"))
    j = current.join(new, ["cid", "agsid"], "full")
    newer = F.col("l").isNotNull() & (F.col("last_day").isNull() | (F.col("l") >= F.col("last_day")))
    return j.select(
        "cid", "agsid",
        F.when(newer, F.col("t.tag")).otherwise(F.col("tag")).alias("tag"),
        F.least(F.coalesce("first_day", "f"), F.coalesce("f", "first_day")).alias("first_day"),
        F.greatest(F.coalesce("last_day", "l"), F.coalesce("l", "last_day")).alias("last_day"))


def audience_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge every staged audience day not merged yet into the current audience
    table (pending days in one step, as for the pair history)."""
    tables = Tables(spark, folder)
    rows, _ = parse_audience_lines(tables.audience_lines)
    rows = rows.where(F.col("agsid") != "")
    table = MergedTable(spark, out or fresh_dir(spark, "audiences"))
    done = table.merged_days()
    days = [r.day for r in tables.audience_lines.select("day").distinct().collect()]
    pending = sorted(set(days) - set(done))
    if pending:
        table.commit(merge_audience_days(table.read(), rows.where(F.col("day").isin(pending))),
                     [*done, *pending])
    return table.read()


def audience_upsert_batch(rows: DataFrame) -> DataFrame:
    """The same table in one aggregation over all days (latest day, then
    greatest tag)."""
    latest = F.max(F.struct("day", "tag"))
    return rows.where(F.col("agsid") != "").groupBy("cid", "agsid").agg(
        latest.alias("t"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    ).select("cid", "agsid", F.col("t.tag").alias("tag"), "first_day", "last_day")
