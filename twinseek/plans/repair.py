"""Bring stored candidate profiles up to date when more bids of their day land."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.operators.cohorts import CANDIDATE_COLUMNS, candidate_set
from twinseek.operators.profile import site_activity
from twinseek.plans.stages import StageStore
from twinseek.session import fresh_dir, list_names, save_rows
from twinseek.sources.bids import scoring_bids
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import id_pairs


class CandidateTable:
    """One row per person below ``root``: a first table, and small ones with the rows that replaced some of it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.store = StageStore(spark, self.root)

    def put(self, rows: DataFrame) -> None:
        """Add or replace the rows of the people in ``rows``; all others stay as they are stored."""
        stage = f"rows-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        attempt = self.store.new_attempt(stage)
        rows.write.parquet(attempt)
        self.store.commit(stage, attempt)

    def read(self) -> DataFrame | None:
        table = None
        for stage in list_names(self.spark, self.root):
            if stage.startswith("rows-") and (path := self.store.committed(stage)):
                rows = self.spark.read.parquet(path)
                table = rows if table is None else table.join(rows, "agsid", "left_anti").unionByName(rows)
        return table


def candidate_repair(spark: SparkSession, folder: str, day: str | None = None, since: str | None = None, out: str | None = None,
                     quarantine: str | None = None, report=print) -> DataFrame:
    """Profiles of the people whom bids that landed from ``since`` on touch, with their bid count before.

    ``out`` holds the day's stored profiles; without any, those of the earlier bids are built first.
    The arriving bids name the devices, these name people, and only their profiles are
    computed again, from all bids of all their devices. As nothing is added up, handling
    the same arrivals again leaves the table as it is. Arriving bids without a readable time
    go to ``quarantine`` and are counted.
    """
    tables = Tables(spark, folder)
    day = day or tables.default_day()
    landed_late = F.col("ingest_ts") >= F.lit(since or f"{day} 22:00:00").cast("timestamp_ntz")
    pairs = id_pairs(tables.id_map_log, day)
    table = CandidateTable(spark, out or fresh_dir(spark, "candidates"))
    if table.read() is None:
        table.put(candidate_set(pairs, site_activity(scoring_bids(tables.bid_log.where(~landed_late), day)[0])))
    arriving, malformed = scoring_bids(tables.bid_log.where(landed_late), day)
    path = quarantine or fresh_dir(spark, "quarantine", "bid_times")
    malformed.write.parquet(path)
    if n := spark.read.schema(malformed.schema).parquet(path).count():
        report(f"{n} arriving bids have no readable time and were set aside")
    devices = arriving.where("hour is not null").select("aguserid").distinct()
    people = pairs.join(devices, "aguserid", "left_semi").select("agsid").distinct()
    theirs = save_rows(pairs.join(people, "agsid", "left_semi"))
    bids, _ = scoring_bids(tables.bid_log, day)
    bids = bids.join(theirs.select("aguserid").distinct(), "aguserid", "left_semi")
    before = table.read().select("agsid", F.col("bidcount").alias("old_bidcount"))
    fixed = save_rows(candidate_set(theirs, site_activity(bids)).join(before, "agsid", "left").select(
        "agsid", F.coalesce("old_bidcount", F.lit(0)).cast("bigint").alias("old_bidcount"), *CANDIDATE_COLUMNS[1:]))
    table.put(fixed.select(*CANDIDATE_COLUMNS))
    return fixed
