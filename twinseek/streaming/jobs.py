"""Streaming jobs.

Sources are Parquet folders watched by Spark's file stream source, so new
files are picked up as they land. Every running table is a merge of small
aggregates (sums, bit masks, minima), so each micro-batch is reduced on its own
and stored in a ``BatchLog`` below the job's output folder; reading the table
merges what the batches stored. No state is kept between batches, so late rows
of any age count. A stop and restart resumes from the checkpoint: committed
batches are skipped, so no row is lost or counted twice, and results do not
depend on how rows fall into batches.

Each job runs with ``availableNow`` by default (process what is there, then
stop). Pass ``trigger={"processingTime": "1 minute"}`` and ``wait=False`` to
keep it running: the call then returns the table as it is at that moment,
``current_table`` reads it again at any time, and ``spark.streams.active`` holds
the running queries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.config import CHANNEL, logical_clock, send_stamp
from twinseek.functions.tags import tag_message
from twinseek.functions.text import drop_trailing_empty_split, trim_control
from twinseek.functions.timeparse import hour_of_day
from twinseek.session import fresh_dir
from twinseek.sources.sinks import FolderSink, MessageSink
from twinseek.sources.textlogs import CONVERSION_FIELDS, CONVERSION_MIN_FIELDS, parse_audience_lines, parse_conversions
from twinseek.streaming.changelog import BatchLog, run_to_end, stream_path

# Fold a stream's stored batches into a snapshot once this many have piled up.
COMPACT_AFTER = 50


@dataclass(frozen=True)
class RunningTable:
    """A table that a stream keeps current.

    ``merge`` reduces rows to one per key; it gives the same result on the rows
    of one batch, of many, or on rows that it has reduced before. ``present``
    makes the table from merged rows.
    """

    merge: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame]


def current_table(spark: SparkSession, out: str, table: RunningTable, schema=None) -> DataFrame:
    """The table that the stream writing to ``out`` has reached.

    Before the first batch it is empty if the stored rows' ``schema`` is given,
    else an error.
    """
    stored = BatchLog(spark, f"{out.rstrip('/')}/updates").read(schema)
    if stored is None:
        raise ValueError(f"no batch has been stored below {out}")
    return table.present(table.merge(stored))


def _source(spark: SparkSession, path: str, max_files: int | None):
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


def _keep_current(rows: DataFrame, table: RunningTable, out: str, trigger: dict | None, wait: bool,
                  quarantine: DataFrame | None = None) -> DataFrame:
    """Run the stream of ``rows`` into ``table``, and that of set-aside lines into
    a Parquet folder beside it (exactly once, by the file sink's own log)."""
    spark = rows.sparkSession
    log = BatchLog(spark, f"{out}/updates")

    def store(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, table.merge(batch))
        if log.pending() >= COMPACT_AFTER:
            log.compact(table.merge)

    trigger = trigger or {"availableNow": True}
    queries = [rows.writeStream.foreachBatch(store).option("checkpointLocation", f"{out}/checkpoint")
               .trigger(**trigger).start()]
    if quarantine is not None:
        queries.append(quarantine.writeStream.format("parquet").option("path", f"{out}/quarantine")
                       .option("checkpointLocation", f"{out}/quarantine_checkpoint").trigger(**trigger).start())
    if wait:
        for query in queries:
            run_to_end(query)
    stored = table.merge(spark.createDataFrame([], rows.schema)).schema
    return current_table(spark, out, table, stored)


# -- bid activity ---------------------------------------------------------------

WEB_ACTIVITY = RunningTable(
    merge=lambda rows: rows.groupBy("dt", "aguserid", "site").agg(
        F.sum("bids").alias("bids"), F.bit_or("hours_mask").alias("hours_mask"),
        F.max("last_ingest").alias("last_ingest")),
    present=lambda sites: sites.groupBy("dt", "aguserid").agg(
        F.sum("bids").cast("bigint").alias("bids"),
        F.bit_count(F.bit_or("hours_mask")).cast("bigint").alias("hours"),
        F.count(F.lit(1)).alias("sites"),
        F.max("last_ingest").alias("last_ingest")))

HOURLY_BIDS = RunningTable(
    merge=lambda rows: rows.groupBy("dt", "source", "hour", "aguserid").agg(F.sum("bids").alias("bids")),
    present=lambda devices: devices.groupBy("dt", "source", "hour").agg(
        F.sum("bids").cast("bigint").alias("bids"),
        F.count(F.when(F.col("aguserid") != "", True)).alias("devices")))


def _identified_hours(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """Streamed web bids with a device ID (it may be empty) and a readable ``hour``."""
    bids = _source(spark, path, max_files)
    return (bids.where((F.col("app") == F.lit(False)) & F.col("aguserid").isNotNull())
            .withColumn("hour", hour_of_day(F.col("time"))).where(F.col("hour").isNotNull()))


def stream_web_bid_activity(spark: SparkSession, folder: str, out: str | None = None,
                            source: str | None = None, max_files: int | None = None,
                            trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Running per-device web activity per day: bids, distinct hours, distinct
    sites (null is one) and the latest ingest time."""
    out = (out or fresh_dir(spark, "streams", "web_activity")).rstrip("/")
    bids = _identified_hours(spark, source or f"{folder.rstrip('/')}/bid_log.parquet", max_files)
    rows = bids.where(F.col("aguserid") != "").select(
        "dt", "aguserid", "site", F.lit(1).cast("bigint").alias("bids"),
        F.expr("shiftleft(1, hour)").alias("hours_mask"), F.col("ingest_ts").alias("last_ingest"))
    return _keep_current(rows, WEB_ACTIVITY, out, trigger, wait)


def stream_hourly_bid_counts(spark: SparkSession, folder: str, out: str | None = None,
                             source: str | None = None, max_files: int | None = None,
                             trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Identified web bids and distinct non-empty devices per day, traffic
    source and hour, kept current as bids arrive."""
    out = (out or fresh_dir(spark, "streams", "hourly_bids")).rstrip("/")
    bids = _identified_hours(spark, source or f"{folder.rstrip('/')}/bid_log.parquet", max_files)
    rows = bids.select("dt", "source", "hour", "aguserid", F.lit(1).cast("bigint").alias("bids"))
    return _keep_current(rows, HOURLY_BIDS, out, trigger, wait)


# -- conversions and identity map --------------------------------------------------

CONVERSIONS = RunningTable(
    # The first copy carries its raw line, so that ties on the hour break on it.
    merge=lambda rows: rows.groupBy("cid_dir", "evid").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")),
    present=lambda events: events.select(
        "cid_dir", "evid", "first.hour", "first.cid", "first.agsid", "first.channel", "first.device", "copies"))

PAIR_HISTORY = RunningTable(
    merge=lambda rows: rows.distinct(),
    present=lambda days: days.groupBy("agsid", "aguserid").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days")))


def stream_conversion_ingest(spark: SparkSession, folder: str, out: str | None = None,
                             source: str | None = None, max_files: int | None = None,
                             trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """One row per (campaign folder, event): the earliest-filed copy (ties: the
    smallest raw line) and how many well-formed copies arrived. Short lines
    are quarantined."""
    out = (out or fresh_dir(spark, "streams", "conversions")).rstrip("/")
    lines = _source(spark, source or f"{folder.rstrip('/')}/conversion_log.parquet", max_files)
    _, bad = parse_conversions(lines)
    rows = _with_line(lines).select(
        "cid_dir", "evid", F.struct("hour", "_line", "cid", "agsid", "channel", "device").alias("first"),
        F.lit(1).cast("bigint").alias("copies"))
    return _keep_current(rows, CONVERSIONS, out, trigger, wait, bad)


def _with_line(lines: DataFrame) -> DataFrame:
    """Parsed conversion rows that keep their raw line as ``_line``."""
    parts = drop_trailing_empty_split(F.col("line"), "\t")
    base = lines.select("hour", F.col("cid").alias("cid_dir"), F.col("line").alias("_line"), parts.alias("_f"))
    return base.where(F.size("_f") >= CONVERSION_MIN_FIELDS).select(
        "hour", "cid_dir", "_line",
        *[trim_control(F.col("_f")[i]).alias(name) for name, i in CONVERSION_FIELDS.items()])


def stream_id_pair_history(spark: SparkSession, folder: str, out: str | None = None,
                           source: str | None = None, max_files: int | None = None,
                           trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Fold identity snapshots into the pair history as their lines arrive;
    a day split across batches counts once."""
    out = (out or fresh_dir(spark, "streams", "pair_history")).rstrip("/")
    lines = _source(spark, source or f"{folder.rstrip('/')}/id_map_log.parquet", max_files)
    pairs, bad = _pairs_stream(lines)
    return _keep_current(pairs.select("agsid", "aguserid", "day"), PAIR_HISTORY, out, trigger, wait, bad)


def _pairs_stream(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed pairs of streamed identity lines (repeats are folded later), and short lines."""
    parts = drop_trailing_empty_split(F.col("line"), "\t")
    base = lines.select("day", "line", parts.alias("_f"))
    good = F.size("_f") >= 2
    rows = base.where(good).select("day", trim_control(F.col("_f")[0]).alias("agsid"),
                                   trim_control(F.col("_f")[1]).alias("aguserid"))
    return rows, base.where(~good).select("day", "line")


# -- delivery ---------------------------------------------------------------------

def stream_audience_publish(spark: SparkSession, folder: str, out: str | None = None,
                            source: str | None = None, send_time: str | None = None,
                            sink: MessageSink | None = None, max_files: int | None = None,
                            trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Deliver staged audience lines as tag messages as files arrive. Returns
    every delivered ``(cid, day, message)``.

    A finished batch is never sent again. A batch is recorded after it was sent, so
    a stop between the two sends it once more: ``FolderSink`` drops that repeat, a
    message queue receives it twice.

    The send time is a fixed parameter; by default the logical clock of the
    latest staged day present when the job starts.
    """
    out = (out or fresh_dir(spark, "streams", "audience_publish")).rstrip("/")
    path = source or f"{folder.rstrip('/')}/audience_lines.parquet"
    if send_time is None:
        last = spark.read.parquet(path).agg(F.max("day").alias("d")).collect()[0].d
        send_time = send_stamp(logical_clock(last)) if last else ""
    lines = _source(spark, path, max_files)
    kept, _ = parse_audience_lines(lines)
    msgs = kept.select("cid", "day", tag_message(CHANNEL, F.col("agsid"), F.col("tag"), send_time).alias("message"))
    sink = sink or FolderSink(f"{out}/delivered")
    log = BatchLog(spark, f"{out}/sent")
    query = (msgs.writeStream.foreachBatch(lambda batch, batch_id: log.write(batch_id, batch, sink.send))
             .option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or {"availableNow": True})).start())
    if wait:
        run_to_end(query)
    return log.read(msgs.schema)
