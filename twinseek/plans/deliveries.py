"""Finish deliveries of staged audience files that the sink received only in part."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.config import CHANNEL, SEED, WAVES, logical_clock, send_stamp
from twinseek.operators.publish import messages
from twinseek.plans.reports import delivery_reconciliation
from twinseek.session import fresh_dir, save_rows
from twinseek.sources.sinks import DeliveryRecord, FolderSink, MessageSink
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import parse_audience_lines


def resume_deliveries(spark: SparkSession, folder: str, channel: str = CHANNEL, send_time: str | None = None, seed: int = SEED,
                      waves: int = WAVES, sink: MessageSink | None = None, record: str | None = None, report=print) -> DataFrame:
    """Send the waves of staged files that no delivery got through in full; returns their messages.

    Receipts do not tell which messages of a wave arrived, so a wave is sent whole. Wave w of
    every file goes out before wave w + 1 of any. Once the sink has taken them, the waves are noted
    in the folder ``record`` (default: a new one); a restart with the same folder
    returns and sends only what is still open, whatever the sink itself remembers.
    """
    tables = Tables(spark, folder)
    record_book = DeliveryRecord(spark, record or fresh_dir(spark, "delivered"))
    sink = sink or FolderSink(fresh_dir(spark, "deliveries"))
    if send_time is None:
        last = tables.audience_lines.agg(F.max("day").alias("day")).first()["day"]
        send_time = send_stamp(logical_clock(last)) if last else ""
    name = F.concat_ws("/", F.lit(channel), "cid", "day", F.concat(F.lit("wave="), "wave"))
    finished = spark.createDataFrame([(n,) for n in sorted(record_book.finished())], "name string")
    lost = delivery_reconciliation(spark, folder, channel, seed, waves).where("status = 'lost'").select("cid", "day", "wave", "expected", name.alias("name"))
    lost = save_rows(lost.join(finished, "name", "left_anti"))
    rows, _ = parse_audience_lines(tables.audience_lines)
    open_waves = messages(rows, channel, send_time, seed, waves, keep=("cid", "day")).join(lost.select("cid", "day", "wave"), ["cid", "day", "wave"])
    path = fresh_dir(spark, "outbox")
    open_waves.select("cid", "day", "wave", "message").write.partitionBy("wave").parquet(path)
    outbox = spark.read.schema("cid string, day string, message string, wave int").parquet(path)
    files = lost.orderBy("wave", "cid", "day").collect()  # one row per file and wave
    for wave in range(waves):
        mine = [r for r in files if r["wave"] == wave]
        if not mine:
            continue
        names = [r["name"] for r in mine]
        batch = hashlib.sha256("\n".join([record_book.folder, *names]).encode()).hexdigest()[:32]
        sink.send(outbox.where(F.col("wave") == wave), f"unfinished/{batch}/wave={wave}")
        record_book.add(names)
        for r in mine:
            report(f"{r['cid']}/{r['day']} wave {wave}: {r['expected']} messages")
    return outbox.select("cid", "day", "wave", "message")
