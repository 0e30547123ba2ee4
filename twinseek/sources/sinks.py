"""Message sinks for tag delivery.

``KafkaSink`` writes each row as one unkeyed message through Spark's Kafka
connector with leader acknowledgement (``acks=1``); it needs the
``spark-sql-kafka`` package on the classpath. ``FolderSink`` writes the same
message text as plain text files, one folder per delivery, for environments
without a broker and for checks of the exact bytes.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.session import fresh_dir, list_names, path_exists, read_marker, work_dir, write_marker


class MessageSink:
    """Delivers a DataFrame with a ``message`` column."""

    def send(self, msgs: DataFrame, label: str) -> None:
        raise NotImplementedError


@dataclass
class KafkaSink(MessageSink):
    bootstrap_servers: str
    topic: str
    acks: str = "1"

    def send(self, msgs: DataFrame, label: str) -> None:
        (msgs.select(F.col("message").alias("value"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers)
         .option("kafka.acks", self.acks)
         .option("topic", self.topic)
         .save())


@dataclass
class FolderSink(MessageSink):
    """Text files ``<root>/<label>/part-*``; each delivery gets its own folder.

    A label names one wave of one delivery (see ``delivery_label``). An incomplete
    folder left by a failed write is kept, and the next try goes to a fresh sibling
    ``<label>-<id>``. A label with a complete folder (it has ``_SUCCESS``), whichever
    try made it, is not written again, so a replayed stream batch or a retried wave is
    not sent twice.
    """

    root: str

    def send(self, msgs: DataFrame, label: str) -> None:
        spark = msgs.sparkSession
        target = f"{self.root.rstrip('/')}/{label}"
        folder, name = target.rsplit("/", 1)
        tries = [n for n in list_names(spark, folder) if re.fullmatch(re.escape(name) + "(-[0-9a-f]{8})?", n)]
        if any(path_exists(spark, f"{folder}/{n}/_SUCCESS") for n in tries):
            return
        if tries:
            target = f"{target}-{uuid.uuid4().hex[:8]}"
        msgs.select("message").write.mode("errorifexists").text(target)


@dataclass
class DeliveryRecord:
    """What a delivery has finished, kept in ``folder`` and apart from the sink.

    A sink such as a message topic can't be asked what it already has. So each wave is
    recorded once the sink has taken it, and a delivery that resumes with the same
    folder leaves recorded waves out. A stop between the two steps sends that one wave again.
    """

    spark: SparkSession
    folder: str

    def finished(self) -> set[str]:
        names = [n for n in list_names(self.spark, self.folder) if not n.endswith(".tmp")]
        return {line for n in names for line in read_marker(self.spark, f"{self.folder}/{n}").split("\n")}

    def add(self, names: Iterable[str]) -> None:
        write_marker(self.spark, f"{self.folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", "\n".join(names))


def delivery_label(*names: str, delivery: str | None = None) -> str:
    """A label for one delivery: what is sent, and an ID of the delivery itself.

    Without ``delivery`` each call gives a new ID, so the same file can be sent
    again, through another channel or at another time. To retry a delivery
    without sending finished waves twice, pass its ID.
    """
    words = [re.sub(r"[^A-Za-z0-9._-]+", "-", str(n)) for n in (*names, delivery or uuid.uuid4().hex)]
    return "/".join(words)


def deliver_waves(msgs: DataFrame, sink: MessageSink, waves: int, label: str,
                  between_waves: Callable[[int], None] | float | None = None,
                  report: Callable[[str], None] = print, record: DeliveryRecord | None = None) -> dict[int, int]:
    """Send waves ``0..waves-1`` in order; return and report each wave's size.

    The messages are written once, in a folder per wave below the shared root,
    and counted and sent from there. ``between_waves`` is a pause in seconds or
    a callback run after each wave but the last. Each finished wave is recorded
    (default: below the shared root, under the label), so another call with the same
    record sends only the others.
    """
    from twinseek.operators.publish import wave_counts
    record = record or DeliveryRecord(msgs.sparkSession, work_dir(msgs.sparkSession, "delivered", label))
    finished = record.finished()
    stored = fresh_dir(msgs.sparkSession, "outbox")
    msgs.select("wave", "message").write.partitionBy("wave").parquet(stored)
    msgs = msgs.sparkSession.read.schema("message string, wave int").parquet(stored)
    sizes = {r.wave: int(r.rows) for r in wave_counts(msgs, waves).collect()}
    for w in range(waves):
        if f"wave={w}" in finished:
            report(f"wave {w}: {sizes.get(w, 0)} messages were sent before")
            continue
        sink.send(msgs.where(F.col("wave") == w), f"{label}/wave={w}")
        record.add([f"wave={w}"])
        report(f"wave {w}: {sizes.get(w, 0)} messages")
        if w < waves - 1 and between_waves is not None:
            if callable(between_waves):
                between_waves(w)
            else:
                time.sleep(float(between_waves))
    return sizes
