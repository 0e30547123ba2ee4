"""Exactly-once batch outputs for ``foreachBatch`` sinks.

A micro-batch that is replayed after a restart carries the same batch id and
the same rows. Each batch's output goes to a fresh folder and is published by
a commit marker named after the batch id; a batch whose marker exists is
skipped, so a replay neither duplicates nor re-sends anything, and a half
written attempt without a marker is ignored. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from twinseek.session import list_names, read_marker, write_marker, _fs


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, or a single file as a
    one-file glob."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.isFile(jpath):
        return path[:-1] + "[" + path[-1] + "]"
    return path


class BatchLog:
    """Committed micro-batch outputs below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/commits/{batch_id:012d}"

    def committed(self, batch_id: int) -> bool:
        return read_marker(self.spark, self._marker(batch_id)) is not None

    def write(self, batch_id: int, df: DataFrame,
              deliver: Callable[[DataFrame, str], None] | None = None) -> bool:
        """Store (and optionally deliver) one batch unless it is committed."""
        if self.committed(batch_id):
            return False
        path = f"{self.root}/batches/{batch_id:012d}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        if deliver is not None:
            deliver(self.spark.read.parquet(path), f"{batch_id:012d}")
        write_marker(self.spark, self._marker(batch_id), path)
        return True

    def _snapshot(self) -> tuple[int, str | None]:
        names = [n for n in list_names(self.spark, f"{self.root}/snapshot_commits") if not n.endswith(".tmp")]
        if not names:
            return -1, None
        last = max(names)
        return int(last), read_marker(self.spark, f"{self.root}/snapshot_commits/{last}")

    def paths(self) -> list[str]:
        """Data folders of the current table: the latest snapshot, if any, and
        every committed batch after it."""
        upto, snapshot = self._snapshot()
        names = [n for n in list_names(self.spark, f"{self.root}/commits") if not n.endswith(".tmp")]
        later = [read_marker(self.spark, f"{self.root}/commits/{n}") for n in names if int(n) > upto]
        return ([snapshot] if snapshot else []) + later

    def read(self, schema=None) -> DataFrame | None:
        """All stored rows; with no committed batch, an empty table if ``schema`` is given."""
        paths = self.paths()
        if paths:
            return self.spark.read.parquet(*paths)
        return None if schema is None else self.spark.createDataFrame([], schema)

    def pending(self) -> int:
        """Committed batches not yet folded into a snapshot."""
        upto, _ = self._snapshot()
        names = [n for n in list_names(self.spark, f"{self.root}/commits") if not n.endswith(".tmp")]
        return sum(1 for n in names if int(n) > upto)

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> bool:
        """Fold every committed batch into one snapshot of merged rows.

        Older batch folders are left in place and simply no longer read.
        """
        names = [n for n in list_names(self.spark, f"{self.root}/commits") if not n.endswith(".tmp")]
        upto, _ = self._snapshot()
        if not names or int(max(names)) <= upto:
            return False
        last = max(names)
        path = f"{self.root}/snapshots/{last}/{uuid.uuid4().hex}"
        merge(self.read()).write.parquet(path)
        write_marker(self.spark, f"{self.root}/snapshot_commits/{last}", path)
        return True


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
