"""A table partitioned by day whose days can be rebuilt independently.

Each write lands in a fresh attempt folder (partitioned by day and any other
columns) and then commits every day it contains. The table is, per day, the
day's latest committed attempt. Rebuilding a day therefore replaces exactly
that day, other days stay as they were, and no file is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twinseek.plans.stages import StageStore

# Partition values for which a task keeps a file open; it sorts only the rows of further ones.
OPEN_FILES = 100


def writing_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose partitioned writes keep one file open per partition value.

    By default Spark first sorts all rows of a task by those values, in memory.
    Open files hold their rows encoded, which takes about as much as the input read.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
    return session


class DayTable:
    def __init__(self, spark: SparkSession, root: str, day_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.day_col = day_col
        self.store = StageStore(spark, f"{self.root}/_days")

    def write(self, df: DataFrame, days: Sequence[str], partition_by: Sequence[str] = ()) -> None:
        """Write rows of ``days`` (a small list) and commit each of those days.

        Rows read with ``writing_session`` are written without sorting them first.
        """
        attempt = self.store.new_attempt("data")
        df.write.partitionBy(self.day_col, *partition_by).parquet(attempt)
        for day in days:
            self.store.commit(day, attempt)

    def days(self) -> list[str]:
        from twinseek.session import list_names
        return [n for n in list_names(self.spark, f"{self.root}/_days") if n != "data"]

    def read(self, schema) -> DataFrame:
        """The current rows of every committed day (``schema`` names all columns)."""
        frames = []
        for day in self.days():
            attempt = self.store.committed(day)
            path = f"{attempt}/{self.day_col}={day}"
            from twinseek.session import path_exists
            if path_exists(self.spark, path):
                frames.append(self.spark.read.schema(schema).option("basePath", attempt).parquet(path))
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def distinct_days(df: DataFrame, day_col: str) -> list[str]:
    """The days present in ``df`` (a small list)."""
    return [r[0] for r in df.select(day_col).distinct().collect()]
