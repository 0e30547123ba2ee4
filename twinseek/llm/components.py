"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from twinseek.session import fresh_dir


def save(rows: DataFrame, *parts: str) -> DataFrame:
    """Write the rows to a new table in the shared folder and read it back."""
    path = fresh_dir(rows.sparkSession, "tables")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_dealt(rows: DataFrame, key: str) -> DataFrame:
    """Like ``save``, with the rows dealt into buckets by a key, so that later joins on it do not move them."""
    spark = rows.sparkSession
    name, buckets = f"dealt_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(buckets, key).write.bucketBy(buckets, key).option("path", fresh_dir(spark, "tables")).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name; the files stay
    return table
