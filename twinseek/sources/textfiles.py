"""Readers of the logs in their original text-file layout.

Upstream systems file conversion lines as text under ``<hour>/.../cid_<cid>/``
folders, identity-map snapshots under ``<day>/`` folders and audience files
under ``<cid>/<day>/``. These readers turn such folders into the same
``(folder columns..., line)`` tables that ``twinseek.sources.tables.Tables``
reads from Parquet, taking the folder parts from each file's path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "false").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"))


def conversion_log_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``(hour, cid, line)`` from files below ``<yyyyMMddHH>/.../cid_<cid>/``
    folders (``path`` may be a glob such as ``root/*/<service>/cid_*``)."""
    rows = _lines(spark, path)
    return rows.select(
        F.regexp_extract("_path", r"/([0-9]{10})/", 1).alias("hour"),
        F.regexp_extract("_path", r"/cid_([^/]+)/", 1).alias("cid"),
        "line")


def id_map_log_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``(day, line)`` from files below ``<yyyy-MM-dd>/`` snapshot folders."""
    rows = _lines(spark, path)
    return rows.select(F.regexp_extract("_path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).alias("day"), "line")


def audience_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``(cid, day, line)`` from audience files below ``<cid>/<yyyy-MM-dd>/``."""
    rows = _lines(spark, path)
    return rows.select(
        F.regexp_extract("_path", r"/([^/]+)/[0-9]{4}-[0-9]{2}-[0-9]{2}/", 1).alias("cid"),
        F.regexp_extract("_path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).alias("day"),
        "line")
