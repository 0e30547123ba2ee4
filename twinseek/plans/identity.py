"""Who is tagged together: people connected by the identity map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinseek.operators import clusters
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import id_pairs


def identity_clusters(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """The cluster of every person in the day's identity map that has a device, with its numbers of people and devices.

    People who share a device look alike to the model, as the same bids count for both, and so
    do those whom a chain of shared devices connects.
    """
    tables = Tables(spark, folder)
    pairs = id_pairs(tables.id_map_log, day or tables.default_day())
    return clusters.identity_clusters(pairs.where("agsid != '' and aguserid != ''"))
