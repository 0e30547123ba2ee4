"""Audience tagging and tag messages in delivery waves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.functions.hashing import hash_wave
from twinseek.functions.tags import audience_tag, tag_message


def tag_audience(ranked: DataFrame, cid: str, stamp: str) -> DataFrame:
    """``(agsid, rank, tag)``: every ranked person with the campaign's tag."""
    return ranked.select("agsid", F.col("rank").cast("int"), audience_tag(cid, stamp).alias("tag"))


def audience_text(audience: DataFrame) -> DataFrame:
    """The audience file's lines ``agsid,tag`` (one ``value`` column)."""
    return audience.select(F.concat(F.col("agsid"), F.lit(","), F.col("tag")).alias("value"))


def messages(pairs: DataFrame, channel: str, send_time: str, seed: int, waves: int,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, wave, message)`` for ``(agsid, tag)`` rows.

    The wave is a repeatable hash of ``<seed>:<agsid>`` modulo ``waves``, so the
    waves are disjoint, cover every row, and do not change on a retry.
    """
    return pairs.select(
        *keep,
        hash_wave(seed, waves, F.col("agsid")).alias("wave"),
        tag_message(channel, F.col("agsid"), F.col("tag"), send_time).alias("message"),
    )


def wave_counts(msgs: DataFrame, waves: int) -> DataFrame:
    """``(wave, rows)`` for waves 0..waves-1, empty waves included."""
    spark = msgs.sparkSession
    all_waves = spark.range(waves).select(F.col("id").cast("int").alias("wave"))
    counts = msgs.groupBy("wave").agg(F.count(F.lit(1)).alias("rows"))
    return (all_waves.join(F.broadcast(counts), "wave", "left")
            .select("wave", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
