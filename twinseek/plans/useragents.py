"""User-agent family jobs and the extended (dormant-feature) profile."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.functions.bins import bid_ip_rate, hour_bin, ip_bin, site_ip_rate, ua_bin
from twinseek.operators.profile import with_bins
from twinseek.operators.useragent import family_of, load_rules, multi_hot, ua_families, vocabulary, vocabulary_model
from twinseek.operators.useragent import with_family
from twinseek.session import fresh_dir
from twinseek.sources.bids import scoring_rows, web_bids
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import id_pairs

VECTOR_WIDTH = 50


def ua_family_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Family and row count of every distinct user agent of the bid log."""
    tables = Tables(spark, folder)
    return ua_families(tables.bid_log.select("ua"), load_rules(tables.ua_rules))


def ua_family_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Identified web bids and distinct devices per day and browser family."""
    tables = Tables(spark, folder)
    rows = web_bids(tables.bid_log).where(F.col("aguserid") != "")
    # Reduce to (day, ua, device) first; classification then runs per distinct string.
    per_device = rows.groupBy("dt", "ua", "aguserid").agg(F.count(F.lit(1)).alias("n"))
    fam = with_family(per_device, load_rules(tables.ua_rules))
    per_family_device = fam.groupBy("dt", "family", "aguserid").agg(F.sum("n").alias("n"))
    return per_family_device.groupBy("dt", "family").agg(
        F.sum("n").cast("bigint").alias("bids"), F.count(F.lit(1)).alias("devices"))


def ua_vocabulary(spark: SparkSession, folder: str, day: str | None = None,
                  out: str | None = None) -> DataFrame:
    """The day's family vocabulary, most frequent first, saved as a
    ``StringIndexerModel`` (default: a new folder below the shared root)."""
    tables = Tables(spark, folder)
    day = day or tables.default_day()
    vocab = vocabulary(tables.bid_log.where(F.col("dt") == day), load_rules(tables.ua_rules))
    vocabulary_model(vocab).write().save(out or fresh_dir(spark, "ua_vocabulary"))
    return vocab


def ua_multi_hot(spark: SparkSession, folder: str, day: str | None = None, width: int = VECTOR_WIDTH,
                 vocabulary_path: str | None = None) -> DataFrame:
    """``(aguserid, slot)`` of each device's family slots under the day's
    saved vocabulary (built and saved first unless a path is given)."""
    tables = Tables(spark, folder)
    day = day or tables.default_day()
    if vocabulary_path is None:
        vocabulary_path = fresh_dir(spark, "ua_vocabulary")
        ua_vocabulary(spark, folder, day, vocabulary_path)
    labels = list(StringIndexerModel.load(vocabulary_path).labels)
    rows = web_bids(tables.bid_log, day).where(F.col("aguserid") != "")
    return multi_hot(rows, load_rules(tables.ua_rules), labels, width)


SITE, IP, AGENT = range(3)


def extended_profile(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """The candidate profile plus distinct IPs and user-agent families per
    person and their bins.

    Sites, IPs and user agents are three kinds of values of one reduced table, so the bids
    are read once and meet the identity map once.
    """
    tables = Tables(spark, folder)
    day = day or tables.default_day()
    rows = scoring_rows(tables.bid_log, day).where(F.col("hour").isNotNull())
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value"))
                                for kind, c in ((SITE, "site"), (IP, "ip"), (AGENT, "ua"))])).alias("seen")
    reduced = rows.select("aguserid", "hour", kinds).groupBy("aguserid", "seen.kind", "seen.value").agg(
        F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours_mask"), F.count(F.lit(1)).alias("bids"))
    family = family_of(F.col("value"), load_rules(tables.ua_rules))
    reduced = reduced.where((F.col("kind") != IP) | F.col("value").isNotNull()).withColumn(
        "value", F.when(F.col("kind") == AGENT, family).otherwise(F.col("value")))
    values = id_pairs(tables.id_map_log, day).join(reduced, "aguserid").groupBy("agsid", "kind", "value").agg(
        F.bit_or("hours_mask").alias("hours_mask"), F.sum("bids").alias("bids"))
    site = F.col("kind") == SITE
    counts = values.groupBy("agsid").agg(
        F.bit_count(F.bit_or(F.when(site, F.col("hours_mask")))).cast("bigint").alias("hourcount"),
        F.count_if(site).alias("sitecount"), F.sum(F.when(site, F.col("bids"))).alias("bidcount"),
        F.count_if(F.col("kind") == IP).alias("ipcount"), F.count_if(F.col("kind") == AGENT).alias("uacount"))
    out = with_bins(counts)
    return out.select(
        "agsid", "hourcount", "sitecount", "sitenum", "bidcount", "bidnum", "bidhourrate", "sitehourrate",
        F.col("ipcount").cast("bigint"), F.col("uacount").cast("bigint"),
        hour_bin(F.col("hourcount")).alias("hournum"),
        ip_bin(F.col("ipcount")).alias("ipnum"),
        ua_bin(F.col("uacount")).alias("uanum"),
        bid_ip_rate(F.col("bidcount"), F.col("ipcount")).alias("bidiprate"),
        site_ip_rate(F.col("sitecount"), F.col("ipcount")).alias("siteiprate"))
