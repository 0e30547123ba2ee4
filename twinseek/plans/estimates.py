"""Approximate answers for full-scale monitoring.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg`` /
``hll_union``): a sketch starts as a small exact list of hashed IDs and only
becomes a fixed-size register array once a group is large, so millions of
small groups (sites) stay cheap while large ones keep a ~1% error. Quantiles use
``percentile_approx``, and heavy hitters are counted exactly, summed per device
before the shuffle. Each keeps memory per group bounded, and none needs a sort or
a shuffle of raw rows by a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.config import AUDIENCE_SIZE_LARGE, NEGATIVE_FRACTION, SEED
from twinseek.operators.profile import profile, site_activity
from twinseek.operators.ranking import score_cut
from twinseek.sources.bids import scoring_rows, web_bids
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import parse_audience_lines, parse_id_map

# log2 of the HLL sketch size of reach estimates (about 0.8% standard error).
REACH_LG_K = 14

# log2 of the HLL sketch size used for audience overlaps.
OVERLAP_LG_K = 16


def _identified_web(tables: Tables) -> DataFrame:
    return web_bids(tables.bid_log).where(F.col("aguserid") != "")


def _reach(lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg("aguserid", lg_k)).cast("double")


def approx_daily_reach(spark: SparkSession, folder: str, lg_k: int = REACH_LG_K) -> DataFrame:
    """Estimated distinct identified web devices per day and traffic source."""
    rows = _identified_web(Tables(spark, folder))
    return rows.groupBy("dt", "source").agg(_reach(lg_k).alias("reach"))


def approx_site_reach(spark: SparkSession, folder: str, lg_k: int = REACH_LG_K) -> DataFrame:
    """Estimated distinct web devices per day and site, with exact bid counts."""
    rows = _identified_web(Tables(spark, folder))
    return rows.groupBy("dt", "site").agg(_reach(lg_k).alias("reach"), F.count(F.lit(1)).alias("bids"))


def approx_hot_bidders(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Devices carrying at least ``min_share`` of a day's identified web bids.

    Every row is counted: bids are summed per device before the shuffle, so
    even a device with most of a day's rows sends one row per task.
    """
    counts = _identified_web(Tables(spark, folder)).groupBy("dt", "aguserid").agg(F.count(F.lit(1)).alias("bids"))
    totals = counts.groupBy("dt").agg(F.sum("bids").alias("total"))
    return (counts.join(totals, "dt").where(F.col("bids") >= F.col("total") * min_share)
            .select("dt", "aguserid", F.col("bids").cast("double").alias("est_bids")))


def approx_audience_overlap(spark: SparkSession, folder: str, lg_k: int = OVERLAP_LG_K) -> DataFrame:
    """Estimated Jaccard index of campaign audiences per day from mergeable
    HLL sketches (one per campaign-day; pairs are formed on the sketches)."""
    rows, _ = parse_audience_lines(Tables(spark, folder).audience_lines)
    members = rows.where(F.col("agsid") != "")
    sketches = members.groupBy("day", "cid").agg(F.hll_sketch_agg("agsid", lg_k).alias("s"))
    a = sketches.select("day", F.col("cid").alias("cid1"), F.col("s").alias("s1"))
    b = sketches.select("day", F.col("cid").alias("cid2"), F.col("s").alias("s2"))
    pairs = a.join(b, "day").where(F.col("cid1") < F.col("cid2"))
    n1, n2 = F.hll_sketch_estimate("s1"), F.hll_sketch_estimate("s2")
    union = F.hll_sketch_estimate(F.hll_union("s1", "s2"))
    inter = F.greatest(n1 + n2 - union, F.lit(0))
    return pairs.select("day", "cid1", "cid2",
                        F.when(union > 0, inter / union).otherwise(F.lit(0.0)).cast("double").alias("jaccard"))


def approx_score_cut(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
                     k: int = AUDIENCE_SIZE_LARGE, fraction: float = NEGATIVE_FRACTION,
                     seed: int = SEED) -> DataFrame:
    """The rounded score that admits about K candidates, found from a score
    histogram instead of a sort, with the exact count at or below it."""
    from twinseek.plans.jobs import score_candidates
    scores = score_candidates(spark, folder, day, cid, fraction, seed)
    cut, at = score_cut(scores, k)
    return spark.createDataFrame([(cut, at)], "cut double, at_or_below bigint")


def approx_activity_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of candidates' bid, site and
    hour counts per day."""
    tables = Tables(spark, folder)
    rows = scoring_rows(tables.bid_log)
    pairs, _ = parse_id_map(tables.id_map_log)
    activity = site_activity(rows.select(F.col("dt").alias("day"), "aguserid", "site", "hour"), ["day"])
    prof = profile(pairs, activity, ["day", "agsid"], on=["day", "aguserid"])
    metrics = ["bidcount", "sitecount", "hourcount"]
    stacked = prof.select("day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("x"))
    qs = [0.5, 0.9, 0.99]
    agg = stacked.groupBy("day", "x.metric").agg(
        F.percentile_approx("x.v", qs, accuracy).alias("values"))
    return agg.select("day", "metric", F.posexplode("values").alias("i", "value")).select(
        "day", "metric", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double"))
