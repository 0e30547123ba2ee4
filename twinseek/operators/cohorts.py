"""Cohorts of a campaign day: seeds, the background sample, training and
candidate sets.

A person (``agsid``) is a seed of campaign C when it has conversion rows in
C's folder; with ``m`` rows it is weighted ``m`` (each of its bids counts m
times), unless seeds are deduplicated. Every other identity pair of the day is
drawn into the background with a repeatable hash of ``<seed>:<agsid>:<aguserid>``.
The draw does not depend on the campaign, so all campaigns of a day share one
sample and one bid join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.functions.hashing import hash_fraction_keep
from twinseek.operators.profile import profile, profile_counts, with_bins

TRAINING_COLUMNS = ("agsid", "hourcount", "sitenum", "bidnum", "bidhourrate",
                    "sitehourrate", "label")
CANDIDATE_COLUMNS = ("agsid", "hourcount", "sitecount", "sitenum", "bidcount",
                     "bidnum", "bidhourrate", "sitehourrate")


def seed_weights(conversions: DataFrame, campaigns: Sequence[str] | None = None) -> DataFrame:
    """``(cid, agsid, m)``: conversion rows per person and campaign folder."""
    rows = conversions
    if campaigns is not None:
        rows = rows.where(F.col("cid_dir").isin(list(campaigns)))
    return rows.groupBy(F.col("cid_dir").alias("cid"), "agsid").agg(F.count(F.lit(1)).alias("m"))


def sampled_pairs(pairs: DataFrame, seed: int, fraction: float) -> DataFrame:
    """Identity pairs drawn into the background, before removing seeds."""
    return pairs.where(hash_fraction_keep(seed, fraction, F.col("agsid"), F.col("aguserid")))


def negative_sample(pairs: DataFrame, conversions: DataFrame, cid: str,
                    seed: int, fraction: float) -> DataFrame:
    """Background pairs of one campaign: drawn pairs whose person never
    converted for it."""
    seeds = conversions.where(F.col("cid_dir") == cid).select("agsid").distinct()
    return sampled_pairs(pairs, seed, fraction).join(seeds, "agsid", "left_anti").select("agsid", "aguserid")


def training_sets(pairs: DataFrame, conversions: DataFrame, activity: DataFrame,
                  campaigns: Sequence[str], seed: int, fraction: float,
                  dedupe_seeds: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Training rows of several campaigns (and optionally several days) over
    one bid join.

    ``pairs`` are ``(agsid, aguserid)`` and ``activity`` is the
    ``site_activity`` of training bids; both carry the ``by`` columns (for
    example ``day``) when several days are built at once. Returns ``by``,
    ``cid`` and the training columns. A seed's profile covers all of its
    pairs; a background person's covers only its drawn pairs.

    The bid join runs once: profiles are computed per (person, cohort), and a
    small label table built from the identity map and the conversions says
    which campaigns each profile serves and with which weight.
    """
    by = list(by)
    weights = seed_weights(conversions, campaigns)
    seed_people = weights.select("agsid").distinct()
    seed_pairs = pairs.join(seed_people, "agsid", "left_semi").withColumn("cohort", F.lit(1))
    drawn = sampled_pairs(pairs, seed, fraction).withColumn("cohort", F.lit(0))
    both = seed_pairs.unionByName(drawn).select(*by, "agsid", "aguserid", "cohort")
    counts = _counts_by(both, activity, by)

    positives = weights.select("cid", "agsid", F.lit(1).alias("cohort"),
                               (F.lit(1) if dedupe_seeds else F.col("m")).alias("w"))
    campaign_list = F.array(*[F.lit(c) for c in campaigns])
    negatives = (drawn.select("agsid").distinct()
                 .withColumn("cid", F.explode(campaign_list))
                 .join(weights.select("cid", "agsid"), ["cid", "agsid"], "left_anti")
                 .select("cid", "agsid", F.lit(0).alias("cohort"), F.lit(1).cast("bigint").alias("w")))
    labels = positives.unionByName(negatives)
    rows = with_bins(counts.join(labels, ["agsid", "cohort"]), F.col("w"))
    cols = [*by, "cid", *TRAINING_COLUMNS]
    return rows.withColumn("label", F.col("cohort").cast("int")).select(*cols)


def _counts_by(pairs: DataFrame, activity: DataFrame, by: list[str]) -> DataFrame:
    return profile_counts(pairs, activity, [*by, "agsid", "cohort"], on=[*by, "aguserid"])


def training_set(pairs: DataFrame, conversions: DataFrame, activity: DataFrame, cid: str,
                 seed: int, fraction: float, dedupe_seeds: bool = False) -> DataFrame:
    """Training rows of one campaign day."""
    return training_sets(pairs, conversions, activity, [cid], seed, fraction,
                         dedupe_seeds).drop("cid")


def candidate_set(pairs: DataFrame, activity: DataFrame) -> DataFrame:
    """Profiles of every person with identified, readable web bids on the day."""
    return profile(pairs, activity, ["agsid"]).select(*CANDIDATE_COLUMNS)
