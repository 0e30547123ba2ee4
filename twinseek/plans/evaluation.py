"""Held-out evaluation of a campaign's converter model.

Fitting on every row leaves the model unmeasured. Here a repeatable share
of the campaign's seeds (hash of ``<seed>:holdout:<agsid>``)
is withheld from training; the model trained on the rest scores the day's
candidates, and the report says how many withheld converters the audience
would have recovered. Candidates that were training seeds are left out of the
ranking, since they are known converters already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.config import AUDIENCE_SIZE, NEGATIVE_FRACTION, SEED, RunConfig
from twinseek.functions.hashing import hash_fraction_keep
from twinseek.operators.model import fit
from twinseek.operators.ranking import global_rank, rounded
from twinseek.plans.campaign import DayInputs
from twinseek.session import fresh_dir
from twinseek.sources.tables import Tables

HOLDOUT = 0.2


def holdout_split(training: DataFrame, seed: int, share: float) -> tuple[DataFrame, DataFrame]:
    """``(train_rows, heldout_seeds)``: a repeatable share of label-1 rows is withheld."""
    held = hash_fraction_keep(seed, share, F.lit("holdout"), F.col("agsid")) & (F.col("label") == 1)
    return training.where(~held), training.where(held).select("agsid")


def recall_report(ranked: DataFrame, heldout: DataFrame, k: int) -> DataFrame:
    """One row: withheld seeds, how many were scored, candidates ranked, how
    many withheld seeds rank within K, recall at K, and their mean rank share
    (rank / candidates; 0.5 is what a random order gives)."""
    candidates = ranked.count()
    hits = heldout.join(ranked, "agsid", "left")
    stats = hits.agg(
        F.count(F.lit(1)).alias("heldout"),
        F.count("rank").alias("scored"),
        F.sum(F.when(F.col("rank") <= k, 1).otherwise(0)).cast("bigint").alias("in_top_k"),
        F.avg("rank").alias("mean_rank"))
    return stats.select(
        "heldout", "scored", F.lit(candidates).cast("bigint").alias("candidates"), "in_top_k",
        F.when(F.col("heldout") > 0, F.col("in_top_k") / F.col("heldout")).alias("recall"),
        F.when(F.col("candidates") > 0, F.col("mean_rank") / F.col("candidates")).alias("mean_rank_share"))


def seed_holdout_recall(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
                        k: int = AUDIENCE_SIZE, holdout: float = HOLDOUT,
                        fraction: float = NEGATIVE_FRACTION, seed: int = SEED) -> DataFrame:
    """Recall at K of withheld converters under a model trained without them."""
    tables = Tables(spark, folder)
    cfg = RunConfig(day=day or tables.default_day(), cid=cid or tables.default_campaign(),
                    k=k, fraction=fraction, seed=seed)
    inputs = DayInputs(tables, cfg.day)
    work = fresh_dir(spark, "holdout")
    inputs.training_set(cfg).write.parquet(f"{work}/training")
    training = spark.read.parquet(f"{work}/training")
    train_rows, heldout = holdout_split(training, seed, holdout)
    model = fit(train_rows)
    known = train_rows.where(F.col("label") == 1).select("agsid")
    scores = model.score(inputs.candidate_set()).join(known, "agsid", "left_anti")
    scores.write.parquet(f"{work}/scores")
    stored = spark.read.parquet(f"{work}/scores")
    ranked = global_rank(stored, [rounded(F.col("p0")).asc(), F.col("agsid").asc()], work=f"{work}/sorted")
    return recall_report(ranked, heldout, k)
