"""How a campaign's daily models differ from each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinseek.config import NEGATIVE_FRACTION, SEED
from twinseek.operators.model import CHECKS, category
from twinseek.plans.batch import training_rows
from twinseek.session import save_rows
from twinseek.sources.tables import Tables


def daily_models(training: DataFrame) -> DataFrame:
    """``(day, prev_day, next_day, feature, category, theta_0, theta_1)`` of every day with a model.

    The classifier's parameters follow from counts alone: the share of each label's rows
    that show a category, smoothed by one. So one grouped count over all days gives
    every model, without fitting any. A day has a model if the label and every feature take two
    values or more; the days before and after are those with a model, too.
    """
    seen = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), category(F.col(c)).alias("category")) for c in CHECKS])).alias("seen")
    counts = save_rows(training.select("day", "label", seen).groupBy("day", "seen.feature", "seen.category").agg(
        F.count_if(F.col("label") == 0).alias("s_0"), F.count_if(F.col("label") == 1).alias("s_1")))
    values = counts.groupBy("day", "feature").agg(F.count("category").alias("values"), F.sum("s_0").alias("n_0"), F.sum("s_1").alias("n_1"))
    days = values.groupBy("day").agg(F.min("values").alias("values"), F.max("n_0").alias("n_0"), F.max("n_1").alias("n_1")).where("values >= 2")
    in_order = Window.orderBy("day")  # one row per day
    days = days.select("day", "n_0", "n_1", F.lag("day").over(in_order).alias("prev_day"), F.lead("day").over(in_order).alias("next_day"))
    return counts.where("feature != 'label'").join(days, "day").select(
        "day", "prev_day", "next_day", "feature", "category",
        *[((F.col(f"s_{c}") + 1) / (F.col(f"n_{c}") + F.lit(2.0))).alias(f"theta_{c}") for c in (0, 1)])


def campaign_model_drift(spark: SparkSession, folder: str, cid: str | None = None, seed: int = SEED,
                         fraction: float = NEGATIVE_FRACTION) -> DataFrame:
    """Per category, how the evidence for converters moved from one model day to the next.

    ``shift`` compares ``ln(theta_1 / theta_0)`` with the day before; a large one points to an
    unstable training set. Categories that only one of the two models has are listed without it.
    """
    tables = Tables(spark, folder)
    training, _ = training_rows(tables, None, [cid or tables.default_campaign()], seed, fraction)
    models = save_rows(daily_models(training))
    today = models.where("prev_day is not null").drop("next_day")
    before = models.where("next_day is not null").select(
        F.col("next_day").alias("day"), F.col("day").alias("prev_day"), "feature", "category",
        *[F.col(t).alias(f"prev_{t}") for t in ("theta_0", "theta_1")])
    return today.join(before, ["day", "prev_day", "feature", "category"], "full").withColumn(
        "shift", F.expr("ln(theta_1 / theta_0) - ln(prev_theta_1 / prev_theta_0)"))
