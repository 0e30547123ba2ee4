"""The converter model: one-hot Bernoulli naive Bayes over five binned features.

Fitting uses ``pyspark.ml`` (``StringIndexer`` -> ``OneHotEncoder`` ->
``VectorAssembler`` -> ``NaiveBayes``), so the saved encoder and classifier are
ordinary Spark ML models. Scoring compiles the loaded models into plain column
expressions: each feature contributes a per-category constant to the two class
log-likelihoods, so a candidate's score is a sum of ``CASE`` lookups that runs
inside whole-stage code generation, with no vectors and no Python.

A category is the string form of a feature value ('4.0' for doubles, '3' for
integers). Categories are indexed by descending frequency, ties by ascending
string; the last index of each feature has no one-hot slot. Candidates with a
category the training set never showed are left out, as the indexer's
``skip`` mode does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinseek.config import FEATURES

CHECKS = ("label", *FEATURES)


class TrainingSetError(ValueError):
    """The training set cannot be fitted; ``failed`` names the checks."""

    def __init__(self, failed: Sequence[str], values: dict[str, int]):
        self.failed = list(failed)
        self.values = values
        detail = ", ".join(f"{c} has {values[c]} distinct value(s)" for c in self.failed)
        super().__init__(f"training set cannot be fitted: {detail}; every check needs at least 2")


def category(col: Column) -> Column:
    """The string form the indexer gives a feature value."""
    return col.cast("string")


def check_values(training: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``(check, values, ok)``: distinct values of the label and each feature.

    One aggregation pass; the training set is small (seeds plus a sample).
    """
    names = ["label", *features]
    agg = training.agg(*[F.count_distinct(F.col(c)).alias(c) for c in names])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("values")) for c in names
    ])).alias("r")).select("r.*")
    return stacked.withColumn("ok", F.col("values") >= 2)


def validate(training: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, int]:
    """Raise ``TrainingSetError`` unless both labels occur and each feature has
    at least two categories. Returns the distinct counts."""
    rows = check_values(training, features).collect()
    values = {r.check: int(r.values) for r in rows}
    failed = [r.check for r in rows if not r.ok]
    if failed:
        raise TrainingSetError(failed, values)
    return values


def _pipeline(features: Sequence[str]) -> Pipeline:
    idx = [f"{f}_idx" for f in features]
    vec = [f"{f}_vec" for f in features]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(features), outputCols=idx, handleInvalid="skip",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
        VectorAssembler(inputCols=vec, outputCol="features"),
    ])


@dataclass
class ConverterModel:
    """A fitted encoder (``PipelineModel``) and classifier (``NaiveBayesModel``)."""

    encoder: PipelineModel
    classifier: NaiveBayesModel
    features: tuple[str, ...] = FEATURES

    def save(self, encoder_path: str, classifier_path: str) -> None:
        self.encoder.write().save(encoder_path)
        self.classifier.write().save(classifier_path)

    @classmethod
    def load(cls, encoder_path: str, classifier_path: str,
             features: Sequence[str] = FEATURES, spark: SparkSession | None = None) -> "ConverterModel":
        """Read a saved model, in session ``spark`` when given."""
        encoder, classifier = PipelineModel.read(), NaiveBayesModel.read()
        if spark is not None:
            encoder, classifier = encoder.session(spark), classifier.session(spark)
        return cls(encoder.load(encoder_path), classifier.load(classifier_path), tuple(features))

    # -- parameters ---------------------------------------------------------

    def labels(self) -> list[list[str]]:
        """Categories of each feature in index order."""
        indexer = next(s for s in self.encoder.stages if isinstance(s, StringIndexerModel))
        return [list(x) for x in indexer.labelsArray]

    def slots(self) -> list[list[int | None]]:
        """Slot of each (feature, index); the last index has none."""
        out, nxt = [], 0
        for cats in self.labels():
            row: list[int | None] = []
            for i in range(len(cats)):
                if i < len(cats) - 1:
                    row.append(nxt)
                    nxt += 1
                else:
                    row.append(None)
            out.append(row)
        return out

    def log_priors(self) -> list[float]:
        return list(self.classifier.pi.toArray())

    def log_thetas(self) -> list[list[float]]:
        theta = self.classifier.theta.toArray()
        return [list(theta[c]) for c in range(theta.shape[0])]

    # -- scoring ------------------------------------------------------------

    def _contributions(self) -> tuple[list[float], list[dict[str, tuple[float, float]]]]:
        """Per class the constant term, and per feature the category terms.

        raw_c = ln prior_c + sum over slots j of ln(1 - theta_cj)
                + sum over present slots j of (ln theta_cj - ln(1 - theta_cj)).
        """
        log_theta = self.log_thetas()
        priors = self.log_priors()
        base = []
        for c in (0, 1):
            base.append(priors[c] + sum(math.log1p(-math.exp(t)) for t in log_theta[c]))
        per_feature: list[dict[str, tuple[float, float]]] = []
        for cats, slots in zip(self.labels(), self.slots()):
            terms = {}
            for cat, slot in zip(cats, slots):
                if slot is None:
                    terms[cat] = (0.0, 0.0)
                else:
                    terms[cat] = tuple(
                        log_theta[c][slot] - math.log1p(-math.exp(log_theta[c][slot]))
                        for c in (0, 1))
            per_feature.append(terms)
        return base, per_feature

    def score(self, candidates: DataFrame, keep: Sequence[str] = ("agsid",)) -> DataFrame:
        """``keep`` columns and ``p0``, the probability of the non-converter class.

        Candidates with a category unseen in training get no row.
        """
        base, per_feature = self._contributions()
        raw = [F.lit(base[0]), F.lit(base[1])]
        known = F.lit(True)
        for feature, terms in zip(self.features, per_feature):
            cat = category(F.col(feature))
            lookup = [None, None]
            for c in (0, 1):
                expr = None
                for value, contrib in terms.items():
                    cond = cat == F.lit(value)
                    expr = F.when(cond, F.lit(contrib[c])) if expr is None else expr.when(cond, F.lit(contrib[c]))
                lookup[c] = expr
            known = known & F.coalesce(cat.isin(list(terms)), F.lit(False))
            raw = [raw[0] + lookup[0], raw[1] + lookup[1]]
        p0 = F.lit(1.0) / (F.lit(1.0) + F.exp(raw[1] - raw[0]))
        return candidates.where(known).select(*keep, p0.alias("p0"))

    def score_with_pipeline(self, candidates: DataFrame, keep: Sequence[str] = ("agsid",)) -> DataFrame:
        """The same scores through ``PipelineModel.transform`` and the classifier
        (kept as a cross-check of the compiled scorer)."""
        from pyspark.ml.functions import vector_to_array
        encoded = self.encoder.transform(candidates)
        scored = self.classifier.transform(encoded)
        return scored.select(*keep, vector_to_array("probability")[0].alias("p0"))

    def unseen(self, candidates: DataFrame) -> DataFrame:
        """``(agsid, feature, category)`` of candidates scoring leaves out: the
        first feature, in model order, whose category is unknown."""
        first = None
        for feature, cats in zip(self.features, self.labels()):
            cat = category(F.col(feature))
            miss = ~F.coalesce(cat.isin(cats), F.lit(False))
            pick = F.struct(F.lit(feature).alias("feature"), cat.alias("category"))
            first = F.when(miss, pick) if first is None else first.when(miss, pick)
        return (candidates.select("agsid", first.alias("u"))
                .where(F.col("u").isNotNull()).select("agsid", "u.feature", "u.category"))

    def categories_frame(self, spark: SparkSession) -> DataFrame:
        """``(feature, category, idx, slot)`` of the encoder (a few dozen rows)."""
        rows = []
        for feature, cats, slots in zip(self.features, self.labels(), self.slots()):
            for i, (cat, slot) in enumerate(zip(cats, slots)):
                rows.append((feature, cat, i, slot))
        schema = T.StructType([
            T.StructField("feature", T.StringType()), T.StructField("category", T.StringType()),
            T.StructField("idx", T.IntegerType()), T.StructField("slot", T.IntegerType())])
        return spark.createDataFrame(rows, schema)


def score_many(models: dict[str, ConverterModel], candidates: DataFrame,
               keep: Sequence[str] = ("agsid",)) -> DataFrame:
    """``(cid, *keep, p0)`` of every row under every campaign's model, in one pass.

    The result has rows x campaigns, so pass distinct feature combinations rather
    than people when there are many.

    Each model is reduced to its constant term and per-category terms; per
    feature, the terms of all campaigns form one table (campaigns x categories)
    that is joined on (campaign, category). The inner joins drop a candidate for a
    campaign whose model never saw one of its categories, as ``score`` does.
    """
    spark = candidates.sparkSession
    features = next(iter(models.values())).features
    base_rows, feature_rows = [], {f: [] for f in features}
    for cid, model in models.items():
        base, per_feature = model._contributions()
        base_rows.append((cid, float(base[0]), float(base[1])))
        for f, terms in zip(features, per_feature):
            feature_rows[f].extend((cid, cat, float(c0), float(c1)) for cat, (c0, c1) in terms.items())
    campaigns = F.array(*[F.lit(c) for c in models])
    df = candidates.select(*keep, *features, F.explode(campaigns).alias("cid"))
    df = df.join(spark.createDataFrame(base_rows, "cid string, _b0 double, _b1 double"), "cid")
    raw0, raw1 = F.col("_b0"), F.col("_b1")
    for i, f in enumerate(features):
        table = spark.createDataFrame(feature_rows[f], f"cid string, _c{i} string, _t{i}0 double, _t{i}1 double")
        df = df.withColumn(f"_c{i}", category(F.col(f))).join(table, ["cid", f"_c{i}"])
        raw0, raw1 = raw0 + F.col(f"_t{i}0"), raw1 + F.col(f"_t{i}1")
    return df.select("cid", *keep, (F.lit(1.0) / (F.lit(1.0) + F.exp(raw1 - raw0))).alias("p0"))


def fit(training: DataFrame, features: Sequence[str] = FEATURES, check: bool = True) -> ConverterModel:
    """Validate, then fit the encoder and the Bernoulli classifier (smoothing 1)
    on every training row."""
    if check:
        validate(training, features)
    encoder = _pipeline(features).fit(training)
    encoded = encoder.transform(training)
    classifier = NaiveBayes(featuresCol="features", labelCol="label", modelType="bernoulli",
                            smoothing=1.0).fit(encoded)
    return ConverterModel(encoder, classifier, tuple(features))


def feature_distribution(training: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``(label, feature, category, rows)`` of a training set."""
    stacked = training.select("label", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), category(F.col(f)).alias("category")) for f in features
    ])).alias("fc"))
    return (stacked.groupBy("label", "fc.feature", "fc.category")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("label").cast("int"), "feature", "category", "rows"))


def model_table(model: ConverterModel, training: DataFrame) -> DataFrame:
    """One row per (feature, category): index, slot, per-class counts and the
    smoothed probabilities, with the class priors."""
    spark = training.sparkSession
    dist = feature_distribution(training, model.features)
    counts = dist.groupBy("feature", "category").agg(
        F.sum(F.when(F.col("label") == 0, F.col("rows")).otherwise(0)).cast("bigint").alias("s_0"),
        F.sum(F.when(F.col("label") == 1, F.col("rows")).otherwise(0)).cast("bigint").alias("s_1"))
    totals = training.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("n_0"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("n_1")).collect()[0]
    n, n_0, n_1 = (int(totals.n), int(totals.n_0 or 0), int(totals.n_1 or 0))
    cats = model.categories_frame(spark)
    out = cats.join(counts, ["feature", "category"], "left").na.fill(0, ["s_0", "s_1"])
    return out.select(
        "feature", "category", "idx", "slot", "s_0", "s_1",
        ((F.col("s_0") + 1) / F.lit(float(n_0 + 2))).alias("theta_0"),
        ((F.col("s_1") + 1) / F.lit(float(n_1 + 2))).alias("theta_1"),
        F.lit((n_0 + 1) / (n + 2)).alias("prior_0"),
        F.lit((n_1 + 1) / (n + 2)).alias("prior_1"),
    )
