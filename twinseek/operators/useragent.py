"""User-agent families from a rule table, the family vocabulary and the
per-device multi-hot vector.

The rule table is small and fixed (priority, pattern, family). It is read once
and compiled into a single ``CASE WHEN ua RLIKE p1 THEN f1 WHEN ...`` column in
priority order, so the first matching rule is the lowest priority, and a
pattern that starts with ``(?i)`` matches case-insensitively. Callers reduce the bids
to one row per device and string first, so few rows are classified and none are joined
back on the string.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def load_rules(rules: DataFrame) -> list[tuple[int, str, str]]:
    """The rules in priority order (a small, bounded table)."""
    rows = rules.select("priority", "pattern", "family").orderBy("priority").collect()
    return [(int(r.priority), r.pattern, r.family) for r in rows]


def family_of(ua: Column, rules: list[tuple[int, str, str]]) -> Column:
    """The family of the first matching rule, ``unknown`` when none matches or
    the user agent is null."""
    expr = None
    for _, pattern, family in rules:
        cond = ua.rlike(pattern)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    if expr is None:
        return F.lit(UNKNOWN)
    return F.when(ua.isNull(), F.lit(UNKNOWN)).otherwise(F.coalesce(expr, F.lit(UNKNOWN)))


def ua_families(bids: DataFrame, rules: list[tuple[int, str, str]]) -> DataFrame:
    """``(ua, family, rows)`` per distinct user agent (null is one value)."""
    counts = bids.groupBy("ua").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("ua", family_of(F.col("ua"), rules).alias("family"), "rows")


def with_family(rows: DataFrame, rules: list[tuple[int, str, str]]) -> DataFrame:
    """Adds ``family`` to rows with a ``ua`` column; reduce them to distinct strings first."""
    return rows.withColumn("family", family_of(F.col("ua"), rules))


def vocabulary(rows: DataFrame, rules: list[tuple[int, str, str]]) -> DataFrame:
    """``(family, rows, idx)``: families by descending row count, ties by name."""
    counts = ua_families(rows, rules).groupBy("family").agg(F.sum("rows").alias("rows"))
    ordered = counts.orderBy(F.desc("rows"), F.asc("family")).collect()
    spark = rows.sparkSession
    data = [(r.family, int(r.rows), float(i)) for i, r in enumerate(ordered)]
    return spark.createDataFrame(data, "family string, rows bigint, idx double")


def vocabulary_model(vocab: DataFrame) -> StringIndexerModel:
    """A ``StringIndexerModel`` (family -> slot) of a vocabulary, for saving."""
    labels = [r.family for r in vocab.orderBy("idx").collect()]
    return StringIndexerModel.from_labels(labels, inputCol="family", outputCol="slot",
                                          handleInvalid="skip")


def multi_hot(rows: DataFrame, rules: list[tuple[int, str, str]], vocab_labels: list[str],
              width: int = 50) -> DataFrame:
    """``(aguserid, slot)`` for every family slot below ``width`` a device was
    seen with; families outside the vocabulary are ignored."""
    slots = {fam: i for i, fam in enumerate(vocab_labels) if i < width}
    slot = None
    for fam, i in slots.items():
        cond = F.col("family") == F.lit(fam)
        slot = F.when(cond, F.lit(i)) if slot is None else slot.when(cond, F.lit(i))
    fam_rows = with_family(rows.select("aguserid", "ua").distinct(), rules)
    if slot is None:
        return fam_rows.select("aguserid", F.lit(None).cast("int").alias("slot")).limit(0)
    return (fam_rows.select("aguserid", slot.cast("int").alias("slot"))
            .where(F.col("slot").isNotNull()).distinct())
