"""Distributed ranking: global top-K by score and per-group top-N.

``orderBy(...).limit(K)`` funnels K rows through one task, and a window with no
partitioning moves the whole input there. Both become the bottleneck at a K of
millions. Here the ranked output is built without a single-task stage:

* the cut comes from a histogram of rounded scores (a few thousand distinct
  values at most, since the model's features are binned), so only rows at or
  below the cut are sorted at all;
* those rows are range-partitioned and sorted in parallel, written once so
  that partition numbers are stable, and numbered by adding each partition's
  offset (one small count per partition) to the row's position within it.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rounding applied to scores before ranking, so that ties are stable across engines.
SCORE_DECIMALS = 9


def rounded(col: Column) -> Column:
    return F.round(col, SCORE_DECIMALS)


def score_histogram(scores: DataFrame, score_col: str = "p0") -> DataFrame:
    """``(p0, candidates, below)`` per distinct rounded score.

    The histogram has one row per distinct rounded score; ``below`` counts the
    candidates with a smaller value. The running sum runs over that small table.
    """
    hist = scores.groupBy(rounded(F.col(score_col)).alias("p0")).agg(
        F.count(F.lit(1)).alias("candidates"))
    w = Window.orderBy("p0").rowsBetween(Window.unboundedPreceding, -1)
    return hist.withColumn("below", F.coalesce(F.sum("candidates").over(w), F.lit(0)).cast("bigint"))


def score_cut(scores: DataFrame, k: int, score_col: str = "p0") -> tuple[float | None, int]:
    """The smallest rounded score ``cut`` with at least ``k`` candidates at or
    below it (the largest score when there are fewer), and that exact count."""
    reached = F.col("below") + F.col("candidates")
    enough = reached >= k
    row = score_histogram(scores, score_col).agg(
        F.coalesce(F.min(F.when(enough, F.col("p0"))), F.max("p0")).alias("cut"),
        F.coalesce(F.min(F.when(enough, reached)), F.max(reached)).alias("at")).collect()[0]
    return (None, 0) if row["cut"] is None else (float(row["cut"]), row["at"])


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                work: str | None = None) -> DataFrame:
    """Adds a 1-based ``rank`` in the given total order, computed in parallel.

    ``order`` must be a total order (break ties with a unique key). The
    range-sorted rows are written once, with their partition number and
    position, to ``work`` (default: a new folder below the shared root), so
    that the per-partition counts and the final numbering read the same rows.
    """
    from twinseek.session import fresh_dir
    spark = df.sparkSession
    path = work or fresh_dir(spark, "rank")
    (df.orderBy(*order)
     .withColumn("_part", F.spark_partition_id())
     .withColumn("_pos", F.monotonically_increasing_id())
     .write.parquet(path))
    stamped = spark.read.parquet(path)
    sizes = {r._part: r.n for r in stamped.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return stamped.drop("_part", "_pos").withColumn(rank_col, F.lit(None).cast("bigint"))
    parts = max(sizes) + 1
    offsets = list(itertools.accumulate([sizes.get(p, 0) for p in range(parts)], initial=0))[:-1]
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_part") + 1)
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return stamped.withColumn(rank_col, (offset + local + 1).cast("bigint")).drop("_part", "_pos")


def top_k(scores: DataFrame, k: int, score_col: str = "p0", key: str = "agsid",
          work: str | None = None) -> DataFrame:
    """The ``k`` lowest rounded scores, ties by ``key`` ascending, with ``rank``.

    ``scores`` is read twice (histogram, then the rows at or below the cut),
    so pass a stored table when it is expensive to compute.
    """
    cut, _ = score_cut(scores, k, score_col)
    if cut is None:
        return scores.withColumn("rank", F.lit(None).cast("int")).limit(0)
    kept = scores.where(rounded(F.col(score_col)) <= F.lit(cut))
    ranked = global_rank(kept, [rounded(F.col(score_col)).asc(), F.col(key).asc()], work=work)
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def top_k_per_group(scores: DataFrame, group: str, k: int, score_col: str = "p0", key: str = "agsid",
                    work: str | None = None) -> DataFrame:
    """The ``k`` lowest rounded scores of every group, ties by ``key``, with ``rank``.

    Each group's cut comes from its own score histogram (a running sum over at
    most a few thousand rows per group); only rows at or below their group's
    cut are sorted.
    """
    score = rounded(F.col(score_col))
    cuts = group_cuts(scores.groupBy(group, score.alias("_s")).agg(F.count(F.lit(1)).alias("_n")), group, k)
    kept = scores.join(cuts, group).where(score <= F.col("_cut")).drop("_cut")
    return rank_in_groups(kept, group, k, score_col, key, work)


def group_cuts(hist: DataFrame, group: str, k: int) -> DataFrame:
    """``(group, _cut)``: the smallest score ``_s`` with ``k`` rows at or below it, or
    the largest score of a smaller group. ``hist`` has a row count ``_n`` per score."""
    running = F.sum("_n").over(Window.partitionBy(group).orderBy("_s")
                               .rowsBetween(Window.unboundedPreceding, 0))
    cum = hist.withColumn("_cum", running)
    return (cum.groupBy(group).agg(F.min(F.when(F.col("_cum") >= k, F.col("_s"))).alias("_cut"),
                                   F.max("_s").alias("_max"))
            .select(group, F.coalesce("_cut", "_max").alias("_cut")))


def rank_in_groups(kept: DataFrame, group: str, k: int, score_col: str = "p0", key: str = "agsid",
                   work: str | None = None) -> DataFrame:
    """The first ``k`` rows of every group by rounded score and ``key``, with ``rank``.

    Rows are sorted once by (group, score, key) in parallel; a row's rank is its
    global position minus the first position of its group.
    """
    score = rounded(F.col(score_col))
    ranked = global_rank(kept, [F.col(group).asc(), score.asc(), F.col(key).asc()], "_global", work)
    firsts = ranked.groupBy(group).agg(F.min("_global").alias("_first"))
    return (ranked.join(firsts, group)
            .withColumn("rank", (F.col("_global") - F.col("_first") + 1).cast("int"))
            .where(F.col("rank") <= k).drop("_global", "_first"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", salt_buckets: int = 64, salt_key: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with a 1-based rank.

    A group may hold a large share of all rows, so each group is first split
    into ``salt_buckets`` sub-groups by a hash of ``salt_key``; each keeps its
    own top ``n``, and only those survivors meet in the final per-group window.
    """
    group = list(group)
    if salt_key is None:
        first = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(first)).where(F.col(rank_col) <= n)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= n)
