"""Distributed ranking against brute force."""

import random

from pyspark.sql import functions as F

from twinseek.operators.ranking import global_rank, score_histogram, top_k, top_n_per_group


def scores(spark, n=3000, distinct=40, seed=7):
    rnd = random.Random(seed)
    data = [(f"S{rnd.randrange(10**9):09d}-{i}", rnd.randrange(distinct) / 997.0) for i in range(n)]
    return spark.createDataFrame(data, "agsid string, p0 double").repartition(11), data


def test_top_k_breaks_ties_by_agsid(spark):
    df, data = scores(spark)
    want = sorted(data, key=lambda r: (round(r[1], 9), r[0]))[:1000]
    got = top_k(df, 1000).orderBy("rank").collect()
    assert [(r.agsid, r.rank) for r in got] == [(a, i + 1) for i, (a, _) in enumerate(want)]


def test_top_k_larger_than_input_keeps_all(spark):
    df, data = scores(spark, n=200)
    assert top_k(df, 10_000).count() == 200


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = global_rank(df, [F.col("v").asc()]).collect()
    assert sorted((r.rank, r.v) for r in ranked) == [(i + 1, i) for i in range(5000)]


def test_histogram_below_counts(spark):
    df, data = scores(spark, n=500, distinct=5)
    hist = {r.p0: (r.candidates, r.below) for r in score_histogram(df).collect()}
    running = 0
    for p in sorted(hist):
        n = sum(1 for _, v in data if round(v, 9) == p)
        assert hist[p] == (n, running)
        running += n


def test_top_n_per_group_with_a_hot_group(spark):
    rows = [("hot", f"d{i}", i % 50) for i in range(3000)] + [("cold", f"e{i}", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, id string, n bigint")
    got = top_n_per_group(df, ["g"], [F.desc("n"), F.asc("id")], 20, salt_key="id", salt_buckets=8).collect()
    want = {}
    for g in ("hot", "cold"):
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:20]
        want[g] = [(m[1], i + 1) for i, m in enumerate(members)]
    for g in want:
        assert sorted((r.id, r.rank) for r in got if r.g == g) == sorted(want[g])


def test_top_k_per_group_with_a_hot_group(spark):
    from twinseek.operators.ranking import top_k_per_group
    rnd = random.Random(3)
    data = ([("big", f"S{i:05d}", rnd.randrange(6) / 7.0) for i in range(2500)]
            + [("small", f"S{i:05d}", rnd.randrange(3) / 7.0) for i in range(40)])
    df = spark.createDataFrame(data, "cid string, agsid string, p0 double").repartition(6)
    got = top_k_per_group(df, "cid", 300).collect()
    for cid in ("big", "small"):
        members = sorted([r for r in data if r[0] == cid], key=lambda r: (round(r[2], 9), r[1]))[:300]
        want = [(m[1], i + 1) for i, m in enumerate(members)]
        assert sorted((r.agsid, r.rank) for r in got if r.cid == cid) == sorted(want)
