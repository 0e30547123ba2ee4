"""Sharded clustering against a plain version that holds whole vectors."""

import hashlib
import math
import random

import pytest

from twinseek.llm import centroids, jobs


def plain(rows, dims=64, k=8, rounds=10):
    """``(key, cluster, distance, cluster_inertia, inertia, digest)`` in exact whole numbers."""
    kept = [(key, [math.floor(1024 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    means = [list(v) for _, v in start]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for c in range(len(means)):
            mine = [v for (_, v), (_, own) in zip(kept, near) if own == c]
            if mine:
                means[c] = [sum(column) // len(mine) for column in zip(*mine)]
    near = assign()
    of = {c: sum(d for d, own in near if own == c) for c in range(len(means))}
    return sorted((key, c, d, of[c], sum(of.values()), hashlib.sha256(",".join(map(str, means[c])).encode()).hexdigest())
                  for (key, _), (d, c) in zip(kept, near))


def write(spark, rows, path):
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, cluster int").repartition(3).write.parquet(f"{path}/embeddings.parquet")


def test_clusters_equal_plain_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(centroids, "TILE_ROWS", 20)
    random.seed(5)
    near = [[random.choice([-0.5, 0, 0.25]) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + random.randrange(-64, 64) / 1024 for x in near[i % 5]]) for i in range(150)]
    rows += [(i, rows[0][1]) for i in range(200, 230)]  # many equal vectors, also with equal keys
    rows += [(200, rows[0][1]), (300, None), (301, []), (302, [0.0] * 63), (303, [0.0] * 63 + [None]),
             (304, [0.0] * 63 + [float("nan")]), (305, [0.0] * 63 + [float("inf")]), (306, [100.0] * 64)]
    write(spark, rows, tmp_path)
    found = jobs.clustered_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == plain(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5] * 64), (2, [0.5] * 64)]])
def test_few_vectors(spark, tmp_path, rows):
    write(spark, rows, tmp_path)
    assert sorted(map(tuple, jobs.clustered_embeddings(spark, str(tmp_path)).collect())) == plain(rows)
