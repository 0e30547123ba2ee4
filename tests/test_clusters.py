"""Clusters of people against union-find, and on graphs that are hard to connect."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from twinseek.operators.clusters import identity_clusters
from twinseek.plans import identity, jobs
from twinseek.sources.tables import Tables


def union_find(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for person, device in pairs:
        a, b = find((0, person)), find((1, device))
        root[max(a, b)] = min(a, b)
    people, devices = {}, {}
    for kind, members in ((0, people), (1, devices)):
        for node in {(kind, pair[kind]) for pair in pairs}:
            members.setdefault(find(node), []).append(node[1])
    return {p: (min(group), len(group), len(devices[r])) for r, group in people.items() for p in group}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_equals_union_find(spark, sf):
    day = Tables(spark, data_dir(sf)).default_day()
    rows = jobs.id_map_clean(spark, data_dir(sf)).where(F.col("day") == day).collect()
    found = identity.identity_clusters(spark, data_dir(sf)).collect()
    assert {r.agsid: tuple(r)[1:] for r in found} == union_find([(r.agsid, r.aguserid) for r in rows if r.agsid and r.aguserid])
    assert len({r.agsid for r in found}) == len(found) and any(r.persons > 2 for r in found)


def test_long_chain_and_very_shared_device(spark):
    """1,000 people who each share a device with the next, 100,000 with the same device, and IDs used by both kinds."""
    chain = [(f"P{i * 7919 % 1000:04}", f"D{(i * 7919 + step) % 1000:04}") for i in range(1000) for step in (0, 1) if i * 7919 % 1000 + step < 1000]
    more = [("alone", "alone"), ("other", "x"), ("x", "other")]
    crowd = spark.range(100_000).select(F.format_string("Q%06d", "id").alias("agsid"), F.lit("everybody's").alias("aguserid"))
    pairs = crowd.unionByName(spark.createDataFrame(chain + more, "agsid string, aguserid string"))
    found = {tuple(r): n for *r, n in identity_clusters(pairs).groupBy("cluster", "persons", "devices").count().collect()}
    assert found == {("P0000", 1000, 1000): 1000, ("Q000000", 100_000, 1): 100_000, ("alone", 1, 1): 1, ("other", 1, 1): 1, ("x", 1, 1): 1}


def test_no_pairs(spark):
    assert identity_clusters(spark.createDataFrame([], "agsid string, aguserid string")).count() == 0
