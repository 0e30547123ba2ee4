"""Clusters of people who share devices, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from twinseek.session import save_rows


def connect(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``node, other``); ``root`` is the least node it can reach.

    A round has two steps. Every node first points its greater neighbours to its least
    one, and then itself and its lesser neighbours. That leaves no more edges than before and
    bends long chains into stars, so few rounds are needed. No node gathers its
    neighbours in one row: all steps are joins and minima, which are merged before they are
    shuffled, and adaptive execution splits a join on a node with very many neighbours.
    """
    edges = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).where("node != other")
    before = None
    while True:
        seen = Observation()
        edges = save_rows(edges.distinct().observe(
            seen, F.count(F.lit(1)).alias("edges"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")).alias("digest")))
        if seen.get == before:
            return edges.select("node", F.col("other").alias("root")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
        before = seen.get
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        greater = (both.where("other > node").join(least, "node").where("other != least")
                   .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = greater.groupBy("node").agg(F.min("other").alias("least"))
        edges = (greater.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .unionByName(least.select("node", F.col("least").alias("other"))).where("node != other"))


def identity_clusters(pairs: DataFrame) -> DataFrame:
    """``(agsid, cluster, persons, devices)`` for every person of ``pairs`` (``agsid, aguserid``).

    ``cluster`` is the least ``agsid`` that a chain of shared devices leads to. A device
    links its people to the least of them, so one that very many share adds one edge
    per person. People who share nothing never enter the rounds.
    """
    pairs = save_rows(pairs.select("agsid", "aguserid").distinct())
    devices = save_rows(pairs.groupBy("aguserid").agg(F.min("agsid").alias("first"), F.max("agsid").alias("last")))
    shared = devices.where("first != last").select("aguserid", "first")
    linked = connect(pairs.join(shared, "aguserid").select(F.col("agsid").alias("node"), F.col("first").alias("other")))
    people = save_rows(pairs.select("agsid").distinct().join(linked.withColumnRenamed("node", "agsid"), "agsid", "left")
                       .select("agsid", F.coalesce("root", "agsid").alias("cluster")))
    owned = devices.select(F.col("first").alias("agsid")).join(people, "agsid")
    sizes = people.groupBy("cluster").agg(F.count(F.lit(1)).alias("persons")).join(
        owned.groupBy("cluster").agg(F.count(F.lit(1)).alias("devices")), "cluster")
    return people.join(sizes, "cluster").select("agsid", "cluster", "persons", "devices")
