"""Overlap of sets between pairs of campaigns, without pairing people.

Each member is reduced to its *signature*: the sorted list of campaigns it
belongs to (at most the number of campaigns, a small dimension). Members are
then counted per signature, and only that small signature table is expanded
into campaign pairs. The work per member is linear; nothing emits pairs of
members or grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_sizes(members: DataFrame, by: Sequence[str], set_col: str = "cid",
              member_col: str = "agsid") -> DataFrame:
    """``(*by, set, n)``: distinct members per set."""
    return (members.select(*by, set_col, member_col).distinct()
            .groupBy(*by, set_col).agg(F.count(F.lit(1)).alias("n")))


def pair_common(members: DataFrame, by: Sequence[str], set_col: str = "cid",
                member_col: str = "agsid") -> DataFrame:
    """``(*by, set1, set2, common)`` for set pairs with at least one shared member."""
    by = list(by)
    sig = (members.select(*by, set_col, member_col).distinct()
           .groupBy(*by, member_col)
           .agg(F.array_sort(F.collect_list(set_col)).alias("sig"))
           .where(F.size("sig") >= 2))
    per_sig = sig.groupBy(*by, "sig").agg(F.count(F.lit(1)).alias("members"))
    idx = F.sequence(F.lit(0), F.size("sig") - 1)
    pairs = per_sig.select(
        *by, "members",
        F.explode(F.flatten(F.transform(idx, lambda i: F.transform(
            F.filter(idx, lambda j: j > i),
            lambda j: F.struct(F.col("sig")[i].alias("set1"), F.col("sig")[j].alias("set2")))))).alias("p"))
    return (pairs.groupBy(*by, "p.set1", "p.set2")
            .agg(F.sum("members").cast("bigint").alias("common")))
