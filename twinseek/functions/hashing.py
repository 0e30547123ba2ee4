"""Repeatable hash draws.

``DataFrame.sample`` and ``randomSplit`` depend on partitioning and row order,
so the same job can draw a different sample after a retry or on another
cluster. Here a draw is a pure function of the row's key: the first eight hex
digits of ``md5('<seed>:<key>')`` read as an unsigned 32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def hash32(seed: int, *keys: Column) -> Column:
    """Unsigned 32-bit draw of ``md5('<seed>:<k1>:<k2>...')`` as a bigint."""
    parts: list[Column] = [F.lit(str(seed))]
    for key in keys:
        parts.extend([F.lit(":"), key])
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_fraction_keep(seed: int, fraction: float, *keys: Column) -> Column:
    """True for a repeatable share ``fraction`` of keys."""
    return hash32(seed, *keys) < F.lit(fraction * _TWO_32)


def hash_wave(seed: int, waves: int, key: Column) -> Column:
    """Wave number ``0..waves-1`` of a key; equal weights, disjoint, complete."""
    return F.pmod(hash32(seed, key), F.lit(waves)).cast("int")
