"""Blocks of texts: groups of rows that one task can hold with all it looks up.

A job that needs corpus-wide figures for every word or substring of a text first
lists the distinct ones per block, joins those with the figures, and brings the
answers back to the block. Nothing is broadcast, and no row is sent per occurrence.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinseek.llm.bytescan import mix

BLOCK_BYTES = 32 << 20


def count_blocks(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks of about ``block_bytes`` that hold all texts, at least one per core."""
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")))).first()[0] or 0
    return max(-(-total // block_bytes), docs.sparkSession.sparkContext.defaultParallelism)


def in_blocks(docs: DataFrame, key: str, text: str, count: int, **more: Column) -> DataFrame:
    """``(block, id, text)``, and the columns ``more``: rows spread by key over ``count`` blocks.

    Rows with a null key are spread by text; a null text is empty.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    by = F.when(F.col(f"`{key}`").isNull(), F.xxhash64(body)).otherwise(F.xxhash64(F.col(f"`{key}`")))
    return docs.select(F.pmod(by, F.lit(count)).cast("int").alias("block"), F.col(f"`{key}`").alias("id"), body.alias("text"),
                       *[column.alias(name) for name, column in more.items()])


class Lookup:
    """Finds the position of many 64-bit keys at once in a fixed set of distinct keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(int(len(keys) * 2).bit_length(), 4)
        self.table = np.full(1 << self.bits, -1, np.int32)
        left, slots = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.table[slots] < 0
            self.table[slots[free]] = left[free]
            lost = self.table[slots] != left
            left, slots = left[lost], (slots[lost] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the keys; every key must be in the set."""
        slots = self._slots(keys)
        out = self.table[slots]
        wrong = np.flatnonzero(self.keys[out] != keys)
        while len(wrong):
            slots[wrong] = (slots[wrong] + 1) & ((1 << self.bits) - 1)
            out[wrong] = self.table[slots[wrong]]
            wrong = wrong[self.keys[out[wrong]] != keys[wrong]]
        return out


def distinct_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts with the sums of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    every, amount = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every)
    every = every[order]
    first = np.ones(len(every), bool)
    first[1:] = every[1:] != every[:-1]
    at = np.flatnonzero(first)
    return every[at], np.add.reduceat(amount[order], at) if len(at) else amount
