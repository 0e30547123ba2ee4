"""Vectorised scanning of Arrow text columns: words, lines and their hashes.

A batch is cut into slices of about ``SLICE_BYTES`` at row borders, so scratch
arrays stay small whatever the batch size; one longer text makes its own slice.
Positions are byte positions within the slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20250602).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + (1 << 18))
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Slice:
    """Rows ``first`` to ``last`` (exclusive) of a text column as one byte array."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first = first
        self.data = data
        self.offsets = offsets
        self.rows = len(offsets) - 1
        self._sums: np.ndarray | None = None

    def lower(self) -> None:
        """Lower-case A-Z in place of the data; other bytes stay."""
        upper = (self.data >= 65) & (self.data <= 90)
        self.data = self.data + upper.astype(np.uint8) * np.uint8(32)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that each of the ascending positions lies in."""
        return np.repeat(np.arange(self.rows), np.diff(np.searchsorted(positions, self.offsets)))

    def texts(self) -> list[bytes]:
        whole = self.data.tobytes()
        return [whole[a:b] for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())]

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each row has."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of flagged bytes, cut at row borders."""
        n = len(inside)
        starts = inside.copy()
        ends = np.zeros(n + 1, bool)
        ends[1:] = inside
        if n:
            edge = np.zeros(n + 1, bool)
            edge[self.offsets] = True
            starts[1:] &= ~inside[:-1] | edge[1:n]
            ends[1:n] &= ~inside[1:] | edge[1:n]
        return np.flatnonzero(starts), np.flatnonzero(ends)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Runs of bytes that are not ASCII white space."""
        return self.spans(~WHITE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal strings get equal hashes."""
        if self._sums is None:
            n = len(self.data)
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * _power_table(_BASE, n), out=self._sums[1:])
        raw = self._sums[ends] - self._sums[starts]
        return mix(raw * _power_table(_BASE_INVERSE, len(self.data) + 1)[starts] + (ends - starts).astype(np.uint64))


def slices(texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's rows in order; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        lo, hi = offsets[first], offsets[last]
        yield Slice(first, data[lo:hi], offsets[first:last + 1] - lo)
        first = last


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words.

    Entry i covers words i to i + size - 1; the value is only meaningful where
    ``rows[i] == rows[i + size - 1]``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _U(_BASE) + hashes[k:k + n]
    return mix(total)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur more than once."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    if len(keys) > 1:
        same[1:-1] = ordered[1:] == ordered[:-1]
    out = np.zeros(len(keys), bool)
    out[order] = same[:-1] | same[1:]
    return out


def repeats_after_first(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occurred before."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    if len(keys) > 1:
        ordered = keys[order]
        out[order[1:]] = ordered[1:] == ordered[:-1]
    return out
