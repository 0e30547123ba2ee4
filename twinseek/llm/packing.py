"""Whole numbers as bytes, each list in the narrowest type that holds it."""

from __future__ import annotations

import numpy as np
import zstandard

_TYPES = ("<u1", "<i1", "<u2", "<i2", "<u4", "<i4", "<i8")


def pack(values: np.ndarray) -> bytes:
    """The values after three bytes that name their type; the shape is not kept."""
    low, high = (int(values.min()), int(values.max())) if values.size else (0, 0)
    kind = next(t for t in _TYPES if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return kind.encode() + values.astype(kind).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The values of ``pack`` in the type they were stored in."""
    return np.frombuffer(packed, packed[:3].decode(), offset=3)


def squeeze(values: np.ndarray) -> bytes:
    """Unsigned numbers, compressed: all lowest bytes first, then the next ones, and so on.

    Sorted lists shrink most when their differences are squeezed (see ``squeeze_sorted``).
    """
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def expand(squeezed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(squeezed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def squeeze_sorted(values: np.ndarray) -> bytes:
    return squeeze(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def expand_sorted(squeezed: bytes) -> np.ndarray:
    return np.cumsum(expand(squeezed), dtype=np.uint64)
