"""Remove long passages that an earlier text already has, from sorted suffix runs.

A passage is WINDOW bytes or more. Each window has an anchor: the run of GRAM bytes
in it with the least hash, so equal windows have equal anchors. Suffixes are sorted
only from anchors that occur in more than one text, about one byte in a hundred.

Blocks of texts sort their suffixes, keep one per equal neighbourhood, and send them
front-coded: the length shared with the suffix before, and the rest. A loser tree
merges the runs; it knows how much each candidate shares with the last winner and
compares only from there. The merged order and its common-prefix lengths then tell
which windows around an anchor are equal and which text had them first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from twinseek.llm import bytescan
from twinseek.llm.blocks import count_blocks, in_blocks

WINDOW, GRAM = 50, 20
BLOCK_BYTES = 16 << 20
BEFORE = WINDOW - GRAM
WIDTH = WINDOW + BEFORE  # the suffix, then the bytes before it in reverse
_PLACE_BITS = 30

_U = np.uint64


def anchors(part: bytescan.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first window, last window, row, gram hash)``, by position.

    The windows that share an anchor start at consecutive bytes.
    """
    none = np.zeros(0, np.int64)
    n = len(part.data) - GRAM + 1
    if n < BEFORE + 1:
        return none, none, none, none, none.astype(np.uint64)
    at = np.arange(n)
    grams = part.hashes(at, at + GRAM)
    low = (grams >> _U(_PLACE_BITS) << _U(_PLACE_BITS)) | at.astype(np.uint64)
    reach = 1
    while reach * 2 <= BEFORE + 1:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    rest = BEFORE + 1 - reach
    low = np.minimum(low[:len(low) - rest], low[rest:])
    row = np.repeat(np.arange(part.rows), np.diff(part.offsets))[:len(low)]
    window = np.flatnonzero(np.arange(len(low)) + WINDOW <= part.offsets[row + 1])
    anchor = (low[window] & _U((1 << _PLACE_BITS) - 1)).astype(np.int64)
    row = row[window]
    new = np.ones(len(window), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(window)) - 1 if len(first) else first
    return anchor[first], window[first], window[last], row[first], grams[anchor[first]]


def _binary(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.tobytes() for v in values], pa.binary())


def _arrays(table: pa.Table, name: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(v, kind) for v in table.column(name).to_pylist()]


_PRINTS = "bucket int, block int, prints binary, several binary"


def _list_prints(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        prints, rows = [], []
        for part in bytescan.slices(table.column("text")):
            _, _, _, row, grams = anchors(part)
            prints.append(grams)
            rows.append(row + part.first)
        grams, row = np.concatenate(prints), np.concatenate(rows)
        bucket = (grams % _U(buckets)).astype(np.int64)
        order = np.lexsort((grams >> _U(32), bucket))
        bucket, row, short = bucket[order], row[order], (grams[order] >> _U(32)).astype(np.uint32)
        new = np.ones(len(short), bool)
        new[1:] = (short[1:] != short[:-1]) | (bucket[1:] != bucket[:-1])
        first = np.flatnonzero(new)
        several = np.minimum.reduceat(row, first) != np.maximum.reduceat(row, first) if len(first) else new
        cuts = np.searchsorted(bucket[first], np.arange(buckets + 1))
        spans = [(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"bucket": pa.array(range(buckets), pa.int32()),
                         "block": pa.array([table.column("block")[0].as_py()] * buckets, pa.int32()),
                         "prints": _binary([short[first[a:b]] for a, b in spans]), "several": _binary([several[a:b] for a, b in spans])})
    return run


def _shared_prints(table: pa.Table) -> pa.Table:
    """Per block, its prints that occur in more than one text."""
    prints, several = _arrays(table, "prints", np.uint32), _arrays(table, "several", bool)
    every = np.concatenate(prints)
    again = bytescan.repeated(every) | np.isin(every, every[np.concatenate(several)])
    cuts = np.cumsum([0, *map(len, prints)])
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                     "prints": _binary([p[again[a:b]] for p, a, b in zip(prints, cuts[:-1], cuts[1:])])})


_RUNS = ("bucket int, block int, shared binary, rest binary, ids binary, low binary, high binary, texts binary, starts binary, "
         "done_texts binary, done_starts binary, done_ends binary")
_RUN_KINDS = {"shared": np.uint8, "rest": np.uint8, "ids": np.int64, "low": np.uint8, "high": np.uint8, "texts": np.int32,
              "starts": np.int32, "done_texts": np.int32, "done_starts": np.int32, "done_ends": np.int32}


def front_code(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(length shared with the row before, all remaining bytes)`` of sorted rows."""
    shared = np.zeros(len(strings), np.uint8)
    if len(strings) > 1:
        differ = strings[1:] != strings[:-1]
        shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
    return shared, strings[np.arange(strings.shape[1]) >= shared[:, None]]


def front_decode(shared: np.ndarray, rest: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The rows that ``front_code`` took apart."""
    own = np.arange(width) >= shared[:, None]
    out = np.zeros((len(shared), width), np.uint8)
    out[own] = rest
    source = np.where(own, np.arange(len(shared))[:, None], 0)
    np.maximum.accumulate(source, axis=0, out=source)
    return np.take_along_axis(out, source, axis=0)


def _suffixes(part: bytescan.Slice, anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The bytes from each anchor on and, reversed, those ahead of it, as far as its windows reach; then zeros."""
    places = np.concatenate([np.arange(WINDOW), -1 - np.arange(BEFORE)]) + anchor[:, None]
    inside = (places >= first[:, None]) & (places < last[:, None] + WINDOW)
    return np.where(inside, part.data[np.clip(places, 0, len(part.data) - 1)], 0).astype(np.uint8)


def join_spans(texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes in as few spans per text as possible, by text and start."""
    order = np.lexsort((starts, texts))
    texts, starts, ends = (x[order].astype(np.int64) for x in (texts, starts, ends))
    if not len(texts):
        return texts, starts, ends
    shift = texts * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + shift)
    new = np.ones(len(texts), bool)
    new[1:] = (starts + shift)[1:] > reach[:-1]
    new[1:] |= texts[1:] != texts[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(texts)) - 1
    return texts[first], starts[first], reach[last] - shift[last]


def _text_numbers(block: pa.Table) -> np.ndarray:
    """A number for each row of a block that does not depend on the order of rows."""
    return np.unique(block.column("tag").to_numpy(), return_inverse=True)[1]


def _sort_runs(buckets: int):
    def run(block: pa.Table, wanted: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({n: pa.array([], pa.int32() if n in ("bucket", "block") else pa.binary()) for n in ("bucket", "block", *_RUN_KINDS)})
        keys = [(np.uint64(b) << _U(32)) | p.astype(np.uint64) for b, p in zip(wanted.column("bucket").to_pylist(), _arrays(wanted, "prints", np.uint32))]
        keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))
        row_ids, numbers = block.column("order").to_numpy(), _text_numbers(block)
        parts = []
        for part in bytescan.slices(block.column("text")):
            anchor, first, last, row, grams = anchors(part)
            key = ((grams % _U(buckets)) << _U(32)) | (grams >> _U(32))
            spot = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            chosen = np.flatnonzero(keys[spot] == key) if len(keys) else np.zeros(0, np.int64)
            anchor, first, last, row, key = (x[chosen] for x in (anchor, first, last, row, key))
            parts.append([_suffixes(part, anchor, first, last), (key >> _U(32)).astype(np.int64), (anchor - last).astype(np.uint8),
                          (anchor - first).astype(np.uint8), row_ids[row + part.first], numbers[row + part.first], anchor - part.offsets[row]])
        strings, bucket, low, high, ids, texts, starts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(ids, kind="stable")
        order = order[np.argsort(np.ascontiguousarray(strings[order]).view(f"S{WIDTH}").ravel(), kind="stable")]
        order = order[np.argsort(bucket[order], kind="stable")]
        strings, bucket, low, high, ids, texts, starts = (x[order] for x in (strings, bucket, low, high, ids, texts, starts))
        new = np.ones(len(ids), bool)
        if len(ids) > 1:
            new[1:] = ((strings[1:] != strings[:-1]).any(axis=1) | (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
        least = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
        done = ids > least
        settled = join_spans(texts[done], starts[done] - high[done], starts[done] - low[done] + WINDOW)
        kept = ~done
        strings, bucket, low, high, ids, texts, starts = (x[kept] for x in (strings, bucket, low, high, ids, texts, starts))
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        columns: dict[str, list] = {name: [] for name in _RUN_KINDS}
        own = block.column("block")[0].as_py()
        for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])):
            shared, rest = front_code(strings[x:y])
            mine = settled if b == own % buckets else [s[:0] for s in settled]
            for name, value in zip(_RUN_KINDS, (shared, rest, ids[x:y], low[x:y], high[x:y], texts[x:y], starts[x:y], *mine)):
                columns[name].append(value.astype(_RUN_KINDS[name]))
        packed = {name: _binary(values) for name, values in columns.items()}
        pack = zstandard.ZstdCompressor(level=1).compress
        packed["rest"] = pa.array([pack(v) for v in columns["rest"]], pa.binary())
        return pa.table({"bucket": pa.array(range(buckets), pa.int32()), "block": pa.array([own] * buckets, pa.int32()), **packed})
    return run


def merge_runs(runs: list[tuple[list[list[int]], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs with a loser tree that keeps common-prefix lengths.

    A run is its strings, as lists of big-endian 8-byte words, and each string's
    length shared with the one before. Returns the run of every output string, in
    order, and its length shared with the output before it. A candidate that shares
    more with the last winner is smaller; only equal lengths need a comparison, and
    that starts where the shared part ends.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    at = [0] * size
    shares = [0 if i < len(runs) and runs[i][0] else -1 for i in range(size)]
    words: list = [r[0] for r in runs] + [[]] * (size - len(runs))
    current: list = [w[0] if w else None for w in words]
    width = 8 * len(next((c for c in current if c), []))

    def play(x: int, y: int) -> tuple[int, int]:
        """``(winner, loser)``; the loser's length is then the one shared with the winner."""
        h = shares[x]
        if h != shares[y]:
            return (x, y) if h > shares[y] else (y, x)
        if h < 0 or h == width:
            return x, y
        a, b, i = current[x], current[y], h >> 3
        while a[i] == b[i]:
            i += 1
            if 8 * i == width:
                shares[y] = width
                return x, y
        h = 8 * i + ((64 - (a[i] ^ b[i]).bit_length()) >> 3)
        if a[i] < b[i]:
            shares[y] = h
            return x, y
        shares[x] = h
        return y, x

    losers = [0] * size
    round_winners = list(range(size))
    node = size
    while len(round_winners) > 1:
        node //= 2
        pairs = [play(x, y) for x, y in zip(round_winners[::2], round_winners[1::2])]
        losers[node:2 * node] = [loser for _, loser in pairs]
        round_winners = [winner for winner, _ in pairs]
    winner = round_winners[0]
    order, lengths = [], []
    while shares[winner] >= 0:
        order.append(winner)
        lengths.append(shares[winner])
        at[winner] += 1
        if at[winner] < len(words[winner]):
            current[winner] = words[winner][at[winner]]
            shares[winner] = runs[winner][1][at[winner]]
        else:
            shares[winner] = -1
        node = (winner + size) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
    return order, lengths


def first_seen(lengths: np.ndarray, before: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest offset of each suffix at which an earlier text has the same window.

    A window that starts ``offset`` bytes ahead of the anchor is equal in two
    neighbours of the merged order when they share WINDOW - offset bytes and the
    ``offset`` bytes before. Without such a window the smallest exceeds the largest.
    """
    nearest, farthest = np.full(len(ids), BEFORE + 1), np.full(len(ids), -1)
    ahead = np.zeros(len(ids), np.uint64)
    for offset in range(BEFORE + 1):
        if offset:
            ahead = ahead * _U(0x9E3779B97F4A7C15) + before[:, offset - 1] + _U(1)
        mine = np.flatnonzero((low <= offset) & (offset <= high))
        if not len(mine):
            continue
        same = np.cumsum(lengths < WINDOW - offset).astype(np.uint64)
        keys = bytescan.mix(bytescan.mix(ahead[mine]) + same[mine])
        order = np.argsort(keys)
        keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        least = np.minimum.reduceat(ids[mine][order], np.flatnonzero(new))[np.cumsum(new) - 1]
        later = mine[order][ids[mine][order] > least]
        nearest[later] = np.minimum(nearest[later], offset)
        farthest[later] = offset
    return nearest, farthest


_REPEATS = "block int, texts binary, starts binary, ends binary"


def _merge_bucket(table: pa.Table) -> pa.Table:
    runs = {name: _arrays(table, name, kind) for name, kind in _RUN_KINDS.items() if name != "rest"}
    unpack = zstandard.ZstdDecompressor().decompress
    runs["rest"] = [np.frombuffer(unpack(v), np.uint8) for v in table.column("rest").to_pylist()]
    strings = [front_decode(s, r) for s, r in zip(runs["shared"], runs["rest"])]
    order, lengths = merge_runs([(m.view(">u8").tolist(), s.tolist()) for m, s in zip(strings, runs["shared"])])
    order, lengths = np.array(order, np.int64), np.array(lengths, np.int64)
    bases = np.cumsum([0, *map(len, strings)])
    place = np.empty(len(order), np.int64)
    place[np.argsort(order, kind="stable")] = np.arange(len(order))  # a run's strings leave in their own order
    every = {name: np.concatenate(runs[name])[place] for name in ("low", "high", "ids", "texts", "starts")}
    before = np.concatenate(strings)[place][:, WINDOW:].astype(np.uint64)
    nearest, farthest = first_seen(lengths, before, every["low"], every["high"], every["ids"])
    hit = nearest <= farthest
    out = {"texts": [], "starts": [], "ends": []}
    for number in range(len(strings)):
        mine = hit & (place >= bases[number]) & (place < bases[number + 1])
        out["texts"].append(np.concatenate([every["texts"][mine], runs["done_texts"][number]]))
        out["starts"].append(np.concatenate([every["starts"][mine] - farthest[mine], runs["done_starts"][number]]))
        out["ends"].append(np.concatenate([every["starts"][mine] - nearest[mine] + WINDOW, runs["done_ends"][number]]))
    return pa.table({"block": table.column("block"), **{name: _binary([v.astype(np.int32) for v in values]) for name, values in out.items()}})


def _cut(block: pa.Table, repeats: pa.Table) -> pa.Table:
    texts, starts, ends = (np.concatenate([np.zeros(0, np.int64), *_arrays(repeats, n, np.int32)]) for n in ("texts", "starts", "ends"))
    texts, starts, ends = join_spans(texts, starts, ends)
    numbers = _text_numbers(block)
    sizes, removed, spans, kept = [], [], [], []
    for part in bytescan.slices(block.column("text")):
        mine = numbers[part.first:part.first + part.rows]
        first, last = np.searchsorted(texts, mine), np.searchsorted(texts, mine, side="right")
        count = last - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        shift = np.repeat(part.offsets[:-1], count)
        depth = np.zeros(len(part.data) + 1, np.int64)
        np.add.at(depth, starts[at] + shift, 1)
        np.add.at(depth, ends[at] + shift, -1)
        gone = np.cumsum(depth)[:-1] > 0
        begin, _ = part.spans(gone)
        sizes.append(np.diff(part.offsets))
        removed.append(part.per_row(gone))
        spans.append(np.bincount(part.row_of(begin), minlength=part.rows))
        left = part.data[~gone].tobytes()
        cuts = np.concatenate([[0], np.cumsum(sizes[-1] - removed[-1])]).tolist()
        kept += [left[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table({"id": block.column("id"), "n_bytes": np.concatenate(sizes), "n_removed": np.concatenate(removed),
                     "n_spans": np.concatenate(spans), "kept_bytes": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept_bytes)`` for every row.

    Removed are the UTF-8 bytes covered by a WINDOW-byte string that also starts in a
    text with a smaller key. ``key`` must be an integer; a null key counts as the
    largest. Rows with equal keys never take from each other. A null text is empty.
    The whole job is one plan, so the texts are sent to their blocks once.
    """
    count = count_blocks(docs, text, BLOCK_BYTES)
    order = F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(2**63 - 1))
    blocks = in_blocks(docs, key, text, count, order=order, tag=F.xxhash64(order, F.col(f"`{text}`")))
    by_block = blocks.groupBy("block")
    prints = by_block.applyInArrow(_list_prints(count), _PRINTS)
    shared = prints.groupBy("bucket").applyInArrow(_shared_prints, "block int, bucket int, prints binary")
    runs = by_block.cogroup(shared.groupBy("block")).applyInArrow(_sort_runs(count), _RUNS)
    repeats = runs.groupBy("bucket").applyInArrow(_merge_bucket, _REPEATS)
    schema = StructType([StructField("id", blocks.schema["id"].dataType), *[StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")],
                         StructField("kept_bytes", BinaryType())])
    return by_block.cogroup(repeats.groupBy("block")).applyInArrow(_cut, schema).withColumnRenamed("id", key)
