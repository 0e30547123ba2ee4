"""Group near-duplicate texts with DartMinHash signatures and banded joining.

A text's elements are its distinct runs of five words. Every element has a region in
which hashed darts land; the region's size is the element's weight. The earliest
dart per coordinate makes the signature, and since darts are thrown per text and not
per element and coordinate, a signature costs about ``k log k`` darts plus one step
per element. Texts that agree on a whole band of coordinates share a bucket. In
each bucket all members are compared with one hub, and those unlike it with a second
one. That joins large groups cheaply. Members of a bucket that are still in different
groups are then all compared with each other, in blocks of bounded size. Close calls
are settled on the exact sets. These are dealt out by text once and never move again,
unless they are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from twinseek.llm import bytescan
from twinseek.llm.components import save, save_dealt
from twinseek.llm.frames import annotate
from twinseek.operators.clusters import connect

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 30, 5
COORDINATES = BANDS * BAND_ROWS
#: Rounds with hubs before the members of a bucket are all compared with each other.
HUB_ROUNDS = 2
#: Size of the two sides of a comparing block; a text counts as its set and TEXT_BYTES.
SIDE_BYTES, TEXT_BYTES = (1 << 20, 4 << 20), 1024

_U = np.uint64
#: Chances of at most 0, 1, 2 ... darts in a cell that expects one, on a 32-bit scale.
_DARTS = np.array([sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) * 2**32 for n in range(12)])


def signatures(elements: np.ndarray, rows: np.ndarray, n_rows: int, weights: np.ndarray | None = None,
               k: int = COORDINATES) -> np.ndarray:
    """The k-coordinate signature of each row's weighted elements.

    ``rows`` ascends. Two rows agree on a coordinate with a chance equal to their
    weighted Jaccard similarity. Rows without elements get zeros. A weight w takes
    ``ceil(w)`` unit regions, the last of them partly filled.
    """
    full = np.full(len(elements), 1.0) if weights is None else weights
    if weights is not None:
        units = np.ceil(full).astype(np.int64)
        at = np.repeat(np.arange(len(elements)), units)
        unit = np.arange(len(at)) - np.repeat(np.cumsum(units) - units, units)
        elements = elements[at] + bytescan.mix(unit.astype(np.uint64))
        full, rows = np.minimum(full[at] - unit, 1.0), rows[at]
    out = np.zeros((n_rows, k), np.uint64)
    counts = np.bincount(rows, minlength=n_rows)
    open_rows = np.flatnonzero(counts)
    expected = k * (math.log(k) + 4)
    while len(open_rows):
        chosen = np.zeros(n_rows, bool)
        chosen[open_rows] = True
        mine = np.flatnonzero(chosen[rows])
        cells = np.maximum(np.ceil(expected / np.maximum(counts, 1)).astype(np.int64), 1)[rows[mine]]
        at = np.repeat(mine, cells)
        cell = (np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells)).astype(np.uint64)
        spot = bytescan.mix(elements[at] + cell * _U(0xD1B54A32D192ED03))
        darts = np.searchsorted(_DARTS, (spot >> _U(32)).astype(np.float64), side="right")
        hit = np.repeat(np.arange(len(at)), darts)
        nth = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = bytescan.mix(spot[hit] + (nth.astype(np.uint64) + _U(1)) * _U(0x9E3779B97F4A7C15))
        if weights is not None:
            inside = (bytescan.mix(dart) >> _U(11)).astype(np.float64) / 2**53 < full[at[hit]]
            hit, dart = hit[inside], dart[inside]
        place = rows[at[hit]] * k + ((dart >> _U(32)) % _U(k)).astype(np.int64)
        time = (cell[hit] << _U(32)) | (dart & _U(0xFFFFFFFF))
        first = np.full(n_rows * k, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(first, place, time)
        won = time == first[place]
        flat = out.reshape(-1)
        flat[place[won]] = dart[won]
        missing = (first == np.iinfo(np.uint64).max).reshape(n_rows, k).any(axis=1)
        open_rows = open_rows[missing[open_rows]]
        expected *= 2
    return out


def shingle_sets(part: bytescan.Slice, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """``(32-bit shingle hashes, rows)``, ascending and distinct within each row.

    A text of fewer words is one shingle.
    """
    starts, ends = part.words()
    word_rows = part.row_of(starts)
    hashes = part.hashes(starts, ends)
    keys = bytescan.windows(hashes, word_rows, words)
    whole = word_rows[:len(keys)] == word_rows[words - 1:] if len(keys) else np.zeros(0, bool)
    keys, rows = keys[whole], word_rows[:len(whole)][whole]
    counts = np.bincount(word_rows, minlength=part.rows)
    for row in np.flatnonzero((counts > 0) & (counts < words)).tolist():
        mine = hashes[np.searchsorted(word_rows, row):np.searchsorted(word_rows, row, side="right")]
        keys = np.append(keys, bytescan.mix(bytescan.windows(mine, mine, len(mine)) + _U(len(mine))))
        rows = np.append(rows, row)
    packed = np.unique((rows.astype(np.uint64) << _U(32)) | (keys >> _U(32)))
    return (packed & _U(0xFFFFFFFF)).astype(np.uint32), (packed >> _U(32)).astype(np.int64)


def _sketch(part: bytescan.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    sets, rows = shingle_sets(part)
    elements = bytescan.mix(sets.astype(np.uint64) + _U(1))
    signature = signatures(elements, rows, part.rows)
    bands = np.zeros((part.rows, BANDS), np.uint64)
    for i in range(BAND_ROWS):
        bands = bytescan.mix(bands + signature[:, i::BAND_ROWS]) + np.arange(1, BANDS + 1, dtype=np.uint64)
    sums = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(bytescan.mix(elements), out=sums[1:])
    cuts = np.searchsorted(rows, np.arange(part.rows + 1))
    key = bytescan.mix(sums[cuts[1:]] - sums[cuts[:-1]])
    whole = sets.tobytes()
    return (key.view(np.int64), np.where((cuts[1:] > cuts[:-1])[:, None], bands, 0).view(np.int64),
            (signature & _U(0xFF)).astype(np.uint8), [whole[4 * a:4 * b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())])


_SKETCH = [StructField("node", LongType()), StructField("bands", ArrayType(LongType())),
           StructField("signature", BinaryType()), StructField("shingles", BinaryType())]


def _scan(texts):
    parts = [_sketch(part) for part in bytescan.slices(texts)]
    if not parts:
        return [[], [], [], []]
    bands = np.concatenate([p[1] for p in parts])
    offsets = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
    return [np.concatenate([p[0] for p in parts]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.reshape(-1))),
            [s.tobytes() for p in parts for s in p[2]], [s for p in parts for s in p[3]]]


def _agreement(pairs: DataFrame, column: str, table: DataFrame, share, similarity) -> DataFrame:
    """``pairs`` (a, b) with ``share``, computed from both nodes' ``column``."""
    left = table.select(F.col("node").alias("a"), F.col(column).alias("left"))
    right = table.select(F.col("node").alias("b"), F.col(column).alias("right"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")

    def judge(batches):
        for batch in batches:
            found = [share(x, y) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], names=["a", "b", "share"])

    return joined.mapInArrow(judge, "a bigint, b bigint, share double").where(similarity)


def _same_coordinates(x: bytes, y: bytes) -> float:
    same = np.count_nonzero(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8)) / len(x)
    return (same - 1 / 256) / (1 - 1 / 256)


def _jaccard(x: bytes, y: bytes) -> float:
    a, b = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def _links(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets are similar enough.

    The signature's agreement settles pairs at least five standard errors away from
    the threshold; the others are compared on their exact sets.
    """
    error = 5 * math.sqrt(similarity * (1 - similarity) / COORDINATES)
    rated = save(_agreement(pairs, "signature", nodes, _same_coordinates, F.col("share") >= similarity - error))
    sure = F.col("share") >= similarity + error
    exact = _agreement(rated.where(~sure).select("a", "b"), "shingles", nodes, _jaccard, F.col("share") >= similarity)
    return save(rated.where(sure).unionByName(exact).select("a", "b"))


def _undecided(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with each node's ``part``, in the buckets that hold several parts."""
    known = members.join(groups, "node", "left").select("node", "bucket", F.coalesce("root", "node").alias("part"))
    mixed = known.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    return save(known.join(mixed.select("bucket"), "bucket", "left_semi"))


def linked_parts(block: pa.Table, similarity: float) -> pa.Table:
    """``(a, b)``: parts of which a text of the block's first side is similar to one of its second side.

    Elements that only one text has add nothing to an intersection; the others are
    counted by products of 0/1 matrices, some thousand elements at a time.
    """
    nodes, first, place = np.unique(block.column("node").to_numpy(), return_index=True, return_inverse=True)
    parts, second = block.column("part").to_numpy()[first], block.column("second").to_numpy(zero_copy_only=False)
    left, right = np.unique(place[~second]), np.unique(place[second])
    sets = [np.frombuffer(x, np.uint32) for x in block.column("shingles").take(pa.array(first)).to_pylist()]
    sizes = np.array([len(x) for x in sets], np.float32)
    owner = np.repeat(np.arange(len(nodes)), sizes.astype(np.int64))
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[element] > 1
    owner, element = owner[shared], (np.cumsum(times > 1) - 1)[element[shared]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, 2048):
        a, b = np.searchsorted(element, [start, start + 2048])
        has = np.zeros((len(nodes), 2048), np.float32)
        has[owner[a:b], element[a:b] - start] = 1
        both += has[left] @ has[right].T
    alike = both.astype(np.float64) / (sizes[left][:, None] + sizes[right] - both) >= similarity
    x, y = np.nonzero(alike & (parts[left][:, None] != parts[right]))
    links = np.unique(np.sort(np.stack([parts[left[x]], parts[right[y]]], axis=1), axis=1), axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _all_links(members: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Links between the parts of each bucket, from every pair of its members in different parts.

    Each such pair has a member outside the bucket's largest part. Those members form
    the first side, all members the second; both sides are cut into slices, and every
    two slices meet in one block. Buckets with the same members are compared once.
    """
    sets = nodes.select("node", "shingles")
    cost = F.octet_length("shingles") + TEXT_BYTES
    sized = members.select("bucket", "node", "part").join(sets.select("node", cost.alias("cost")), "node")
    parts = sized.groupBy("bucket", "part").agg(
        F.sum("cost").alias("cost"), F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("print"))
    buckets = parts.groupBy("bucket").agg(F.max(F.struct("cost", "part"))["part"].alias("largest"), F.max("cost").alias("most"),
                                          F.sum("cost").alias("cost"), F.sum("n").alias("n"), F.sum("print").alias("print"))
    buckets = buckets.groupBy("n", "print").agg(F.min(F.struct("bucket", "largest", "most", "cost")).alias("one")).select(
        "one.bucket", "one.largest", F.ceil((F.col("one.cost") - F.col("one.most")) / SIDE_BYTES[0]).cast("int").alias("firsts"),
        F.ceil(F.col("one.cost") / SIDE_BYTES[1]).cast("int").alias("seconds"))

    def cells(second: bool):
        cut, other = ("seconds", "firsts") if second else ("firsts", "seconds")
        mine = F.pmod(F.xxhash64("node", F.lit(cut)), F.col(cut)).cast("int")
        return F.transform(F.sequence(F.lit(0), F.col(other) - 1), lambda i: F.struct(
            (i if second else mine).alias("i"), (mine if second else i).alias("j"), F.lit(second).alias("second")))

    placed = members.select("bucket", "node", "part").join(buckets, "bucket")
    spread = placed.select("bucket", "node", "part", F.explode(
        F.when(F.col("part") == F.col("largest"), cells(True)).otherwise(F.concat(cells(True), cells(False)))).alias("cell"))
    blocks = spread.select("bucket", "node", "part", "cell.*").join(sets, "node")
    return save(blocks.groupBy("bucket", "i", "j").applyInArrow(lambda block: linked_parts(block, similarity), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``(key, class_id, class_size, class_key, text_hash)`` for every row; near duplicates share a class.

    ``class_id`` is the smallest key of the class (null if it has none). Where keys repeat, two
    classes can have the same one, but never the same ``class_key``; ``text_hash`` (``xxhash64``)
    then tells a key's rows apart. Texts with
    equal sets of five-word runs are one node, so copies are never paired with each
    other; null, empty and blank texts form one class. A link needs a Jaccard
    similarity of ``similarity``; classes are the connected components of links.
    """
    body = F.col(f"`{text}`").cast("string")
    sketches = annotate(docs.select(F.col(f"`{key}`").alias("id"), F.xxhash64(body).alias("text_hash"), body.alias("text")),
                        _scan, _SKETCH, keep=["id", "text_hash"])
    placed = save(sketches.select("id", "text_hash", "node"))
    nodes = save_dealt(sketches.where(F.octet_length("shingles") > 0).groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("bands", "signature", "shingles")]), "node")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    left = members = save(members.join(shared, "bucket"))
    links = None
    for step in range(HUB_ROUNDS):
        hubs = left.groupBy("bucket").agg(F.max(F.struct(F.xxhash64("node", F.lit(step)).alias("order"), "node"))["node"].alias("hub"))
        met = left.join(hubs, "bucket").where("node != hub").select(
            "node", "bucket", F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
        found = _links(met.select("a", "b").distinct(), nodes, similarity)
        links = found if links is None else links.unionByName(found)
        if step < HUB_ROUNDS - 1:
            left = met.join(found, ["a", "b"], "left_anti").select("node", "bucket")

    def joined(links: DataFrame) -> DataFrame:
        return connect(links.select(F.col("a").alias("node"), F.col("b").alias("other")))

    groups = joined(links)
    left = _undecided(members, groups)
    if not left.isEmpty():
        groups = joined(_all_links(left, nodes, similarity).unionByName(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    placed = placed.join(groups, "node", "left").select("id", "text_hash", F.coalesce("root", "node").alias("node"))
    classes = placed.groupBy("node").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(classes, "node").select(
        F.col("id").alias(key), "class_id", "class_size", F.col("node").alias("class_key"), "text_hash")
