"""Score texts with context-tree weighting over bytes.

Each byte is eight binary decisions. For every context of up to DEPTH earlier bytes
and every decision, Krichevsky-Trofimov estimates give the chance of a one. Weights
over all depths follow from how well each context's own estimate coded the training
texts compared with its longer contexts. The score is the text's log10 probability,
its end included; dividing by the length gives the code length per byte.

Contexts, words and their counts are never broadcast: each block of texts asks for
the ones it holds (see ``blocks``). They travel as sorted, compressed lists, one per block
and group of contexts, and come back with their chances. A context that training never
saw passes on the estimate of the next shorter one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from twinseek.llm import bytescan
from twinseek.llm.blocks import Lookup, count_blocks, distinct_counts, in_blocks
from twinseek.llm.components import save_dealt
from twinseek.llm.packing import expand, expand_sorted, squeeze, squeeze_sorted

DEPTH = 6
#: Groups of contexts by their last two bytes, each weighted by one task, and groups of words.
GROUPS, WORD_GROUPS = 512, 64
#: Size of a block of texts, and lists of keys that are held before they are merged; both bound a worker's memory.
BLOCK_BYTES, MERGE_LISTS = 16 << 20, 64
#: Logarithms of chances travel as multiples of one part in so many.
LOG_PARTS = 4096
END_BYTE = 0xFF  # never part of UTF-8 text
SMOOTHING = 0.1

_U = np.uint64
_WORD = _U(1 << 63)
_END_WORD = np.uint64((1 << 64) - 1)


def _grams(part: bytescan.Slice) -> tuple[np.ndarray, np.ndarray]:
    """``(DEPTH context bytes and the next one, row)`` of every byte and of each end."""
    sizes, gap, depth = np.diff(part.offsets), DEPTH + 1, DEPTH
    rows = np.arange(part.rows)
    wide = np.zeros(len(part.data) + gap * part.rows, np.uint64)
    real = np.ones(len(wide), bool)
    for skip in range(depth):
        real[part.offsets[:-1] + rows * gap + skip] = False
    ends = part.offsets[1:] + rows * gap + depth
    wide[ends] = END_BYTE
    real[ends] = False
    wide[real] = part.data
    real[ends] = True
    grams = wide[depth:].copy()
    for back in range(1, depth + 1):
        grams |= wide[depth - back:len(wide) - back] << _U(8 * back)
    return grams[real[depth:]], np.repeat(rows, sizes + 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 8
    rising = np.ones_like(x)
    for i in range(8):
        rising *= x + i
    return ((y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
            - np.log(rising))


def block_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1.0)


class _Level:
    """One binary decision of all given grams: counts and weights per context depth.

    ``top`` is the shortest context length kept here; all grams share that context.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, level: int, top: int):
        symbol = grams & _U(0xFF)
        self.bit = ((symbol >> _U(7 - level)) & _U(1)).astype(bool)
        node = symbol >> _U(8 - level)
        self.top, self.node = top, node.astype(np.int64) + (1 << level)
        self.places, self.zeros, self.ones, self.share = [], [], [], []
        firsts = []
        for depth in range(top, DEPTH + 1):
            context = (grams >> _U(8)) & _U((1 << (8 * depth)) - 1)
            _, first, place = np.unique((context << _U(8)) | node, return_index=True, return_inverse=True)
            firsts.append(first)
            self.places.append(place)
            self.ones.append(np.bincount(place, weights=counts * self.bit))
            self.zeros.append(np.bincount(place, weights=counts * ~self.bit))
        longer = None
        for i in range(len(firsts) - 1, -1, -1):
            own = block_estimate(self.zeros[i], self.ones[i])
            if longer is None:
                self.coded = own
                self.share.insert(0, np.ones(len(own)))
            else:
                below = np.bincount(self.places[i][firsts[i + 1]], weights=longer, minlength=len(own))
                mixed = np.logaddexp(own, below)
                self.share.insert(0, np.exp(own - mixed))
                self.coded = mixed - math.log(2)
            longer = self.coded

    def chance(self, shorter: np.ndarray) -> np.ndarray:
        """Chance of each gram's bit below the ``top`` context; ``shorter`` serves where nothing was seen."""
        estimates = [shorter]
        seen = []
        for place, zeros, ones in zip(self.places, self.zeros, self.ones):
            total = zeros + ones
            own = (np.where(self.bit, ones[place], zeros[place]) + 0.5) / (total[place] + 1)
            seen.append(total[place] > 0)
            estimates.append(np.where(seen[-1], own, estimates[-1]))
        mixed = estimates[-1]
        for i in range(len(self.places) - 2, -1, -1):
            share = self.share[i][self.places[i]]
            mixed = np.where(seen[i], share * estimates[i + 1] + (1 - share) * mixed, estimates[i + 1])
        return mixed


def _slots(grams: np.ndarray, part: _Level) -> np.ndarray:
    """The last context byte and the decision of every gram as one number."""
    return ((grams >> _U(8)) & _U(0xFF)).astype(np.int64) * 256 + part.node


def summarise_trees(grams: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """What the two upper levels need from the trees below the last two context bytes, summed per slot."""
    found = []
    for level in range(8):
        part = _Level(grams, counts, level, 2)
        slot = np.zeros(len(part.coded), np.int64)
        slot[part.places[0]] = _slots(grams, part)
        slot, place = np.unique(slot, return_inverse=True)
        found.append([slot, *(np.bincount(place, weights=x) for x in (part.coded, part.zeros[0], part.ones[0]))])
    return dict(zip(("slot", "coded", "zeros", "ones"), (np.concatenate(c) for c in zip(*found))))


class UpperLevels:
    """Contexts of one byte and of none, from the summaries of all longer ones: at most 256 times 255 decisions."""

    def __init__(self, slot: np.ndarray, coded: np.ndarray, zeros: np.ndarray, ones: np.ndarray):
        below, self.zeros, self.ones = (np.bincount(slot, weights=x, minlength=256 * 256) for x in (coded, zeros, ones))
        own = block_estimate(self.zeros, self.ones)
        mixed = np.logaddexp(own, below)
        self.share = np.exp(own - mixed)
        self.root_zeros, self.root_ones, coded = (x.reshape(256, 256).sum(axis=0) for x in (self.zeros, self.ones, mixed - math.log(2)))
        own = block_estimate(self.root_zeros, self.root_ones)
        self.root_share = np.exp(own - np.logaddexp(own, coded))

    def log_chances(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after its context; the grams hold whole trees."""

        def estimate(bit: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
            return (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)

        total = np.zeros(len(grams))
        for level in range(8):
            part = _Level(grams, counts, level, 2)
            slot = _slots(grams, part)
            root = estimate(part.bit, self.root_zeros[part.node], self.root_ones[part.node])
            last = np.where(self.zeros[slot] + self.ones[slot] > 0, estimate(part.bit, self.zeros[slot], self.ones[slot]), root)
            longer = self.share[slot] * last + (1 - self.share[slot]) * part.chance(last)
            total += np.log10(self.root_share[part.node] * root + (1 - self.root_share[part.node]) * longer)
        return total


def _block_keys(part: bytescan.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word keys and gram keys of a slice, each with its row; an end is a word too."""
    part.lower()
    starts, ends = part.words()
    words = np.concatenate([part.hashes(starts, ends) | _WORD, np.full(part.rows, _END_WORD)])
    grams, gram_rows = _grams(part)
    return words, np.concatenate([part.row_of(starts), np.arange(part.rows)]), grams, gram_rows


_LISTS = "block int, group int, keys binary, amounts binary"


def _as_lists(lists: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Rows of ``_LISTS`` from ``(block, group, sorted keys, an amount for each)``."""
    blocks, groups = ([row[i] for row in lists] for i in (0, 1))
    return pa.table({"block": pa.array(blocks, pa.int32()), "group": pa.array(groups, pa.int32()),
                     "keys": pa.array([squeeze_sorted(row[2]) for row in lists], pa.binary()),
                     "amounts": pa.array([squeeze(row[3]) for row in lists], pa.binary())})


def _list_keys(table: pa.Table) -> pa.Table:
    """The distinct keys of a block with their counts in training texts, a list per group."""
    training = ~table.column("held_out").to_numpy()
    keys, counts = [], []
    for part in bytescan.slices(table.column("text")):
        learned = training[part.first:part.first + part.rows].astype(np.int64)
        words, word_rows, grams, gram_rows = _block_keys(part)
        for found, rows in ((words, word_rows), (grams, gram_rows)):
            some = distinct_counts([found], [learned[rows]])
            keys.append(some[0])
            counts.append(some[1])
        if len(keys) >= MERGE_LISTS:
            merged = distinct_counts(keys, counts)
            keys, counts = [merged[0]], [merged[1]]
    found, amount = distinct_counts(keys, counts)
    group = np.where(found >= _WORD, GROUPS + found % _U(WORD_GROUPS), bytescan.mix((found >> _U(8)) & _U(0xFFFF)) % _U(GROUPS)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(GROUPS + WORD_GROUPS + 1))
    block = table.column("block")[0].as_py()
    return _as_lists([(block, g, found[order[a:b]], amount[order[a:b]]) for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a])


def _merge(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The key lists of all blocks of a group, and their distinct keys with summed counts."""
    lists = [expand_sorted(k) for k in table.column("keys").to_pylist()]
    return lists, *distinct_counts(lists, [expand(a).astype(np.int64) for a in table.column("amounts").to_pylist()])


def _summarise(table: pa.Table) -> pa.Table:
    """Tree summaries of a group of contexts; a group of words gives its tokens and kinds in slot -1."""
    _, keys, counts = _merge(table)
    if table.column("group")[0].as_py() < GROUPS:
        return pa.table(summarise_trees(keys, counts.astype(np.float64)))
    return pa.table({"slot": [-1], "coded": [float(counts.sum())], "zeros": [float((counts > 0).sum())], "ones": [0.0]})


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, held_out, n_tokens, n_known, train_tokens, base_score, score, n_bytes)`` per row.

    ``held_out`` is a condition on ``docs``; the model learns from the other rows.
    A-Z count as a-z. ``base_score`` comes from smoothed word frequencies, an end of
    text counting as a word. A null text is empty; a null condition counts as held
    out. Without training texts every bit is a coin toss. Repeated rows each count.
    """
    blocks = in_blocks(docs, key, text, count_blocks(docs, text, BLOCK_BYTES), held_out=F.coalesce(held_out, F.lit(True)))
    asked = save_dealt(blocks.groupBy("block").applyInArrow(_list_keys, _LISTS), "group")
    sums = asked.groupBy("group").applyInArrow(_summarise, "slot bigint, coded double, zeros double, ones double") \
        .groupBy("slot").agg(*[F.sum(name).alias(name) for name in ("coded", "zeros", "ones")]).toPandas().set_index("slot")
    tokens, kinds = (int(sums[c].get(-1, 0)) for c in ("coded", "zeros"))
    divisor = tokens + SMOOTHING * (kinds + 1)
    sums = sums[sums.index >= 0]
    upper = UpperLevels(sums.index.to_numpy(np.int64), *(sums[c].to_numpy(float) for c in ("coded", "zeros", "ones")))

    def answer(table: pa.Table) -> pa.Table:
        """The lists of a group with the count of each word, or the chance of each gram, over all training texts."""
        lists, keys, counts = _merge(table)
        group = table.column("group")[0].as_py()
        values = counts if group >= GROUPS else np.rint(-LOG_PARTS * upper.log_chances(keys, counts.astype(np.float64))).astype(np.int64)
        return _as_lists([(block, group, mine, values[np.searchsorted(keys, mine)])
                          for block, mine in zip(table.column("block").to_pylist(), lists)])

    answers = asked.groupBy("group").applyInArrow(answer, _LISTS)

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        lists = [expand_sorted(k) for k in known.column("keys").to_pylist()]
        scale = [1 if g >= GROUPS else -1 / LOG_PARTS for g in known.column("group").to_pylist()]
        value = np.concatenate([expand(a) * s for a, s in zip(known.column("amounts").to_pylist(), scale)])
        lookup = Lookup(np.concatenate(lists))
        columns = []
        for part in bytescan.slices(block.column("text")):
            found, word_rows, grams, gram_rows = _block_keys(part)
            counts = value[lookup.find(found)]
            logs = np.log10((counts + SMOOTHING) / divisor)
            columns.append([
                np.bincount(word_rows, minlength=part.rows), np.bincount(word_rows, weights=counts > 0, minlength=part.rows),
                np.bincount(word_rows, weights=logs, minlength=part.rows),
                np.bincount(gram_rows, weights=value[lookup.find(grams)], minlength=part.rows), np.diff(part.offsets)])
        n_tokens, n_known, base, own, size = (np.concatenate(c) for c in zip(*columns))
        return pa.table({"id": block.column("id"), "held_out": block.column("held_out"), "n_tokens": n_tokens.astype(np.int64),
                         "n_known": n_known.astype(np.int64), "train_tokens": np.full(len(size), tokens, np.int64),
                         "base_score": base, "score": own, "n_bytes": size.astype(np.int64)})

    schema = StructType([StructField("id", blocks.schema["id"].dataType), StructField("held_out", BooleanType()),
                         *[StructField(n, LongType()) for n in ("n_tokens", "n_known", "train_tokens")],
                         StructField("base_score", DoubleType()), StructField("score", DoubleType()), StructField("n_bytes", LongType())])
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema).withColumnRenamed("id", key)
