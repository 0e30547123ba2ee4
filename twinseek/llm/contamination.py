"""Find benchmark items in training texts with a BM25 index and block-max WAND.

The terms are pairs of adjacent words. An item's BM25 weights are scaled to sum to
one, so a passage that holds the whole item scores 1 for it. Every passage queries
the index and gets all items at or above the threshold. A passage without any of an
item's strongest terms cannot reach it, which one table lookup per word pair tells,
so the search itself runs for few passages. Hits are then verified: both the item's
question and its answer must overlap the passage.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from twinseek.llm import bytescan
from twinseek.llm.frames import annotate

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
THRESHOLD = 0.6
MIN_OVERLAP = 0.6
#: Items are indexed in parts of this much text, so no index outgrows a worker.
PART_BYTES = 16 << 20

_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[:48] = _WORD_BYTES[58:65] = _WORD_BYTES[91:97] = _WORD_BYTES[123:128] = False
_GATE_BITS = 20


def _pairs(part: bytescan.Slice) -> tuple[np.ndarray, np.ndarray]:
    """``(pair hash, row)`` of all adjacent word pairs, without letter case."""
    part.lower()
    accented = np.flatnonzero((part.data[1:] >= 0x80) & (part.data[1:] <= 0x9E) & (part.data[1:] != 0x97) & (part.data[:-1] == 0xC3)) + 1
    part.data[accented] += 0x20
    starts, ends = part.spans(_WORD_BYTES[part.data])
    return bytescan.windows(part.hashes(starts, ends), starts, 2), part.row_of(starts)


def _pair_lists(texts: list[str]) -> list[list[int]]:
    """The word pairs of each text in order."""
    out = []
    for part in bytescan.slices(pa.array(texts, pa.string())):
        pairs, rows = _pairs(part)
        mine = rows[:len(pairs)]
        whole = mine == rows[1:]
        cuts = np.searchsorted(mine[whole], np.arange(part.rows + 1))
        kept = pairs[whole].tolist()
        out += [kept[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence is the answer; a single sentence is a question alone.

    The answer starts with the question's last word, so that even an answer of one word
    has a word pair, which is only found right after the question.
    """
    cut = max((m.end() for m in re.finditer(r"[.?!:]\s+(?=\S)", text)), default=0)
    last = re.search(r"\w+\W*$", text[:cut])
    return (text[:cut], text[last.start() if last else cut:]) if cut else (text, "")


@dataclass
class Figures:
    """What the weights of all items depend on, whatever index they are in."""
    items: int = 0
    terms: int = 0
    longest: int = 2
    spread: Counter = field(default_factory=Counter)

    def add(self, texts: list[str]) -> None:
        for terms in filter(None, _pair_lists(texts)):
            self.items += 1
            self.terms += len(terms)
            self.longest = max(self.longest, len(terms) + 1)
            self.spread.update(set(terms))


@dataclass
class ItemIndex:
    """Inverted index of the items: postings in item order with block maxima."""
    ids: list = field(default_factory=list)
    postings: dict[int, list[tuple[int, float]]] = field(default_factory=dict)
    maxima: dict[int, list[float]] = field(default_factory=dict)
    most: dict[int, float] = field(default_factory=dict)
    parts: list[tuple[frozenset[int], frozenset[int]]] = field(default_factory=list)
    longest: int = 2
    strong: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    gate: np.ndarray = field(default_factory=lambda: np.zeros(1 << _GATE_BITS, bool))

    @classmethod
    def build(cls, items: list[tuple[object, str]], threshold: float, figures: Figures | None = None) -> ItemIndex:
        """Index the items that have at least one word pair; ``figures`` cover the whole benchmark (default: the items)."""
        if figures is None:
            figures = Figures()
            figures.add([text for _, text in items])
        found = [(i, text, terms) for (i, text), terms in zip(items, _pair_lists([t for _, t in items])) if terms]
        index = cls()
        if not found:
            return index
        spread, mean, index.longest = figures.spread, figures.terms / figures.items, figures.longest
        halves = _pair_lists([half for _, text, _ in found for half in question_and_answer(text)])
        postings, strong = defaultdict(list), set()
        for number, (item, _, terms) in enumerate(found):
            index.ids.append(item)
            index.parts.append((frozenset(halves[2 * number]), frozenset(halves[2 * number + 1])))
            norm = K1 * (1 - B + B * len(terms) / mean)
            weights = {t: math.log(1 + (figures.items - spread[t] + 0.5) / (spread[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                       for t, n in Counter(terms).items()}
            total, weak = sum(weights.values()), 0.0
            for t, w in sorted(weights.items(), key=lambda x: (x[1], x[0])):
                postings[t].append((number, w / total))
                weak += w / total
                if weak >= threshold - 1e-9:
                    strong.add(t)
        index.postings = dict(postings)
        for t, listed in postings.items():
            index.maxima[t] = [max(w for _, w in listed[i:i + BLOCK_ITEMS]) for i in range(0, len(listed), BLOCK_ITEMS)]
            index.most[t] = max(index.maxima[t])
        index.strong = np.array(sorted(strong), np.uint64)
        index.gate[(index.strong >> np.uint64(64 - _GATE_BITS)).astype(np.int64)] = True
        return index

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All ``(item number, score)`` at or above the threshold, by block-max WAND."""
        cursors = [[self.postings[t][0][0], t, 0] for t in terms if t in self.postings]
        least, found = threshold - 1e-9, []
        cursors.sort()
        while cursors:
            bound, pivot = 0.0, None
            for at, (_, t, _) in enumerate(cursors):
                bound += self.most[t]
                if bound >= least:
                    pivot = at
                    break
            if pivot is None:
                break
            target = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == target:
                pivot += 1
            for cursor in cursors[:pivot + 1]:
                self._advance(cursor, target)
            here = cursors[:pivot + 1]
            if sum(self.maxima[t][at // BLOCK_ITEMS] for item, t, at in here if item == target) >= least:
                score = sum(self.postings[t][at][1] for item, t, at in here if item == target)
                if score >= least:
                    found.append((target, score))
            for cursor in here:
                self._advance(cursor, target + 1)
            cursors = list(heapq.merge(sorted(c for c in here if c[0] >= 0), cursors[pivot + 1:]))
        return found

    def _advance(self, cursor: list, target: int) -> None:
        """Move to the first posting at or after the target; item -1 means none is left."""
        listed = self.postings[cursor[1]]
        while cursor[2] < len(listed) and listed[cursor[2]][0] < target:
            cursor[2] += 1
        cursor[0] = listed[cursor[2]][0] if cursor[2] < len(listed) else -1


def _overlap(part: frozenset[int], terms: set[int]) -> float:
    return len(part & terms) / len(part) if part else 1.0


def _scan_slice(part: bytescan.Slice, index: ItemIndex, threshold: float, min_overlap: float) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in range(part.rows)]
    pairs, rows = _pairs(part)
    if not len(pairs) or not len(index.strong):
        return out
    likely = np.flatnonzero(index.gate[(pairs >> np.uint64(64 - _GATE_BITS)).astype(np.int64)] & (rows[:-1] == rows[1:]))
    spot = np.minimum(np.searchsorted(index.strong, pairs[likely]), len(index.strong) - 1)
    likely = likely[index.strong[spot] == pairs[likely]]
    if not len(likely):
        return out
    first = np.searchsorted(rows, np.arange(part.rows + 1))
    step = index.longest
    row = rows[likely]
    passage = (likely - first[row]) // step
    wanted = {(r, p) for r, p in zip(row.tolist(), passage.tolist())} | {(r, p - 1) for r, p in zip(row.tolist(), passage.tolist()) if p}
    best: dict[tuple[int, int], dict] = {}
    for r, p in sorted(wanted):
        start = int(first[r]) + p * step
        terms = set(pairs[start:min(start + 2 * step, int(first[r + 1]) - 1)].tolist())
        for item, score in index.search(terms, threshold):
            question, answer = (_overlap(half, terms) for half in index.parts[item])
            if question >= min_overlap and answer >= min_overlap and best.get((r, item), {"score": 0.0})["score"] < score:
                best[r, item] = {"item": str(index.ids[item]), "score": score, "question_overlap": question,
                                 "answer_overlap": answer, "first_word": p * step}
    for (r, _), hit in best.items():
        out[r].append(hit)
    return out


HITS = ArrayType(StructType([StructField("item", StringType()), StructField("score", DoubleType()),
                             StructField("question_overlap", DoubleType()), StructField("answer_overlap", DoubleType()),
                             StructField("first_word", LongType())]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
                       item_id: str = "item_id", item_text: str = "text", threshold: float = THRESHOLD,
                       min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """``docs`` with ``contamination``: the items that each whole text holds.

    Passages are twice as long as the longest item and overlap by half, so no item
    is cut. Each item is listed once per text, with its best passage. Items without
    two words are never found; null and empty texts hold none. The benchmark is
    indexed in parts of bounded size; a larger one takes more passes over the texts, with
    the same scores.
    The new column replaces one of the same name.
    """
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{item_text}`").cast("string").alias("body")) \
        .where("body is not null")
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    kept = [c for c in (docs.columns if keep is None else keep) if c != "contamination"]
    found = docs.select(*[f"`{c}`" for c in dict.fromkeys([*kept, text])])
    columns, figures = [], Figures()

    def part(number: int) -> list[tuple[str, str]]:
        return sorted((r["item"] or "", r["body"]) for r in items.where(F.pmod(F.xxhash64("item", "body"), F.lit(parts)) == number).collect())

    for number in range(parts):
        figures.add([body for _, body in part(number)])
    for number in range(parts):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex.build(part(number), threshold, figures))

        def scan(texts, index=index):
            return [[hits for part in bytescan.slices(texts) for hits in _scan_slice(part, index.value, threshold, min_overlap)]]

        columns.append(f"contamination_{number}" if parts > 1 else "contamination")
        found = annotate(found, scan, [StructField(columns[-1], HITS)], text)
    hits = F.concat(*[F.col(c) for c in columns])
    return found.select(*[f"`{c}`" for c in kept], hits.alias("contamination"))
