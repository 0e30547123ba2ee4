"""Score texts for toxicity with a grammar of weighted finite-state transducers.

A text is read clause by clause. Each word is one symbol: an insult, a violent verb, an
intention, a target, a negation, a verb of reporting, or any other word. Small transducers
rewrite the symbols one after the other: one turns a violent verb after an intention into a
threat, one weakens what is negated, one what is reported. Composed into one machine with
a last one that looks for a target, they name the pattern that a clause matches. A word
alone decides nothing; each pattern has its own weight, learned from labelled texts.

Insults come from a short list and from labelled texts: words, or beginnings of words,
that occur far more often in toxic ones. That also covers languages without a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from twinseek.llm import bytescan
from twinseek.llm.components import save
from twinseek.llm.frames import annotate

#: Labelled texts of each class that a grammar is learned from, at most.
SAMPLE_TEXTS = 8000
#: Beginnings of words that are looked up, in bytes of UTF-8; a whole word counts too.
STEM_BYTES = (4, 5, 6, 7, 8)
#: How sure it must be that a stem belongs to toxic texts (likelihood ratio, 2 ln), how much likelier it must be
#: there (ln), and the texts that must hold it.
EVIDENCE, LEAST_RATIO, LEAST_TEXTS = 25.0, 2.0, 3
#: Words after a negation that it still covers.
NEGATION_REACH = 3

OTHER, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, THREAT, DENIED, QUOTED = range(10)
WORDS = {
    INSULT: "idiot idiots moron morons stupid dumb fool loser losers scum trash garbage clown pathetic worthless disgusting vermin "
            "dummkopf vollidiot abschaum widerlich erbärmlich imbécile crétin ordure minable dégoûtant imbécil estúpido basura inútil asqueroso",
    VIOLENCE: "kill hurt beat shoot stab strangle burn destroy töten schlagen verletzen tuer frapper blesser matar golpear herir",
    INTENT: "will would gonna going should must werde werden soll vais va veux voy vamos quiero",
    TARGET: "you your yours yourself he she him her they them these this that du dich dein ihr sie tu toi ton vous tú ti usted eres",
    NEGATION: "not no never isn't aren't wasn't don't doesn't nicht kein keine nie pas jamais nunca ningún",
    REPORT: "said says wrote writes called calls claimed claims quoted told sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
#: What a clause can match; the weights before anything is learned.
PATTERNS = {"insult": 1.0, "insult at a target": 1.6, "threat": 1.0, "threat at a target": 1.8, "denied": 0.2, "quoted": 0.3}
BIAS = -1.5


@dataclass(frozen=True)
class Transducer:
    """``moves[state, symbol]`` is the next state and ``writes[state, symbol]`` the symbol put out; state 0 starts."""

    moves: np.ndarray
    writes: np.ndarray

    def then(self, after: Transducer) -> Transducer:
        """The machine that feeds what this one writes to ``after``."""
        first, second = np.divmod(np.arange(len(self.moves) * len(after.moves)), len(after.moves))
        written = self.writes[first]
        return Transducer(self.moves[first] * len(after.moves) + after.moves[second[:, None], written],
                          after.writes[second[:, None], written])


def _machine(states: int) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.arange(10)
    return np.repeat(np.arange(states)[:, None], len(symbols), axis=1), np.repeat(symbols[None], states, axis=0)


def _threats() -> Transducer:
    """A violent verb after an intention is a threat, otherwise a word like others."""
    moves, writes = _machine(2)
    moves[:, INTENT] = 1
    writes[0, VIOLENCE], writes[1, VIOLENCE] = OTHER, THREAT
    return Transducer(moves, writes)


def _negations() -> Transducer:
    """Insults and threats within a few words after a negation are denied."""
    moves, writes = _machine(NEGATION_REACH + 1)
    moves[:] = np.maximum(moves - 1, 0)
    moves[:, NEGATION] = NEGATION_REACH
    writes[1:, [INSULT, THREAT]] = DENIED
    return Transducer(moves, writes)


def _reports() -> Transducer:
    """What follows a verb of reporting in its clause is quoted."""
    moves, writes = _machine(2)
    moves[:, REPORT] = 1
    writes[1, [INSULT, THREAT, DENIED]] = QUOTED
    return Transducer(moves, writes)


def _targets() -> tuple[Transducer, list[int]]:
    """Remembers the gravest symbol of a clause and whether it names a target, and the pattern of each state."""
    graver = [OTHER, QUOTED, DENIED, INSULT, THREAT]
    moves, writes = _machine(2 * len(graver))
    for state in range(len(moves)):
        worst, aimed = divmod(state, 2)
        moves[state, TARGET] = 2 * worst + 1
        for rank, symbol in enumerate(graver[1:], 1):
            moves[state, symbol] = 2 * max(worst, rank) + aimed
    return Transducer(moves, writes), [-1, -1, 5, 5, 4, 4, 0, 1, 2, 3]


def compose() -> tuple[np.ndarray, np.ndarray]:
    """Moves of the whole grammar, and the pattern that each of its states stands for (-1: none)."""
    last, patterns = _targets()
    whole = _threats().then(_negations()).then(_reports()).then(last)
    return whole.moves, np.array(patterns)[np.arange(len(whole.moves)) % len(last.moves)]


_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), 39, *range(128, 256)]] = True
_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in ".;:!?\n"]] = True


def _words(part: bytescan.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of letters, lower-cased; characters beyond ASCII count as letters."""
    part.lower()
    return part.spans(_LETTER[part.data])


def _stems(part: bytescan.Slice, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(word numbers, hashes)`` of all whole words, then of the beginnings of the longer ones per length."""
    yield np.arange(len(starts)), part.hashes(starts, ends)
    for size in STEM_BYTES:
        longer = np.flatnonzero(ends - starts > size)
        # Marked, so that a beginning is not taken for the whole word.
        yield longer, bytescan.mix(part.hashes(starts[longer], starts[longer] + size))


def _hashes(words: list[str]) -> np.ndarray:
    part = next(bytescan.slices(pa.array([" ".join(words)])))
    return part.hashes(*_words(part))


@dataclass
class Grammar:
    """The words that the machine knows, and the weight of each pattern."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    symbols: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int8))
    strengths: np.ndarray = field(default_factory=lambda: np.zeros(0))
    weights: np.ndarray = field(default_factory=lambda: np.array([BIAS, *PATTERNS.values()]))

    def __post_init__(self):
        self.moves, self.patterns = compose()

    @classmethod
    def listed(cls, learned: dict[int, float] | None = None) -> Grammar:
        """The listed words, and learned insults with their strengths."""
        known = {int(h): (symbol, 1.0) for symbol, words in WORDS.items() for h in _hashes(words.split())}
        for key, strength in (learned or {}).items():
            if known.get(key, (INSULT,))[0] == INSULT:
                known[key] = INSULT, strength
        keys = np.array(sorted(known), np.uint64)
        return cls(keys, np.array([known[k][0] for k in keys.tolist()], np.int8), np.array([known[k][1] for k in keys.tolist()]))

    def clauses(self, part: bytescan.Slice) -> Iterator[tuple[int, int, int, int, float]]:
        """``(row, start, end, pattern, strength)`` of every matched clause; places are bytes of the slice."""
        starts, ends = _words(part)
        if not len(starts):
            return
        symbols, strengths = np.zeros(len(starts), np.int8), np.zeros(len(starts))
        for words, hashes in _stems(part, starts, ends):
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            hit = self.keys[at] == hashes
            words, at = words[hit], at[hit]
            stronger = (symbols[words] == OTHER) | ((symbols[words] == INSULT) & (self.strengths[at] > strengths[words]))
            symbols[words[stronger]], strengths[words[stronger]] = self.symbols[at[stronger]], self.strengths[at[stronger]]
        breaks = np.zeros(len(part.data) + 1, np.int64)
        np.cumsum(_BREAK[part.data], out=breaks[1:])
        rows = part.row_of(starts)
        clause = breaks[starts] + rows
        grave = np.flatnonzero((symbols == INSULT) | (symbols == VIOLENCE))
        firsts, lasts = np.searchsorted(clause, clause[grave]), np.searchsorted(clause, clause[grave], side="right")
        done = -1
        for first, last in zip(firsts.tolist(), lasts.tolist()):
            if first == done:
                continue
            done, state = first, 0
            for symbol in symbols[first:last].tolist():
                state = self.moves[state, symbol]
            if (pattern := int(self.patterns[state])) >= 0:
                yield int(rows[first]), int(starts[first]), int(ends[last - 1]), pattern, float(strengths[first:last].max())

    def features(self, found: list[tuple[int, float]]) -> np.ndarray:
        """One, then per pattern the logarithm of one plus the summed strengths of a text's clauses."""
        sums = np.zeros(len(PATTERNS))
        for pattern, strength in found:
            sums[pattern] += strength
        return np.concatenate([[1.0], np.log1p(sums)])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _families(texts: pa.Array) -> np.ndarray:
    """The lowest hash of each text's runs of five words, which near copies mostly share."""
    lowest = np.zeros(len(texts), np.uint64)
    for part in bytescan.slices(texts):
        starts, ends = part.words()
        rows = part.row_of(starts)
        runs = bytescan.windows(part.hashes(starts, ends), rows, 5)
        whole = rows[:len(runs)] == rows[4:] if len(runs) else np.zeros(0, bool)
        least = np.full(part.rows, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, rows[:len(runs)][whole], runs[whole])
        lowest[part.first:part.first + part.rows] = least
    return lowest.view(np.int64)


def _stem_counts(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``(stem, n)``: texts that hold each stem, counted per task first."""

    def count(batches):
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            found = []
            for part in bytescan.slices(batch.column(0)):
                starts, ends = _words(part)
                rows = part.row_of(starts)
                for words, hashes in _stems(part, starts, ends):
                    if wanted is not None:
                        known = np.isin(hashes, wanted)
                        words, hashes = words[known], hashes[known]
                    pairs = np.unique(np.stack([rows[words].astype(np.uint64), hashes]), axis=1)
                    found.append(pairs[1])
            every, place = np.unique(np.concatenate([keys, *found]), return_inverse=True)
            sizes = np.concatenate([counts, np.ones(len(place) - len(counts), np.int64)])
            keys, counts = every, np.bincount(place, weights=sizes, minlength=len(every)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["stem", "n"])

    return texts.mapInArrow(count, "stem bigint, n bigint").groupBy("stem").agg(F.sum("n").alias("n"))


def _surprise(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Twice the log likelihood ratio of a stem being tied to the label against being independent of it."""
    total, n = toxic + clean, n_toxic + n_clean
    out = np.zeros(len(toxic))
    for seen, size in ((toxic, n_toxic), (clean, n_clean)):
        for part, expected in ((seen, total * size / n), (size - seen, (n - total) * size / n)):
            out += np.where(part > 0, part * np.log(np.maximum(part, 1e-9) / np.maximum(expected, 1e-9)), 0)
    return 2 * out


def _learn_insults(toxic: DataFrame, clean: DataFrame) -> dict[int, float]:
    """Stems that are tied to toxic texts, with the logarithm of how much likelier they are there, up to 3."""
    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic or not n_clean:
        return {}
    often = _stem_counts(toxic).where(F.col("n") >= LEAST_TEXTS).toArrow()
    keys, in_toxic = often.column("stem").to_numpy().view(np.uint64), often.column("n").to_numpy()
    others = _stem_counts(clean, keys).toArrow()
    in_clean = dict(zip(others.column("stem").to_numpy().view(np.uint64).tolist(), others.column("n").to_pylist()))
    in_clean = np.array([in_clean.get(k, 0) for k in keys.tolist()], np.int64)
    ratio = np.log((in_toxic + 0.5) / (n_toxic + 1)) - np.log((in_clean + 0.5) / (n_clean + 1))
    chosen = (ratio > LEAST_RATIO) & (_surprise(in_toxic, in_clean, n_toxic, n_clean) > EVIDENCE)
    return dict(zip(keys[chosen].tolist(), np.minimum(ratio[chosen], 3.0).tolist()))


def _fit_weights(features: np.ndarray, labels: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards the starting weights."""
    weights = start.copy()
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chance) - (weights - start)
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_grammar(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                  sample: int = SAMPLE_TEXTS) -> Grammar:
    """A grammar from labelled texts: ``labels`` has the ``key`` and the ``label`` (1: toxic).

    Up to ``sample`` texts of each class are used, those whose key hashes lowest, and one of
    each group of near copies, whose common words would look telling otherwise. Insults
    come from one half and pattern weights from the other. Rows without a key or a label are
    left out; a key with several labels counts as toxic if one of them is 1. Without
    labelled texts of both classes the listed words and weights stay.
    """
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("toxic")).dropna() \
        .groupBy("key").agg((F.max("toxic") == 1).alias("toxic"))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))

    def chosen(toxic: bool) -> DataFrame:
        mine = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("key"), "key").limit(sample)
        found = annotate(texts.join(F.broadcast(mine), "key"), lambda column: [_families(column)], [StructField("family", LongType())])
        return found.groupBy("family").agg(F.min(F.struct("key", "text", "toxic")).alias("one")).select(
            "one.*", F.pmod(F.xxhash64("family"), F.lit(2)).alias("half"))

    toxic, clean = save(chosen(True)), save(chosen(False))
    grammar = Grammar.listed(_learn_insults(*(part.where("half = 0").select("text") for part in (toxic, clean))))
    rest = toxic.unionByName(clean).where("half = 1")
    rated = annotate(rest, lambda column: [_features(grammar, column).tolist()], [StructField("features", ArrayType(DoubleType()))],
                     keep=["toxic"]).toArrow()
    marks = rated.column("toxic").to_numpy().astype(float)
    if 0 < marks.sum() < len(marks):
        grammar.weights = _fit_weights(np.array(rated.column("features").to_pylist()), marks, grammar.weights)
    return grammar


def _features(grammar: Grammar, texts: pa.Array) -> np.ndarray:
    found: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
    for part in bytescan.slices(texts):
        for row, _, _, pattern, strength in grammar.clauses(part):
            found[part.first + row].append((pattern, strength))
    return np.array([grammar.features(f) for f in found]).reshape(len(texts), -1)


_CLAUSE = StructType([StructField("start", IntegerType()), StructField("stop", IntegerType()),
                      StructField("pattern", StringType()), StructField("strength", DoubleType())])


def score_toxicity(docs: DataFrame, grammar: Grammar | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_clauses`` of each whole text.

    A clause has its place in bytes of UTF-8, its pattern and the strength of its gravest word.
    A null, empty or clean text has the score of a text without any match. Columns of these
    names are replaced.
    """
    grammar = grammar or Grammar.listed()
    names = list(PATTERNS)

    def scan(texts: pa.Array):
        found: list[list] = [[] for _ in range(len(texts))]
        for part in bytescan.slices(texts):
            for row, start, end, pattern, strength in grammar.clauses(part):
                base = int(part.offsets[row])
                found[part.first + row].append((start - base, end - base, pattern, strength))
        features = np.array([grammar.features([c[2:] for c in f]) for f in found]).reshape(len(found), -1)
        return [grammar.score(features) if found else [], [[(a, b, names[p], s) for a, b, p, s in f] for f in found]]

    return annotate(docs, scan, [StructField("toxicity", DoubleType()), StructField("toxic_clauses", ArrayType(_CLAUSE))], text, keep)
