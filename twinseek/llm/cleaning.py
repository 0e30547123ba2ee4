"""Line-first cleaning: drop bad lines, then reject texts that lose too much.

Every line is judged on its own by punctuation, navigation and boilerplate rules.
Failing lines are removed. A text is rejected when it loses more than
``LineRules.max_lost`` of its characters, when it has fewer than ``min_words``
words, or when too many of its words lie in repeated eight-word windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField

from twinseek.llm import bytescan
from twinseek.llm.frames import annotate

REPEAT_WINDOW = 8

#: Phrases of page furniture. A short line with one of them is boilerplate.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "accept cookies", "uses cookies", "enable javascript", "javascript is disabled",
    "subscribe to our newsletter", "sign up for our", "follow us on", "share this", "click here",
    "back to top", "skip to content", "read more", "log in to", "page not found", "add to cart",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules; shares are per word of the line."""
    min_words: int = 20
    max_repeated: float = 0.3
    max_lost: float = 0.4
    max_symbols: float = 0.3
    max_bars: float = 0.3
    max_shouting: float = 0.5
    max_stutter: float = 0.5
    boilerplate_words: int = 30
    loose_words: int = 100


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOLS = _table(b"#*$%&|<>")
_BARS = _table(b"|<>")
_FINAL = _table(b".!?:;\"')]}")
_FURNITURE = [phrase.encode() for phrase in BOILERPLATE]

FIELDS = [StructField(name, LongType()) for name in
          ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines_removed", "chars_removed")]
FIELDS += [StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]


def _ends_sentence(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the character ending at byte ``last`` closes a sentence.

    General punctuation (U+2000 to U+206F), CJK and full-width marks count too.
    """
    lead = data[np.maximum(last - 2, 0)]
    middle = data[np.maximum(last - 1, 0)]
    wide = (data[last] >= 0x80) & (((lead == 0xE2) & (middle <= 0x81)) | ((lead == 0xE3) & (middle == 0x80))
                                   | ((lead == 0xEF) & (middle == 0xBC)))
    return _FINAL[data[last]] | wide


def _find_all(data: bytes, phrases: list[bytes]) -> list[int]:
    found = []
    for phrase in phrases:
        at = data.find(phrase)
        while at >= 0:
            found.append(at)
            at = data.find(phrase, at + len(phrase))
    return found


class _Marks:
    """Counts flagged positions between borders; cheap when few are flagged."""

    def __init__(self, flags: np.ndarray):
        self.at = np.flatnonzero(flags)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.at, ends) - np.searchsorted(self.at, starts)


def _scan_slice(part: bytescan.Slice, rules: LineRules, with_text: bool) -> list:
    data, rows = part.data, part.rows
    solid = ~bytescan.WHITE[data]
    starts, ends = part.spans(solid)
    word_row = part.row_of(starts)
    hashes = part.hashes(starts, ends)
    n_words = np.bincount(word_row, minlength=rows)
    inner = _Marks((data & 0xC0) == 0x80)
    symbols = _Marks(_SYMBOLS[data])
    salt = bytescan.mix(np.arange(1, rows + 1, dtype=np.uint64))

    keys = bytescan.windows(hashes, word_row, REPEAT_WINDOW)
    covered = np.zeros(len(starts) + 1, np.int64)
    if len(keys):
        whole = np.flatnonzero(word_row[:len(keys)] == word_row[REPEAT_WINDOW - 1:])
        again = whole[bytescan.repeated(keys[whole] ^ salt[word_row[whole]])]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + REPEAT_WINDOW, -1)
    repeat_words = np.bincount(word_row, weights=np.cumsum(covered)[:-1] > 0, minlength=rows).astype(np.int64)

    line_start, line_end = part.spans(data != 10)
    first_word, end_word = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    filled = end_word > first_word
    line_start, line_end, first_word, end_word = (x[filled] for x in (line_start, line_end, first_word, end_word))
    line_row = part.row_of(line_start)
    again = bytescan.repeats_after_first(part.hashes(line_start, line_end) ^ salt[line_row])
    dup_lines = np.bincount(line_row, weights=again, minlength=rows).astype(np.int64)

    words = end_word - first_word
    upper = _Marks((data >= 65) & (data <= 90))
    shouted = np.zeros(len(starts), bool)
    if len(upper.at):
        shouted = upper.between(starts, ends) * 2 > ends - starts
    stutter = np.zeros(len(starts), bool)
    stutter[1:] = hashes[1:] == hashes[:-1]
    bad = symbols.between(line_start, line_end) > rules.max_symbols * words
    bad |= _Marks(_BARS[data]).between(line_start, line_end) > rules.max_bars * words
    several = words >= 5
    bad |= several & (_Marks(shouted).between(first_word, end_word) > rules.max_shouting * words)
    bad |= several & (_Marks(stutter).between(first_word, end_word) > rules.max_stutter * words)
    long = np.flatnonzero(words >= rules.loose_words)
    loose = long[~_ends_sentence(data, ends[end_word[long] - 1] - 1)]
    bad[loose] |= _Marks(_FINAL[data]).between(line_start[loose], line_end[loose]) == 0 if len(loose) else False
    furniture = _find_all(data.tobytes().lower(), _FURNITURE)
    if furniture and len(words):
        line = np.searchsorted(line_start, furniture, side="right") - 1
        line = line[line >= 0]
        line = line[words[line] <= rules.boilerplate_words]
        bad[line] = True

    line_chars = line_end - line_start - inner.between(line_start, line_end)
    removed = np.bincount(line_row, weights=bad * line_chars, minlength=rows).astype(np.int64)
    total = np.bincount(line_row, weights=line_chars, minlength=rows)
    failed = (n_words < rules.min_words) | (repeat_words > rules.max_repeated * n_words)
    kept = ~failed & (removed <= rules.max_lost * total)
    first, last = part.offsets[:-1], part.offsets[1:]
    word_bytes = np.bincount(word_row, weights=ends - starts, minlength=rows).astype(np.int64)
    out = [n_words, word_bytes - inner.between(first, last), symbols.between(first, last), dup_lines, repeat_words,
           np.bincount(line_row, weights=bad, minlength=rows).astype(np.int64), removed, failed, kept]
    if with_text:
        texts = part.texts()
        for row in np.unique(line_row[bad]).tolist():
            mine = np.flatnonzero(bad & (line_row == row))
            text, at, pieces = texts[row], 0, []
            base = int(part.offsets[row])
            for a, b in zip((line_start[mine] - base).tolist(), (line_end[mine] - base).tolist()):
                pieces.append(text[at:a])
                at = b + 1
            pieces.append(text[at:])
            texts[row] = b"".join(pieces)
        out.append([t.decode() for t in texts])
    return out


def clean_lines(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                rules: LineRules = LineRules(), cleaned: str | None = None) -> DataFrame:
    """``docs`` with line and repetition figures and the verdict ``kept``.

    ``cleaned`` names a further column for the text without its failing lines. A
    null or empty text has no words and is not kept. All figures refer to the
    whole text. New columns replace those of the same name; rows are judged one by
    one, so repeated rows get equal results.
    """
    fields = FIELDS + ([StructField(cleaned, StringType())] if cleaned else [])

    def scan(texts):
        parts = [_scan_slice(part, rules, bool(cleaned)) for part in bytescan.slices(texts)]
        columns = [np.concatenate(x) for x in zip(*[p[:len(FIELDS)] for p in parts])] if parts else [[] for _ in FIELDS]
        return columns + ([[t for p in parts for t in p[-1]]] if cleaned else [])

    return annotate(docs, scan, fields, text, keep)
