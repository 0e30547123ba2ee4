"""Find secrets in texts: known shapes, and tokens that look random.

Known shapes are key assignments, access keys and long lower-case hex runs. Other
long tokens are tested for randomness in the encoding they appear to use: a
chi-squared test of a uniform alphabet, a runs test and a serial-correlation test,
joined by Fisher's method. A token that passes must also be unlikely as ordinary
writing. That evidence, a likelihood ratio, grows with the token's length, and
the tokens of a text are accepted together under a bound on false discoveries.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from twinseek.llm.frames import annotate

KINDS = ("assign", "access", "hex", "random")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{16,}")
_TOKEN = re.compile("[A-Za-z0-9+/_-]{20,}")

MIN_VALUE, MIN_ACCESS = 12, 18

_ALPHABETS = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
]
_CODES = [{c: i for i, c in enumerate(a)} for a in _ALPHABETS]

#: Letters per thousand in ordinary English writing.
LETTERS_PER_THOUSAND = {
    "a": 82, "b": 15, "c": 28, "d": 43, "e": 127, "f": 22, "g": 20, "h": 61, "i": 70, "j": 2, "k": 8, "l": 40,
    "m": 24, "n": 67, "o": 75, "p": 19, "q": 1, "r": 60, "s": 63, "t": 91, "u": 28, "v": 10, "w": 24, "x": 2,
    "y": 20, "z": 1,
}
#: Shares of writing that are capitals, digits and joining marks inside long tokens.
_CAPITAL, _DIGIT, _MARK = 0.1, 0.05, 0.05


def _log_ordinary(char: str) -> float:
    if char.isdigit():
        return math.log(_DIGIT / 10)
    if not char.isalpha():
        return math.log(_MARK / 4)
    case = _CAPITAL if char.isupper() else 1 - _CAPITAL - _DIGIT - _MARK
    return math.log(case * LETTERS_PER_THOUSAND[char.lower()] / 1003)


_LOG_ORDINARY = {c: _log_ordinary(c) for c in set("".join(_ALPHABETS))}


def _two_sided(z: float) -> float:
    return max(math.erfc(abs(z) / math.sqrt(2)), 1e-300)


def randomness(token: str) -> tuple[float, float]:
    """``(p, log_ratio)``: how well random draws explain the token.

    ``p`` is the joint p-value of the three tests under random draws from the
    smallest fitting alphabet; ``log_ratio`` is the log likelihood of such draws
    less that of ordinary writing. A token of one digit class, or one that fits no
    alphabet, gives ``(0, -inf)``.
    """
    if token.isdigit():
        return 0.0, -math.inf
    codes = next((c for c in _CODES if all(x in c for x in token)), None)
    if codes is None:
        return 0.0, -math.inf
    values, n, k = [codes[x] for x in token], len(token), len(codes)
    counts = [0] * k
    for v in values:
        counts[v] += 1
    chi = sum(c * c for c in counts) * k / n - n
    uniform = max(0.5 * math.erfc((chi - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n) / math.sqrt(2)), 1e-300)
    high = [v * 2 >= k for v in values]
    ups, runs = sum(high), 1 + sum(a != b for a, b in zip(high, high[1:]))
    downs = n - ups
    if ups and downs:
        mean = 2 * ups * downs / n + 1
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        in_runs = _two_sided((runs - mean) / spread)
    else:
        in_runs = 2.0 ** (1 - n)
    middle = sum(values) / n
    off = [v - middle for v in values]
    power = sum(x * x for x in off)
    serial = _two_sided(sum(a * b for a, b in zip(off, off[1:])) / power * math.sqrt(n) if power else n)
    half = -math.log(uniform * in_runs * serial) if uniform * in_runs * serial > 0 else 700.0
    joint = math.exp(-half) * (1 + half + half * half / 2)
    return joint, -n * math.log(k) - sum(_LOG_ORDINARY[x] for x in token)


def random_tokens(text: str, min_p: float = 0.005, false_share: float = 0.001) -> Iterator[tuple[int, int]]:
    """Spans of the tokens accepted as random.

    With m tested tokens, the j strongest are accepted when the j-th ratio is at
    least ``m / (j * false_share)``, which bounds the expected share of ordinary
    tokens among the accepted ones.
    """
    tested = []
    for m in _TOKEN.finditer(text):
        p, ratio = randomness(m[0])
        tested.append((ratio if p >= min_p else -math.inf, m.start(), m.end()))
    tested.sort(reverse=True)
    accepted = 0
    for j, (ratio, _, _) in enumerate(tested, 1):
        if ratio >= math.log(len(tested) / (j * false_share)):
            accepted = j
    for _, start, end in tested[:accepted]:
        yield start, end


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start, then by kind as in KINDS.

    Positions are code points, the end is exclusive. Random tokens inside a known
    shape are not listed again.
    """
    found = []
    small = text.lower()
    if any(w in small for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = list(found)
    found += [(a, 3, b) for a, b in random_tokens(text) if not any(s <= a and b <= e for s, _, e in known)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))


def scan_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                 redacted: str | None = None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with ``secrets``, the spans found in each whole text.

    ``redacted`` names a further column for the text with every span (overlapping
    ones joined) replaced by ``mask``. A null or empty text has no spans. New
    columns replace those of the same name; repeated rows get equal results.
    """
    fields = [StructField("secrets", SPANS)] + ([StructField(redacted, StringType())] if redacted else [])

    def scan(texts):
        spans, clean = [], []
        for value in texts.to_pylist():
            value = value or ""
            found = find_spans(value)
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            if redacted:
                pieces, at = [], 0
                for _, start, end in found:
                    if start >= at:
                        pieces += [value[at:start], mask]
                    at = max(at, end)
                clean.append("".join([*pieces, value[at:]]))
        return [spans, clean] if redacted else [spans]

    return annotate(docs, scan, fields, text, keep)


def span_text(spans, kinds: tuple[str, ...] | None = None):
    """Column: the spans as ``kind:start:end``, joined by commas, in their order."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
