"""Find licence statements with ordered signature rules, in DataFrame functions only.

A text is lower-cased and cut into words. The signatures of ``license_rules`` are
tried only around the keyword that each of them marks, and only in texts that hold
such a keyword. Every rule has a priority; a detection is dropped when it lies inside
another one of the same or a better priority. Time grows with the length of a text
and its keywords, not with their square.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinseek.llm.arrays import bind, running
from twinseek.llm.license_rules import RULES

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words looked at on either side of a keyword.
REACH = 24
#: Follows the keyword that a match must cover; never part of a word.
MARK = "!"

#: Phrases whose places are counted: label and words before "license".
PHRASES = [("apache", ["apache"]), ("gpl", ["general", "public"]), ("mit", ["mit"])]


def rules_by_keyword() -> dict[str, list[tuple[int, str, str]]]:
    """Priority, label and pattern of the rules of every keyword."""
    rules: dict[str, list[tuple[int, str, str]]] = {}
    for line in RULES.strip().splitlines():
        priority, label, pattern = line.split(" ", 2)
        rules.setdefault(re.search("([a-z0-9]+)" + MARK, pattern)[1], []).append((int(priority), label, pattern))
    return rules


KEYWORDS = rules_by_keyword()
PRIORITIES = (1, 2, 3)
DETECTION = "struct<start:bigint,back:bigint,priority:int,label:string>"


def _literal_rules() -> Column:
    """The rules as one constant array, grouped by keyword."""
    rows = [{"keyword": keyword, "rules": [
        {"priority": priority, "label": label, "pattern": f"(?<= )(?:{pattern})(?= )"} for priority, label, pattern in rules]}
        for keyword, rules in KEYWORDS.items()]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<keyword:string,rules:array<struct<priority:int,label:string,pattern:string>>>>")


def _spaces(value: Column) -> Column:
    return F.length(value) - F.length(F.replace(value, F.lit(" "), F.lit("")))


def _detections(words: Column) -> Column:
    """Every rule match as ``(start, -stop, priority, label)``, in word positions."""
    def around(word: Column, at: Column) -> Column:
        first = F.greatest(at - REACH, F.lit(0))
        near = F.concat(F.slice(words, first + 1, at - first), F.array(F.concat(word, F.lit(MARK))), F.slice(words, at + 2, F.lit(REACH)))
        return F.struct(_spelled(word).alias("word"), at.alias("at"),
                        _spelled(F.concat(F.lit(" "), F.array_join(near, " "), F.lit(" "))).alias("text"))

    def match(hit: Column, rule: Column) -> Column:
        def place(text: Column) -> Column:
            start = hit["at"] - _spaces(F.substring_index(text, MARK, 1))
            return F.when(text != "", F.struct(start.cast("long").alias("start"), (-(start + _spaces(text) + 1)).cast("long").alias("back"),
                                               rule["priority"].alias("priority"), rule["label"].alias("label")))
        return bind(F.call_function("regexp_extract", hit["text"], rule["pattern"], F.lit(0)), place)

    def of_keyword(hits: Column, group: Column) -> Column:
        # One rule after the other, each over all places, so that a pattern is compiled once.
        return bind(F.filter(hits, lambda h: h["word"] == group["keyword"]), lambda mine: F.when(F.size(mine) > 0, F.flatten(
            F.transform(group["rules"], lambda rule: F.transform(mine, lambda hit: match(hit, rule)))))
            .otherwise(F.array().cast(f"array<{DETECTION}>")))

    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(_variants()), around(w, i))), lambda h: h.isNotNull())
    found = bind(places, lambda hits: F.flatten(F.transform(_literal_rules(), lambda group: of_keyword(hits, group))))
    return F.filter(found, lambda d: d.isNotNull())


def _spelled(value: Column) -> Column:
    return F.replace(value, F.lit("licence"), F.lit("license"))


def _variants() -> list[str]:
    return sorted({*KEYWORDS, *(k.replace("license", "licence") for k in KEYWORDS)})


def _unsuppressed(found: Column) -> Column:
    """Detections that no other of the same or a better priority contains."""
    def step(reached: Column, d: Column) -> tuple[Column, Column]:
        stop = -d["back"]
        covered = F.greatest(*[F.when(d["priority"] >= p, reached[f"p{p}"]).otherwise(-1) for p in PRIORITIES])
        stands = F.array(F.struct(d["start"].alias("start"), stop.alias("stop"), d["priority"].alias("priority"), d["label"].alias("label")))
        return (F.struct(*[F.when(d["priority"] == p, F.greatest(reached[f"p{p}"], stop)).otherwise(reached[f"p{p}"]).alias(f"p{p}")
                           for p in PRIORITIES]),
                F.when(covered < stop, stands).otherwise(F.slice(stands, 1, 0)))

    nothing = F.struct(*[F.lit(-1).cast("long").alias(f"p{p}") for p in PRIORITIES])
    return running(F.sort_array(found), nothing, "array<struct<start:bigint,stop:bigint,priority:int,label:string>>", step)


def _places(words: Column) -> Column:
    """Places of the counted phrases as ``(start, label)``."""
    def ending(word: Column, at: Column) -> Column:
        place = F.lit(None)
        for label, before in PHRASES:
            matched = F.lit(True)
            for back, expected in enumerate(reversed(before), 1):
                matched = matched & (F.get(words, at - back) == expected)
            place = F.when(matched, F.struct((at - len(before)).cast("long").alias("start"), F.lit(label).alias("label"))).otherwise(place)
        return F.when(word == "license", place)

    return F.filter(F.transform(words, ending), lambda p: p.isNotNull())


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``license_words``, ``license_places`` and ``licenses``.

    ``license_words`` counts the words of the whole text, ``license_places`` lists
    the places of the counted phrases and ``licenses`` the detections that stand.
    A null or empty text has no words; both lists are then empty. New columns
    replace those of the same name. Each row is judged alone, so repeated rows and
    null keys need no care and nothing is shuffled.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    pieces = F.split(F.translate(body, UPPER, LOWER), _BETWEEN_WORDS, -1)
    count = F.size(pieces) - (F.get(pieces, F.lit(0)) == "").cast("int") \
        - ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("int")
    likely = F.arrays_overlap(pieces, F.array(*map(F.lit, _variants())))
    words = F.when(likely, F.filter(pieces, lambda w: w != "")).otherwise(F.array().cast("array<string>"))
    return (docs.withColumn("license_words", count.cast("long"))
            .withColumn("licenses", words)
            .withColumn("license_places", _places(F.col("licenses")))
            .withColumn("licenses", _unsuppressed(_detections(F.col("licenses")))))


def confidence(places: Column, found: Column) -> Column:
    """0 without a detection, 1 for a full statement, less for a bare mention."""
    best = F.array_min(F.transform(found, lambda d: d["priority"]))
    return F.when(best == 1, 1.0).when((best == 2) | (F.size(places) > 0), 0.8).when(best == 3, 0.5).otherwise(0.0)
