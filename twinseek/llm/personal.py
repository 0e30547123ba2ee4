"""Find personal data in texts with weak supervision, in DataFrame functions only.

Strict patterns give the certain spans. Looser candidates (numbers without a country
code, spelled-out mail addresses, postal addresses, names of people) are judged by
labelers that vote for or against each span: its shape, gazetteers of codes, domains
and names, and the words before it.
Expectation-maximisation over the counts of vote patterns estimates how reliable
each labeler is. The resulting soft labels train the final span classifier, a naive
Bayes model over votes, kind and length. Only counts of patterns leave the
executors; their number is bounded by the number of possible patterns.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinseek.llm.arrays import bind, running

CERTAIN = ("email", "ip", "card", "phone")
CANDIDATES = ("contact", "address", "person")
KINDS = (*CERTAIN, *CANDIDATES)

#: Common first names of several languages.
FIRST_NAMES = (
    "Adam", "Ahmed", "Alan", "Alice", "Amanda", "Amy", "Ana", "Andrea", "Andrew", "Angela", "Ann", "Anna", "Anne", "Anthony",
    "Antonio", "Barbara", "Benjamin", "Brian", "Carlos", "Carol", "Catherine", "Charles", "Christine", "Christopher", "Claire",
    "Daniel", "David", "Deborah", "Diana", "Donald", "Dorothy", "Edward", "Elena", "Elizabeth", "Emily", "Emma", "Eric", "Eva",
    "Fatima", "Francesco", "Frank", "George", "Giovanni", "Hans", "Helen", "Henry", "Ivan", "Jack", "James", "Jan", "Jane",
    "Jason", "Jean", "Jennifer", "Jessica", "Joan", "John", "Jonathan", "Jose", "Joseph", "Juan", "Julia", "Julie", "Karen",
    "Katherine", "Kevin", "Klaus", "Laura", "Linda", "Lisa", "Luca", "Lucy", "Luis", "Marco", "Margaret", "Maria", "Marie",
    "Mark", "Martha", "Martin", "Mary", "Matthew", "Michael", "Michelle", "Mohammed", "Nancy", "Nicole", "Olivia", "Pablo",
    "Patricia", "Patrick", "Paul", "Pedro", "Peter", "Philip", "Pierre", "Rachel", "Rebecca", "Richard", "Robert", "Ruth",
    "Samuel", "Sandra", "Sarah", "Scott", "Sofia", "Sophie", "Stefan", "Stephen", "Steven", "Susan", "Thomas", "Timothy",
    "Ursula", "Victor", "Walter", "William", "Wolfgang")
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Professor", "Herr", "Frau", "Monsieur", "Madame", "Signor", "Signora", "Don", "Doña")
#: Follow a first name in names of places, prizes and institutions.
NOT_SURNAMES = ("Street", "Road", "Avenue", "Square", "Park", "College", "University", "School", "Hospital", "Hotel", "County",
                "Island", "River", "Lake", "Prize", "Award", "Museum", "Church", "Cathedral", "Airport", "Day", "Inc", "Ltd")

STREET_WORDS = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Terrace)\b"

#: Each pattern consumes its whole run at once, so long runs cost linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "contact": r"(?<![0-9A-Za-z+.,(-]|[0-9] )(?:\(?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{2,4}[ ./-][0-9]{2,4}(?![0-9.,]|[ -][0-9])"
               r"|[A-Za-z0-9._]{2,64} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{2,64} ?(?:\(dot\)|\[dot\]| dot ) ?[a-z]{2,10}\b)",
    "address": r"(?=[0-9\p{Lu}])(?<![\p{L}\p{N}])(?:[0-9]{1,5}[A-Za-z]? (?:\p{Lu}\p{Ll}{1,30} ){1,3}" + STREET_WORDS +
               r"|\p{Lu}\p{Ll}{1,30}(?:straße|strasse|weg|gasse|platz|allee) [0-9]{1,4}[a-z]?\b"
               r"|[0-9]{1,4},? (?:rue|avenue|boulevard|chemin) (?:de |du |des |la )?\p{Lu}\p{Ll}{1,30}"
               r"|(?:Calle|Avenida|Via|Viale|Piazza) \p{Lu}\p{Ll}{1,30},? [0-9]{1,4}\b)",
    "person": rf"(?=[A-Z])(?<![\p{{L}}\p{{N}}])(?:(?:{'|'.join(TITLES)})\.? (?:\p{{Lu}}\p{{Ll}}{{1,30}} )?|(?:{'|'.join(FIRST_NAMES)}) (?:\p{{Lu}}\. )?)"
              r"\p{Lu}\p{Ll}{1,30}(?!\p{L})",
}
#: Cheap tests that a text must pass before the pattern is run.
GATES = {
    "email": r"@[A-Za-z0-9-]",
    "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){15}",
    "phone": r"\+[0-9][\x20().0-9-]",
    "contact": r"[0-9]{2}\)?[ ./-]{1,2}[0-9]{2,4}[ ./-][0-9]{2}|[(\[ ]dot[)\] ]",
    "address": r"[0-9](?:[A-Za-z]? (?:\p{Lu}\p{Ll}{1,30} ){1,3}" + STREET_WORDS + r"|,? (?:rue|avenue|boulevard|chemin) "
               r"|(?<=(?:straße|strasse|weg|gasse|platz|allee) [0-9])|(?<=(?:Calle|Avenida|Via|Viale|Piazza) \p{L}{2,31},? [0-9]))",
    "person": rf"(?=[A-Z])(?<![\p{{L}}\p{{N}}])(?:{'|'.join((*TITLES, *FIRST_NAMES))})\.? \p{{Lu}}",
}

TOP_DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "eu", "de", "fr", "es", "it", "uk", "nl", "at", "ch")
COUNTRY_CODES = ("1", "7", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "52", "55",
                 "61", "81", "82", "86", "91")
CONTACT_WORDS = ("call", "phone", "tel", "mobile", "cell", "fax", "contact", "mail", "write to", "reach", "whatsapp", "telefon",
                 "kontakt", "appel", "llam", "ssn", "social security", "card", "address")
OTHER_WORDS = ("version", "isbn", "issn", "order", "invoice", "figure", "page", "section", "score", "between", "release",
               "date", "article", "build")
PERSON_WORDS = ("name", "signed", "regards", "sincerely", "dear", "contact", "born", "patient", "customer", "by", "from", "with", "heißt", "nom")
ADDRESS_WORDS = ("address", "live", "lives", "lived", "reside", "ship to", "deliver", "located", "office", "home", "mail", "visit", "at",
                 "wohnt", "adresse", "anschrift", "habite", "vive", "direcci")
BEFORE_CHARS = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    figures = F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0))

    def part(figure: Column, i: Column) -> Column:
        doubled = figure.cast("int") * (i % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(figures, part), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(size.between(16, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return size.between(8, 15)
    return F.lit(True)


def _spans(body: Column, kind: str) -> Column:
    """Matches as ``(start, stop, value, before)``; the pieces between them give the positions."""
    pairs = F.filter(F.zip_with(F.split(body, PATTERNS[kind], -1), F.regexp_extract_all(body, F.lit(PATTERNS[kind]), F.lit(0)),
                                lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))), lambda p: p["value"].isNotNull())
    spans = "array<struct<start:bigint,stop:bigint,value:string,before:string>>"

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        stop = start + F.length(pair["value"])
        before = F.substring(pair["gap"], F.greatest(F.length(pair["gap"]) - BEFORE_CHARS, F.lit(0)) + 1, F.lit(BEFORE_CHARS))
        one = F.array(F.struct(start.alias("start"), stop.alias("stop"), pair["value"].alias("value"), before.alias("before")))
        return stop, F.when(_valid(kind, pair["value"]), one).otherwise(F.array().cast(spans))

    return F.when(body.rlike(GATES[kind]), running(pairs, F.lit(0).cast("bigint"), spans, step)).otherwise(F.array().cast(spans))


def _has(text: Column, words: tuple[str, ...]) -> Column:
    return F.lower(text).rlike(r"\b(?:" + "|".join(words) + ")")


def _votes(kind: str, span: Column) -> list[Column]:
    """Votes of the shape, gazetteer and context labelers: 1 for, -1 against, 0 none."""
    value = span["value"]
    dated = value.rlike(r"^(?:(?:19|20)[0-9]{2}[ ./-]{1,2}[0-9]{2}[ ./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-](?:19|20)?[0-9]{2})$")
    if kind == "person":
        titled, place = value.rlike(r"^(?:" + "|".join(TITLES) + r")\b"), value.rlike(" (?:" + "|".join(NOT_SURNAMES) + ")$")
        return [F.when(place, -1).when(titled, 1).otherwise(0),
                F.when(place, -1).when(value.rlike(r"\b(?:" + "|".join(FIRST_NAMES) + r")\b"), 1).otherwise(0),
                F.when(_has(span["before"], PERSON_WORDS), 1).otherwise(0)]
    if kind == "address":
        return [F.when(value.rlike("^[0-9]{1,4}[A-Za-z]?,? |[0-9][a-z]?$"), 1).otherwise(0), F.lit(0),
                F.when(_has(span["before"], ADDRESS_WORDS), 1).when(_has(span["before"], OTHER_WORDS), -1).otherwise(0)]
    shape = F.lit(1) if kind != "contact" else F.when(dated, -1).when(
        value.rlike(r"^\(?[0-9]{3}\)?[ ./-]{1,2}[0-9]{3}[ ./-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|(?i)dot"), 1).otherwise(0)
    if kind == "email":
        known = value.rlike(r"(?i)\.(?:" + "|".join(TOP_DOMAINS) + ")$")
    elif kind == "ip":
        known = ~value.rlike(r"^(?:0|10|127|255|192\.168)\.")
    elif kind == "card":
        known = value.rlike("^[3-6]")
    elif kind == "phone":
        known = value.rlike(r"^\+(?:" + "|".join(COUNTRY_CODES) + ")")
    else:
        known = F.when(value.rlike(r"(?i)(?:" + "|".join(TOP_DOMAINS) + ")$"), True)
    gazetteer = F.when(known, 1).when(~known, -1).otherwise(0)
    context = F.when(_has(span["before"], CONTACT_WORDS), 1).when(_has(span["before"], OTHER_WORDS), -1).otherwise(0)
    return [shape, gazetteer, context]


def _judged(body: Column, kind: str) -> Column:
    def judge(span: Column) -> Column:
        shape, gazetteer, context = _votes(kind, span)
        size = F.least(F.length(span["value"]) / 8, F.lit(3)).cast("int")
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["stop"].alias("stop"),
                        F.concat_ws("|", F.lit(kind), size, shape, gazetteer, context).alias("pattern"))
    return F.transform(_spans(body, kind), judge)


def fit_reliability(counts: dict[tuple[int, ...], float], steps: int = 50) -> tuple[float, list[float]]:
    """Share of true spans and each labeler's accuracy, from counts of vote patterns."""
    labelers = len(next(iter(counts), ()))
    prior, accuracy = 0.5, [0.8] * labelers
    for _ in range(steps):
        right, cast, true, total = [1.0] * labelers, [1.25] * labelers, 1.0, 2.0
        for votes, n in counts.items():
            p = posterior(votes, prior, accuracy)
            true, total = true + n * p, total + n
            for j, vote in enumerate(votes):
                if vote:
                    cast[j] += n
                    right[j] += n * (p if vote > 0 else 1 - p)
        prior = min(max(true / total, 0.05), 0.95)
        accuracy = [min(max(r / c, 0.55), 0.98) for r, c in zip(right, cast)]
    return prior, accuracy


def posterior(votes: tuple[int, ...], prior: float, accuracy: list[float]) -> float:
    odds = math.log(prior / (1 - prior)) + sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))
    return 1 / (1 + math.exp(-odds))


def fit_classifier(patterns: dict[str, int]) -> dict[str, float]:
    """Probability of every pattern ``kind|size|votes...`` that its span is personal.

    The soft labels come from the labelers; the naive Bayes weights are smoothed.
    """
    votes = {p: tuple(map(int, p.split("|")[2:])) for p in patterns}
    by_votes: dict[tuple[int, ...], float] = defaultdict(float)
    for p, n in patterns.items():
        by_votes[votes[p]] += n
    prior, accuracy = fit_reliability(by_votes)
    soft = {p: posterior(votes[p], prior, accuracy) for p in patterns}
    weight = [sum(n * (1 - soft[p]) for p, n in patterns.items()) + 1, sum(n * soft[p] for p, n in patterns.items()) + 1]
    seen: list[dict] = [defaultdict(float), defaultdict(float)]
    for p, n in patterns.items():
        for at, value in enumerate(p.split("|")[1:]):
            seen[1][at, value] += n * soft[p]
            seen[0][at, value] += n * (1 - soft[p])
    out = {}
    for p in patterns:
        odds = math.log(weight[1] / weight[0])
        for at, value in enumerate(p.split("|")[1:]):
            odds += math.log((seen[1][at, value] + 1) / (weight[1] + 4)) - math.log((seen[0][at, value] + 1) / (weight[0] + 4))
        out[p] = 1 / (1 + math.exp(-max(min(odds, 500), -500)))
    return out


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _standing(spans: Column, accepted: list[str]) -> Column:
    """Certain spans, then accepted candidates that overlap neither them nor an earlier candidate.

    One walk by start: a candidate waits until the next span shows that it is free.
    """
    item = "struct<start:bigint,stop:bigint,kind:string,pattern:string>"
    certain = F.filter(spans, lambda s: s["kind"].isin(*CERTAIN))
    if not accepted:
        return certain
    end = F.struct(F.lit(2**62).alias("start"), F.lit(2**62).alias("stop"), F.lit(CERTAIN[0]).alias("kind"), F.lit("").alias("pattern"))
    ordered = F.sort_array(F.concat(F.transform(
        F.filter(spans, lambda s: s["kind"].isin(*CERTAIN) | s["pattern"].isin(accepted)),
        lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), s["pattern"].alias("pattern"))),
        F.array(end)))

    def step(state: Column, span: Column) -> tuple[Column, Column]:
        waiting, sure = state["waiting"], span["kind"].isin(*CERTAIN)
        free = waiting.isNotNull() & (waiting["stop"] <= span["start"])
        taken = span["start"] < F.greatest(state["reach"], F.coalesce(waiting["stop"], F.lit(0)))
        return (F.struct(F.when(sure, F.greatest(state["reach"], span["stop"])).otherwise(state["reach"]).alias("reach"),
                         F.when(~sure & ~taken, span).when(~sure & ~free, waiting).alias("waiting")),
                F.when(free, F.array(waiting)).otherwise(F.array().cast(f"array<{item}>")))

    nobody = F.struct(F.lit(0).cast("bigint").alias("reach"), F.lit(None).cast(item).alias("waiting"))
    free = F.transform(running(ordered, nobody, f"array<{item}>", step), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["pattern"].alias("pattern")))
    return F.when(F.exists(spans, lambda s: s["pattern"].isin(accepted)), bind(free, lambda found: F.concat(
        certain, *[_of_kind(found, kind) for kind in CANDIDATES]))).otherwise(certain)


def scan_personal(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``personal``: spans ``(kind, start, stop, pattern)`` by kind, then start.

    Certain kinds always stand; a candidate (``contact``, ``address``, ``person``) stands
    when the classifier gives it at least ``threshold`` and neither a certain span nor an
    earlier candidate overlaps it. Positions are code points, ``stop`` is exclusive. A null
    or empty text has no spans. The texts are read twice: to count vote patterns and to
    label. The new column replaces one of the same name; repeated rows get equal results.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    spans = F.concat(*[_judged(body, kind) for kind in KINDS])
    counted = docs.select(F.explode(spans).alias("span")).groupBy("span.pattern").count().collect()
    odds = fit_classifier({r["pattern"]: r["count"] for r in counted})
    accepted = [p for p, chance in odds.items() if p.startswith(CANDIDATES) and chance >= threshold]
    return docs.withColumn("personal", spans).withColumn("personal", _standing(F.col("personal"), accepted))
