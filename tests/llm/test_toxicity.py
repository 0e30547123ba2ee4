"""The clause grammar on hand-made clauses, and accuracy on held-out texts."""

import random

import pytest

from conftest import sentence
from twinseek.llm import jobs, toxicity


@pytest.mark.parametrize("text, patterns", [
    # Made-up remarks for the test.
    ("You are an idiot.", ["insult at a target"]),
    ("What a stupid idea! Nice weather.", ["insult"]),
    ("You are not an idiot.", ["denied"]),
    ("Not now, as everybody here knows the clown.", ["insult"]),
    ("She said you are an idiot. You clown.", ["quoted", "insult at a target"]),
    ("I will kill you", ["threat at a target"]),
    ("They kill time; time will tell", []),
    ("Idiotic", []),
    ("Sie ist WIDERLICH", ["insult at a target"]),
])
def test_clauses(spark, text, patterns):
    row = toxicity.score_toxicity(spark.createDataFrame([("x. " + text,)], "text string")).first()
    assert [c["pattern"] for c in row["toxic_clauses"]] == patterns
    for clause in row["toxic_clauses"]:
        assert row["text"].encode()[clause["start"]:clause["stop"]].decode().strip(".! ") in row["text"]


def test_composed_machine_equals_its_parts():
    random.seed(1)
    last, patterns = toxicity._targets()
    parts = [toxicity._threats(), toxicity._negations(), toxicity._reports(), last]
    moves, names = toxicity.compose()
    for _ in range(300):
        symbols = random.choices(range(7), k=12)
        state = 0
        for s in symbols:
            state = moves[state, s]
        states = [0] * 4
        for s in symbols:
            for i, part in enumerate(parts):
                states[i], s = part.moves[states[i], s], part.writes[states[i], s]
        assert names[state] == patterns[states[-1]]


def test_learns_insults_of_an_unlisted_language(spark, tmp_path):
    random.seed(2)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = sentence(i, 60).split()
        if toxic:
            words[random.randrange(50)] = "Grumbo" + random.choice("abcdefgh") * 3  # an invented insult with changing ends
        texts.append((i, " ".join(words)))
        if i % 3:
            labels.append((i, int(toxic)))
    texts += [(600, None), (601, ""), (602, "!? \n"), (603, sentence(9, 20_000)), (None, "idiot")]
    labels += [(600, 1), (602, None), (None, 1), (1, 0), (999, 1)]
    spark.createDataFrame([(*t, 0.5) for t in texts], "doc_id bigint, text string, toxicity double").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r["doc_id"]: r for r in jobs.document_toxicity(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    held = [r for k, r in found.items() if r["held_out"] and k is not None and k < 600]
    assert len(held) > 80 and all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held)
    assert all(found[k]["predicted"] == 0 and 0 < found[k]["score"] < 0.5 for k in (600, 601, 602, 603))


def test_without_labels_or_texts(spark, docs, no_docs):
    no_labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    grammar = toxicity.learn_grammar(docs, no_labels)
    assert toxicity.score_toxicity(docs, grammar).where("toxicity between 0 and 0.5").count() == docs.count()
    assert toxicity.score_toxicity(no_docs, grammar).count() == 0
