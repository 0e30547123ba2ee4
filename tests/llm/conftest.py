import pytest

WORDS = "river stone cloud amber night candle forest winter signal copper meadow harbor violet thunder garden marble".split()


def sentence(seed: int, words: int = 30) -> str:
    """Made-up prose that depends on the seed only."""
    out = []
    for i in range(words):
        seed = (seed * 6364136223846793005 + 1442695040888963407) % 2**64
        out.append(WORDS[(seed >> 33) % len(WORDS)] + WORDS[(seed >> 40) % len(WORDS)][: (seed >> 50) % 5])
    return " ".join(out).capitalize() + "."


@pytest.fixture(scope="session")
def rows():
    """Made-up texts: null, empty, blank, very long, repeated, with odd characters."""
    base = sentence(1, 60)
    texts = [None, "", " \n\t ", base, base, base.replace("stone", "brick", 1), "word", "ÉCOLE été \x00\x1c 中文 ½", sentence(2, 20000),
             "a" * 30000, "the same words again " * 40, sentence(3, 40) + "\n" + base + "\n" + sentence(4, 40), sentence(5) + "\n" + sentence(5)]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows],
                                 "doc_id bigint, text string, kept string, secrets string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
