"""The corpus pipeline and its stages on made-up documents with odd rows."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from conftest import sentence

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = sentence(70, 14) + " " + sentence(71, 9)


def lines(seed, n=6):
    return "\n".join(sentence(seed * 100 + i, 25) for i in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts], SCHEMA).repartition(2)


def ids(rows):
    return sorted((r["doc_id"] is not None, r["doc_id"] or 0) for r in rows.collect())


def test_every_stage_takes_odd_rows(spark, folder):
    texts = [(None, None), (None, lines(1)), (1, ""), (1, lines(2)), (1, lines(2)), (2, sentence(3, 20_000)), (3, "a" * 30_000)]
    for docs in (table(spark, texts), table(spark, texts).where("false")):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, folder)
            assert name == corpus_pipeline.STAGES[-1][0] or out.columns == docs.columns
            assert out.count() <= docs.count()


def test_one_row_stays_of_each_class_even_if_ids_repeat(spark, folder):
    one, other = lines(5), lines(6)
    near = other.replace(other.split()[4], "changed", 1)
    docs = table(spark, [(1, one), (1, other), (0, near), (None, one), (None, lines(7)), (9, lines(8)), (9, lines(8))])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted(r["text"] for r in kept.collect()) == sorted([one, near, lines(7), lines(8)])


def test_pipeline_keeps_clean_documents_once(spark, folder):
    secret = "api_key = 'Zx9Qw8Er7Ty6Ui5Op4As'"  # made up for the test
    texts = [(1, lines(11)), (2, lines(11)), (3, lines(12) + "\n" + ITEM), (4, "buy buy buy"), (5, lines(13) + "\n" + secret + " " + sentence(9, 20)), (6, lines(14))]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert ids(out) == [(True, 1), (True, 5), (True, 6)] and out.where(F.size("token_ids") != F.col("n_tokens")).count() == 0
