"""Turn raw documents into token lists ready for training a language model.

The stages, in order: clean lines and reject poor documents, keep one of each group
of near duplicates, drop documents that hold benchmark items, mask secrets, encode.
Each stage reads the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm import bpe, cleaning, contamination, neardup, secrets
from twinseek.llm.components import save


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    cleaned = cleaning.clean_lines(docs, cleaned="text").where("kept")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class, nulls first; repeated rows once."""
    rows = neardup.near_duplicates(docs)
    first = rows.groupBy("class_key").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    mine = docs["doc_id"].eqNullSafe(first["first_id"]) & (F.xxhash64(docs["text"]) == first["first_hash"])
    return docs.join(first, mine, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contamination.find_contamination(docs, benchmark).where(F.size("contamination") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask."""
    masked = secrets.scan_secrets(docs, redacted="text")
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with its language and source.

    Workers still hold memory of the earlier stages, so they remember fewer chunks here.
    """
    return bpe.encode_texts(docs, keep=["doc_id", "lang", "source"], remember=75_000).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("clean_documents", clean_documents),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mask_secrets", mask_secrets),
    ("encode_documents", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is saved before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
