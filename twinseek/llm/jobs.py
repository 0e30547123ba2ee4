"""The operators of this package applied to the tables of a folder.

Every job takes ``(spark, folder)`` and returns one row per input row, with the
figures and digests that let two runs be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm import bpe, centroids, cleaning, contamination, licenses, neardup, personal, secrets, substrings, tokenmap, toxicity, treeweight, webarchive


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _count_kind(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line and repetition figures of every document and whether it is kept."""
    return cleaning.clean_lines(_table(spark, folder, "documents"), keep=["doc_id"])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known shapes and all spans."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"), keep=["doc_id"])
    spans = F.col("secrets")
    shapes = secrets.KINDS[:3]
    return found.select(
        "doc_id",
        *[_count_kind(spans, kind) for kind in shapes],
        F.sha2(secrets.span_text(spans, shapes), 256).alias("base_sha256"),
        secrets.span_text(spans).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    coded = bpe.encode_texts(_table(spark, folder, "documents"), keep=["doc_id"], decoded="decoded")
    ids = F.col("token_ids")
    return coded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases of every document, their places and all licence labels."""
    places, found = F.col("license_places"), F.col("licenses")
    starts = F.transform(places, lambda p: p["start"])
    base = F.transform(places, lambda p: p["label"])

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("license_words").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform(found, lambda d: d["label"]))).alias("labels"),
        licenses.confidence(places, found).alias("score"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the certain kinds and all spans."""
    spans = F.col("personal")

    def written(chosen):
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return personal.scan_personal(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *[_count_kind(spans, kind) for kind in personal.CERTAIN],
        F.sha2(written(F.filter(spans, lambda s: s["kind"].isin(*personal.CERTAIN))), 256).alias("base_sha256"), written(spans).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through web archives, with payload length and digest."""
    pages = _table(spark, folder, "pages")
    archives = webarchive.write_archives(pages, webarchive.archive_folder(spark))
    key = pages.schema["page_id"].dataType
    return webarchive.read_archives(archives, with_payload=False).select(
        F.col("page_id").cast(key), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(key), "problem")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it holds."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.explode("contamination").alias("hit")).select(
        "doc_id", F.col("hit.item").alias("item_id"), "hit.score", "hit.question_overlap", "hit.answer_overlap", "hit.first_word")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return neardup.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "class_id", "class_size")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth, chosen by key, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return treeweight.score_texts(_table(spark, folder, "documents"), held_out)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones already have, and a digest of the rest."""
    return substrings.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    groups = F.col("groups")
    aligned = tokenmap.align_texts(_table(spark, folder, "documents"), keep=["doc_id"]).withColumn(
        "groups", F.when(groups != "", F.sha2(groups, 256)).otherwise(""))
    return tokenmap.rate_links(aligned).select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a digest of the cluster's final centroid."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth, chosen by key, is held out of learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    grammar = toxicity.learn_grammar(docs, _table(spark, folder, "labels").where(~held_out))
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, grammar, keep=["doc_id"]).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
