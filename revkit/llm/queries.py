"""The corpus operators applied to the whole tables of a folder.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds ``documents``, ``pages``
and ``embeddings`` as Parquet tables, and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revkit.llm import (byte_model, exact_dedup, language_id, lexical_search, license_scan, mixing, packing, page_text, shared_passages,
                        simhash, token_counts, vector_search)
from revkit.llm.common import bucket_of
from revkit.sources.tables import read_table


def new_index(spark: SparkSession) -> tuple[str, int]:
    """A digest index of its own for one run over a whole table."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return exact_dedup.open_index(spark, f"text_digests_{uuid.uuid4().hex[:12]}", buckets), buckets


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them are held out from training."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "lang"])
    found = language_id.train(docs.filter(bucket_of(F.col("doc_id"), 4) != 2))
    return (language_id.identify(docs, found)
            .withColumn("held_out", bucket_of(F.col("doc_id"), 4) == 2)
            .select("doc_id", "held_out", "lang_pred", "score", "rejected"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix weighing the sources 5, 2, 1 in turn takes of every document."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "source"])
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "shards")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy that stays of all equal texts."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    index, buckets = new_index(spark)
    return exact_dedup.deduplicate(docs, index, buckets).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE vocabulary."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a byte model and under word frequencies.

    A fifth of the documents is held out from training.
    """
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = bucket_of(F.col("doc_id"), 5) == 1
    return (byte_model.score(docs, ~held_out).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return vector_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(read_table(spark, base_dir, "pages", ["page_id", "url", "html"]))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_scan.scan(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def without_shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes from documents with smaller ids are cut."""
    found = shared_passages.remove_shared_passages(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def rank_documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                                         read_table(spark, base_dir, "benchmark", ["item_id", "text"]))
