"""Shared readers for the named jobs: raw tables in, curated frames out.

Each job function takes ``(spark, base_dir)`` where ``base_dir`` holds the raw Parquet
tables ``review_records``, ``product_records``, ``review_lines``, ``catalog_updates``,
``probe_terms`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revkit.operators import curate
from revkit.sources.tables import RAW_PRODUCT_COLUMNS, RAW_REVIEW_COLUMNS, read_table


def raw_reviews(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "review_records", columns or RAW_REVIEW_COLUMNS)


def raw_products(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "product_records", columns or RAW_PRODUCT_COLUMNS)


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated reviews (lazy: unused columns are pruned from the scan by the optimizer)."""
    return curate.curate_reviews(raw_reviews(spark, base_dir))


def complete_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated reviews that have a product, a text and a rating (NaN counts as missing).

    The test runs on the raw columns: cleaning keeps nulls as nulls and never makes one, so
    the result equals filtering the curated columns, but the scan evaluates no text cleaning
    just to decide which rows to keep.
    """
    raw = raw_reviews(spark, base_dir)
    raw = raw.filter(F.col("asin").isNotNull() & F.col("reviewText").isNotNull()
                     & F.col("overall").isNotNull() & ~F.isnan("overall"))
    return curate.curate_reviews(raw)


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated catalogue limited to reviewed products."""
    return curate.curate_products(raw_products(spark, base_dir), raw_reviews(spark, base_dir, ["asin"]))


def catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated catalogue, unreviewed products included: the side to join reviews with.

    The inner join drops unreviewed products by itself.  Without a semi join in between,
    adaptive execution can split the partition of a product that holds many reviews.
    """
    return curate.clean_products(raw_products(spark, base_dir))


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate.enrich_reviews(reviews(spark, base_dir), catalogue(spark, base_dir))
