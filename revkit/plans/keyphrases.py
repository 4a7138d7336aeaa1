"""Keyphrase jobs: per-product top words, common words, and distinctive pros and cons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revkit.operators import keyphrases as K
from revkit.plans import inputs


def _titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.product_titles(inputs.raw_products(spark, base_dir, ["asin", "title"]))


def keyphrase_top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.top_terms(K.preset_input(inputs.complete_reviews(spark, base_dir), K.KEYPHRASE), K.KEYPHRASE)


def common_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.common_terms(keyphrase_top_terms(spark, base_dir))


def keyphrase_pros_cons_all_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.pros_and_cons(inputs.complete_reviews(spark, base_dir), _titles(spark, base_dir), K.KEYPHRASE)


def run_keyphrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinctive pros and cons of the three most-reviewed products (keyphrase counting)."""
    return K.top_products_pros_and_cons(inputs.complete_reviews(spark, base_dir), _titles(spark, base_dir), K.KEYPHRASE)


def sentiment_pros_cons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pros and cons of the three most-reviewed products as the sentiment job counts words."""
    return K.top_products_pros_and_cons(inputs.complete_reviews(spark, base_dir), _titles(spark, base_dir), K.SENTIMENT)
