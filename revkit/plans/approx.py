"""Approximate summary jobs over reviews and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revkit.operators import approx as A
from revkit.operators import curate
from revkit.operators import keyphrases as K
from revkit.plans import inputs


def approx_distinct_reviewers_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.distinct_reviewers_by_brand(inputs.enriched(spark, base_dir))


def approx_price_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.price_quartiles_by_category(inputs.products(spark, base_dir))


def approx_top_review_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent content words (keyphrase counting) over all review texts."""
    raw = inputs.raw_reviews(spark, base_dir).filter(F.col("reviewText").isNotNull())
    texts = curate.curate_reviews(raw)
    return A.top_words(K.words_of(texts, "review_text", K.KEYPHRASE))
