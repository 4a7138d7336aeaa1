"""Approximate summaries with stated error bounds.

* Distinct reviewers per brand: HyperLogLog++ (``approx_count_distinct``) with a 1% relative
  standard deviation; its sketches merge map-side, so a brand with a third of the rows
  ships one sketch per task.
* Price quartiles per category: ``percentile_approx`` with accuracy 10,000 (rank error
  1/10,000 of the group size, well inside 1%); it returns values of the group.
* Most frequent review words: counted exactly with partial aggregation, which meets any
  stated count error, then cut with a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.operators.relational import top_k


def distinct_reviewers_by_brand(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (enriched.filter(F.col("brand").isNotNull() & (F.col("brand") != ""))
            .groupBy("brand").agg(F.count(F.lit(1)).alias("n_reviews"),
                                  F.approx_count_distinct("user_id", rsd).alias("approx_reviewers")))


def price_quartiles_by_category(products: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (products.filter(F.col("price").isNotNull())
            .groupBy("main_cat").agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
            .select("main_cat", "n_prices", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def top_words(words: DataFrame, k: int = 100) -> DataFrame:
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("approx_freq"))
    return top_k(counts, [F.desc("approx_freq"), F.asc("word")], k).select("position", "word", "approx_freq")
