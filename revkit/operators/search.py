"""Word index of products' review texts and ranked search over it (BM25)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.functions import text as T
from revkit.operators.relational import top_k_per_group
from revkit.operators.sentiment import tokens_of


def word_counts(token_rows: DataFrame) -> DataFrame:
    """(word, product_id, n): how often each word occurs in a product's reviews, each partition sorted by word.

    A filter on ``word`` then reads only a small part of the stored index.  A product with a review
    without tokens also has a row without a word, whose ``n`` is 0: so every product is listed.
    """
    return (token_rows.select("product_id", F.explode_outer("tokens").alias("word")).groupBy("word", "product_id")
            .agg(F.count("word").alias("n")).sortWithinPartitions("word", "product_id"))


def text_lengths(counts: DataFrame) -> DataFrame:
    """(product_id, length): the number of tokens in a product's reviews, from its ``word_counts``."""
    return counts.groupBy("product_id").agg(F.sum("n").alias("length"))


def search(counts: DataFrame, lengths: DataFrame, phrases: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``k`` products whose reviews match each ``term`` best: (term, position, product_id, score).

    A phrase is cleaned like a review text; its distinct words count once each.  Scores that are
    equal to nine decimals are ties, which the smaller product id wins.
    """
    cleaned = phrases.select("term", T.letters_only(T.clean_review_text(F.col("term")), "space").alias("text_cleaned"))
    wanted = tokens_of(cleaned.filter("term IS NOT NULL").distinct()).select("term", F.explode(F.array_distinct("tokens")).alias("word"))
    hits = counts.join(wanted.select("word").distinct(), "word", "left_semi")
    spread = hits.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    size = lengths.agg(F.count(F.lit(1)).alias("docs"), F.avg("length").alias("mean"))  # one row
    rarity = F.log(1 + (F.col("docs") - F.col("d") + 0.5) / (F.col("d") + 0.5))
    weight = rarity * (k1 + 1) * F.col("n") / (F.col("n") + k1 * (1 - b) + k1 * b * F.col("length") / F.col("mean"))
    scored = (hits.join(spread, "word").join(lengths, "product_id").join(F.broadcast(size))
              .select("word", "product_id", weight.alias("weight"))
              .join(wanted, "word").groupBy("term", "product_id").agg(F.sum("weight").alias("score")))
    return (top_k_per_group(scored, ["term"], [F.desc(F.round("score", 9)), F.asc("product_id")], k)
            .select("term", "position", "product_id", "score"))
