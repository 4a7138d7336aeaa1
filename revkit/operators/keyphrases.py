"""Per-product keyphrases: the most frequent content words of positive and negative reviews,
and the distinctive pros and cons left after removing words common to both sides.

Everything is one grouped plan over all products: words are exploded and counted per
(product, side, word) with map-side partial aggregation (a product holding a tenth of all
reviews contributes one partial count per word and map task), and each list is cut with a
``row_number`` window that Spark limits per group before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revkit.functions import text as T
from revkit.operators.relational import top_k, top_k_per_group

UNKNOWN_PRODUCT = "Unknown Product"


@dataclass(frozen=True)
class Preset:
    """How a job turns review text into counted words."""

    min_text_length: int | None  # keep texts longer than this many characters
    letters: str  # letters_only mode
    extra_stop_words: tuple[str, ...]
    per_side: int
    pool: int = 50
    min_word_length: int = 4


KEYPHRASE = Preset(None, "delete", tuple(T.KEYPHRASE_EXTRA_STOP_WORDS), per_side=10)
SENTIMENT = Preset(5, "space", tuple(T.KEYPHRASE_EXTRA_STOP_WORDS + T.SENTIMENT_PROS_CONS_EXTRA), per_side=8)


def preset_input(complete: DataFrame, preset: Preset) -> DataFrame:
    """Complete reviews (see ``kpis.complete_reviews``), cut by the preset's text length."""
    df = complete
    if preset.min_text_length is not None:
        df = df.filter(F.length("review_text") > preset.min_text_length)
    return df


def words_of(df: DataFrame, text: str, preset: Preset, *keep: str) -> DataFrame:
    """One row per counted word: normalised, split at spaces, no stop words, long enough.

    Words are exploded first and then filtered with ``isin`` over the fixed stop list, which
    Spark evaluates as a hash-set lookup inside generated code.
    """
    stop = sorted(set(T.ENGLISH_STOP_WORDS) | set(preset.extra_stop_words))
    return (df.select(*keep, F.explode(F.split(T.letters_only(F.col(text), preset.letters), " ")).alias("word"))
            .filter((F.length("word") >= preset.min_word_length) & ~F.col("word").isin(stop)))


def side_of(rating_col):
    return F.when(rating_col > 3, F.lit("pos")).otherwise(F.lit("neg"))


def top_terms(reviews: DataFrame, preset: Preset) -> DataFrame:
    """(product_id, side, position, word, freq): each side's ``pool`` most frequent words.

    Word counts are aggregated per word, and each task cuts its lists to ``pool`` words before
    they meet by product, so a product with very many reviews ships no more than others.
    """
    words = words_of(reviews.withColumn("side", side_of(F.col("rating"))), "review_text", preset,
                     "product_id", "side")
    counts = (words.groupBy("product_id", "side", "word").agg(F.count(F.lit(1)).alias("freq")))
    return (top_k_per_group(counts, ["product_id", "side"], [F.desc("freq"), F.asc("word")], preset.pool)
            .select("product_id", "side", "position", "word", "freq"))


def _with_side_count(terms: DataFrame) -> DataFrame:
    """Adds ``n_sides``: in how many of the product's two lists the word appears.

    The window is partitioned by (product, word), which the product-partitioned lists
    already satisfy, so no shuffle and no self-join is needed.
    """
    return terms.withColumn("n_sides", F.count(F.lit(1)).over(Window.partitionBy("product_id", "word")))


def common_terms(terms: DataFrame) -> DataFrame:
    """Words in both the positive and the negative list of the same product."""
    both = _with_side_count(terms).filter(F.col("n_sides") == 2)
    return both.groupBy("product_id", "word").agg(
        F.max(F.when(F.col("side") == "pos", F.col("position"))).alias("pos_position"),
        F.max(F.when(F.col("side") == "neg", F.col("position"))).alias("neg_position"))


def distinctive_terms(terms: DataFrame, per_side: int) -> DataFrame:
    """Each side's words minus the common ones, list order kept, first ``per_side``.

    (product_id, side 'pro'/'con', position, word, freq).  A side whose opposite list is
    empty loses nothing.
    """
    survivors = _with_side_count(terms).filter(F.col("n_sides") == 1)
    ranked = top_k_per_group(survivors.withColumnRenamed("position", "list_position"),
                             ["product_id", "side"], [F.asc("list_position")], per_side)
    return ranked.select("product_id", F.when(F.col("side") == "pos", "pro").otherwise("con").alias("side"),
                         "position", "word", "freq")


def product_titles(raw_products: DataFrame) -> DataFrame:
    """Least non-null cleaned title per product id."""
    return (raw_products.select(F.col("asin").alias("product_id"), T.clean_title(F.col("title")).alias("title"))
            .groupBy("product_id").agg(F.min("title").alias("title")))


def with_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Attach titles; products without a listing get ``Unknown Product``."""
    return (df.join(titles, "product_id", "left")
            .withColumn("title", F.coalesce("title", F.lit(UNKNOWN_PRODUCT))))


def pros_and_cons(complete: DataFrame, titles: DataFrame, preset: Preset) -> DataFrame:
    """Distinctive pros and cons of every reviewed product (complete reviews in), with titles."""
    terms = top_terms(preset_input(complete, preset), preset)
    return (with_titles(distinctive_terms(terms, preset.per_side), titles)
            .select("product_id", "title", "side", "position", "word", "freq"))


def top_products_pros_and_cons(complete: DataFrame, titles: DataFrame, preset: Preset,
                               n_products: int = 3) -> DataFrame:
    """Pros and cons of the ``n_products`` products with the most qualifying complete reviews.

    The top products are chosen over all input rows first; only their reviews are then
    tokenised.  The top list has ``n_products`` rows, a fixed bound, so it is broadcast.
    """
    qualifying = preset_input(complete, preset)
    counts = qualifying.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, [F.desc("n"), F.asc("product_id")], n_products, position="product_rank") \
        .select("product_id", "product_rank")
    chosen = qualifying.join(F.broadcast(top.select("product_id")), "product_id", "left_semi")
    terms = top_terms(chosen, preset)
    out = with_titles(distinctive_terms(terms, preset.per_side), titles).join(F.broadcast(top), "product_id")
    return out.select("product_rank", "product_id", "title", "side", "position", "word", "freq")
