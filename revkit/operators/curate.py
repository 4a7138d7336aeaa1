"""Curation: raw reviews and catalogue to the reviews fact and products / users dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.functions import keys
from revkit.functions import text as T

CURATED_REVIEW_COLUMNS = [
    "user_id", "product_id", "rating", "review_text", "helpful_votes", "review_epoch",
    "review_date", "summary", "verified", "style", "image",
]
CURATED_PRODUCT_COLUMNS = [
    "product_id", "title", "brand", "main_cat", "price", "tech1", "tech2", "rank",
    "similar_item", "description", "also_buy", "also_view", "category", "feature", "date",
]


def sample_rows(raw_reviews: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Keyed Bernoulli sample: keep a row when its key hashes below ``fraction``.

    The key is (reviewerID, asin, unixReviewTime), so exact repeats are kept or dropped
    together and the sample is the same under any partitioning or row order.
    """
    key = keys.key_text(F.col("reviewerID"), F.col("asin"), F.col("unixReviewTime"))
    return raw_reviews.filter(keys.unit_hash(seed, key) < fraction)


def curate_reviews(raw_reviews: DataFrame) -> DataFrame:
    """One row per raw review (repeats stay) with canonical names, cleaned text and parsed votes."""
    return raw_reviews.select(
        F.col("reviewerID").alias("user_id"),
        F.col("asin").alias("product_id"),
        F.col("overall").cast("double").alias("rating"),
        T.clean_review_text(F.col("reviewText")).alias("review_text"),
        T.parse_votes(F.col("vote")).alias("helpful_votes"),
        F.col("unixReviewTime").cast("bigint").alias("review_epoch"),
        T.epoch_to_date(F.col("unixReviewTime")).alias("review_date"),
        "summary", "verified", "style", "image",
    )


def curate_users(raw_reviews: DataFrame) -> DataFrame:
    """Distinct (reviewer id, reviewer name) pairs; names compared exactly, null is a value."""
    return raw_reviews.select(F.col("reviewerID").alias("user_id"),
                              F.col("reviewerName").alias("user_name")).distinct()


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Cleaned catalogue rows, repeated listings kept."""
    return raw_products.select(
        F.col("asin").alias("product_id"),
        T.clean_title(F.col("title")).alias("title"),
        "brand",
        T.clean_category(F.col("main_cat")).alias("main_cat"),
        T.parse_price(F.col("price")).alias("price"),
        T.strip_tags(F.col("tech1")).alias("tech1"),
        T.strip_tags(F.col("tech2")).alias("tech2"),
        T.clean_rank(F.col("rank")).alias("rank"),
        T.extract_product_ids(F.col("similar_item")).alias("similar_item"),
        T.clean_descriptions(F.col("description")).alias("description"),
        "also_buy", "also_view", "category", "feature", "date",
    )


def curate_products(raw_products: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Cleaned listings of products that have at least one review.

    A left semi join against the distinct reviewed keys: the keys are de-duplicated with a
    map-side partial aggregate first (the hot product becomes one row per task), and the
    planner broadcasts them only when their measured size is under the broadcast threshold,
    so a key list that grows with the data falls back to a shuffled join.
    """
    reviewed = raw_reviews.select(F.col("asin").alias("product_id")).distinct()
    return clean_products(raw_products).join(reviewed, "product_id", "left_semi")


def catalogue_view(products: DataFrame) -> DataFrame:
    """The catalogue columns the enrichment joins need."""
    return products.select("product_id", "brand", "main_cat", "price")


def enrich_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join of reviews to catalogue listings; a product listed twice doubles its reviews.

    The hot product (a tenth of all reviews) lands in one shuffle partition of a sort-merge
    join; adaptive execution splits that partition and replicates the matching listing rows.
    """
    return (reviews.select("user_id", "product_id", "rating", "helpful_votes", "review_epoch", "review_date")
            .join(catalogue_view(products), "product_id", "inner")
            .select("user_id", "product_id", "rating", "helpful_votes", "brand", "main_cat", "price",
                    "review_epoch", "review_date"))


def unify_brand_names(products: DataFrame) -> DataFrame:
    """(brand, brand_name, n_listings): one name for all spellings of a brand.

    Spellings are one brand if they are equal after trimming ASCII white space and lower-casing.
    Its name is the trimmed spelling with the most listings, ties by code point.  Null and blank
    brands are left out.
    """
    trimmed = F.btrim("brand", F.lit(" \t\n\r\f\v"))
    spellings = (products.groupBy("brand").agg(F.count(F.lit(1)).alias("n_listings"))
                 .withColumn("spelling", trimmed).filter(F.col("spelling") != "").withColumn("same", F.lower("spelling")))
    names = (spellings.groupBy("same", "spelling").agg(F.sum("n_listings").alias("n"))
             .groupBy("same").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("brand_name")))
    return spellings.join(names, "same").select("brand", "brand_name", "n_listings")
