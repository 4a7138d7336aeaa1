"""Merges into stored tables: catalogue change feeds and newly delivered reviews.

Both are expressed as "latest row per key" aggregates plus anti and inner joins, the
DataFrame form of MERGE: the latest change is a ``max`` over a (time, sequence) struct,
which Spark aggregates partially in every map task, so a product changed many times or a
redelivered review never gathers all its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.functions import text as T

CATALOGUE_COLUMNS = ["asin", "title", "brand", "main_cat", "price", "also_buy", "updated_at"]


def latest_changes(updates: DataFrame) -> DataFrame:
    """The latest change per asin: greatest updated_at, ties by greatest update_seq."""
    latest = updates.groupBy("asin").agg(F.max(F.struct(
        "updated_at", "update_seq", "change", "title", "brand", "main_cat", "price", "also_buy")).alias("c"))
    return latest.select("asin", "c.*")


def upsert_catalogue(products: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalogue after applying the change feed.

    Deletes remove every listing of the asin; upserts leave exactly one row with the
    change's values (nulls included); untouched asins keep all their listings with a null
    ``updated_at``.  Applying the same feed again gives the same catalogue.
    """
    latest = latest_changes(updates)
    untouched = (products.join(latest.select("asin"), "asin", "left_anti")
                 .select("asin", "title", "brand", "main_cat", "price", "also_buy",
                         F.lit(None).cast("timestamp").alias("updated_at")))
    upserted = latest.filter(F.col("change") == "upsert").select(*CATALOGUE_COLUMNS)
    return untouched.unionByName(upserted)


MERGED_REVIEW_COLUMNS = ["user_id", "product_id", "review_epoch", "rating", "review_text", "helpful_votes", "source"]


def merge_reviews(target: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Replace stored reviews by newly delivered ones with the same (user, product, time).

    Per identity only the new row with the latest ``arrived_at`` (then greatest line_id)
    counts; it replaces every stored row of that identity.  Stored rows of other identities
    stay, repeats included.  Merging the same lines again changes nothing.
    """
    keyed = new_lines.filter(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()
                             & F.col("unixReviewTime").isNotNull())
    latest = (keyed.groupBy(F.col("reviewerID").alias("user_id"), F.col("asin").alias("product_id"),
                            F.col("unixReviewTime").alias("review_epoch"))
              .agg(F.max(F.struct("arrived_at", "line_id", "overall", "reviewText", "vote")).alias("n")))
    incoming = latest.select(
        "user_id", "product_id", "review_epoch", F.col("n.overall").alias("rating"),
        T.clean_review_text(F.col("n.reviewText")).alias("review_text"),
        T.parse_votes(F.col("n.vote")).alias("helpful_votes"), F.lit("lines").alias("source"))
    kept = (target.join(latest.select("user_id", "product_id", "review_epoch"),
                        ["user_id", "product_id", "review_epoch"], "left_anti")
            .select("user_id", "product_id", "review_epoch", "rating", "review_text", "helpful_votes",
                    F.lit("records").alias("source")))
    return kept.unionByName(incoming).select(*MERGED_REVIEW_COLUMNS)


def with_review_month(reviews: DataFrame) -> DataFrame:
    """Adds ``review_month`` = 'YYYY-MM' of the review date (null stays null)."""
    return reviews.withColumn("review_month", F.date_format("review_date", "yyyy-MM"))
