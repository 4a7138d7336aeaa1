"""Brand, category, product and reviewer KPIs over curated and enriched reviews.

All aggregates here are plain ``groupBy().agg()``: Spark runs a partial aggregate in every
map task before the shuffle, so a product or reviewer holding a large share of the rows
ships one partial row per task, not its rows.  Money and ratings are summed as decimals and
rounded half up, as the reports require exact figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revkit.operators.relational import exact, round_half_up, top_k, top_k_per_group, with_global_position


def _non_blank_brand(df: DataFrame) -> DataFrame:
    return df.filter(F.col("brand").isNotNull() & (F.col("brand") != ""))


def top_brands(enriched: DataFrame, k: int = 50) -> DataFrame:
    """Brands by estimated revenue: each review is one sale at the listed price."""
    agg = (_non_blank_brand(enriched).groupBy("brand").agg(
        F.count(F.lit(1)).alias("sales_volume"),
        F.avg(exact(F.col("price"))).alias("avg_price"),
        F.sum(exact(F.col("price"))).alias("estimated_revenue"),
        F.avg(exact(F.col("rating"))).alias("avg_rating"),
    ).select(
        "brand", "sales_volume",
        round_half_up(F.col("avg_price"), 2).alias("avg_price"),
        round_half_up(F.col("estimated_revenue"), 2).alias("estimated_revenue"),
        round_half_up(F.col("avg_rating"), 2).alias("avg_rating"),
    ))
    out = top_k(agg, [F.desc_nulls_last("estimated_revenue"), F.asc("brand")], k)
    return out.select("position", "brand", "sales_volume", "avg_price", "estimated_revenue", "avg_rating")


def category_issues(enriched: DataFrame, more_than: int = 100) -> DataFrame:
    """Categories by share of ratings below 3, among those with more than ``more_than`` ratings."""
    agg = (enriched.groupBy("main_cat").agg(
        F.count("rating").alias("total_reviews"),
        F.avg(exact(F.col("rating"))).alias("avg_rating"),
        F.count_if(F.col("rating") < 3).alias("n_negative"),
    ).filter(F.col("total_reviews") > more_than).select(
        "main_cat", "total_reviews",
        round_half_up(F.col("avg_rating"), 2).alias("avg_rating"),
        round_half_up(F.col("n_negative").cast("decimal(38,0)") / F.col("total_reviews").cast("decimal(38,0)"), 4)
        .alias("negative_ratio"),
    ))
    out = with_global_position(agg, [F.desc("negative_ratio"), F.asc_nulls_first("main_cat")])
    return out.select("position", "main_cat", "total_reviews", "avg_rating", "negative_ratio")


def top_reviewers(reviews: DataFrame, k: int = 100) -> DataFrame:
    """Reviewers by total helpful votes over unjoined reviews, repeats included."""
    agg = reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews_count"),
        F.sum("helpful_votes").cast("bigint").alias("total_helpful_votes"),
        round_half_up(F.avg(exact(F.col("rating"))), 2).alias("avg_score"),
    )
    out = top_k(agg, [F.desc("total_helpful_votes"), F.asc("user_id")], k)
    return out.select("position", "user_id", "reviews_count", "total_helpful_votes", "avg_score")


def complete_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a product, a text and a rating (NaN counts as missing)."""
    return reviews.filter(F.col("product_id").isNotNull() & F.col("review_text").isNotNull()
                          & F.col("rating").isNotNull() & ~F.isnan("rating"))


def most_reviewed_products(complete: DataFrame, k: int = 3) -> DataFrame:
    """Products with the most reviews among complete reviews (see ``complete_reviews``)."""
    agg = complete.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    return top_k(agg, [F.desc("n_reviews"), F.asc("product_id")], k).select("position", "product_id", "n_reviews")


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per product: volume, ratings, distinct reviewers, votes and review date range.

    The distinct reviewer count is an exact count distinct; Spark expands it into a
    two-level aggregate keyed by (product, user), so a hot product is still split across
    map tasks before the final count.
    """
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("avg_rating"),
        F.countDistinct("user_id").alias("n_users"),
        F.sum("helpful_votes").cast("bigint").alias("helpful_votes"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )


def review_volume_by_month(reviews: DataFrame) -> DataFrame:
    """Per calendar month: volume, mean rating and share of ratings below 3."""
    return (reviews.filter(F.col("review_date").isNotNull())
            .groupBy(F.trunc("review_date", "month").alias("month")).agg(
                F.count(F.lit(1)).alias("n_reviews"),
                F.avg("rating").alias("avg_rating"),
                F.try_divide(F.count_if(F.col("rating") < 3), F.count("rating")).cast("double").alias("negative_share"),
            ))


def brand_category_ratings(enriched: DataFrame) -> DataFrame:
    """Mean rating and price of each brand in each category it sells in."""
    return _non_blank_brand(enriched).groupBy("brand", "main_cat").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.avg("price").alias("avg_price"),
    )


def rating_distribution_by_category(enriched: DataFrame) -> DataFrame:
    """Reviews per star level and category, one column per star (conditional counts, one pass)."""
    r = F.col("rating")
    stars = [F.count_if(r == float(s)).alias(f"stars_{s}") for s in range(1, 6)]
    other = F.count_if(r.isNull() | F.isnan(r) | ~r.isin(1.0, 2.0, 3.0, 4.0, 5.0)).alias("stars_other")
    return enriched.groupBy("main_cat").agg(*stars, other)


def brand_yearly_ratings(enriched: DataFrame) -> DataFrame:
    """Per brand and calendar year: volume, mean rating and negative share."""
    return (_non_blank_brand(enriched).filter(F.col("review_date").isNotNull())
            .groupBy("brand", F.year("review_date").alias("year")).agg(
                F.count(F.lit(1)).alias("n_reviews"),
                F.avg("rating").alias("avg_rating"),
                F.try_divide(F.count_if(F.col("rating") < 3), F.count("rating")).cast("double").alias("negative_share"),
            ))


def top_reviewers_by_brand(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` reviewers with the most helpful votes within each brand."""
    per_user = _non_blank_brand(enriched).groupBy("brand", "user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("helpful_votes").cast("bigint").alias("votes"),
    )
    out = top_k_per_group(per_user, ["brand"], [F.desc("votes"), F.asc("user_id")], k)
    return out.select("brand", "position", "user_id", "n_reviews", "votes")


def orphan_reviews(raw_reviews: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Reviewed products with no catalogue listing, with review and reviewer counts."""
    listed = raw_products.select("asin").distinct()
    return (raw_reviews.select("asin", "reviewerID")
            .join(listed, "asin", "left_anti")
            .groupBy("asin").agg(F.count(F.lit(1)).alias("n_reviews"),
                                 F.countDistinct("reviewerID").alias("n_reviewers")))


def reviewer_name_conflicts(raw_reviews: DataFrame) -> DataFrame:
    """Reviewers whose non-null display names differ between reviews.

    Names are made distinct per reviewer first (a shuffle of distinct pairs), so a prolific
    reviewer contributes one row per spelling, not per review, before names are collected.
    """
    pairs = (raw_reviews.filter(F.col("reviewerName").isNotNull())
             .select(F.col("reviewerID").alias("user_id"), F.col("reviewerName").alias("name")).distinct())
    return (pairs.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("n_names"),
                                          F.array_sort(F.collect_list("name")).alias("names"))
            .filter(F.col("n_names") >= 2))


def dedupe_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Sets of exactly repeated raw review rows, with how many copies each set has.

    Grouping by every column treats nulls as equal, as required.  Struct and array columns
    are grouped by value.
    """
    cols = raw_reviews.columns
    return (raw_reviews.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("reviewerID", "asin", "unixReviewTime", "overall", "reviewText", "copies"))


def verified_rating_gap(enriched_with_flag: DataFrame) -> DataFrame:
    """Per category: reviews and mean rating of verified and unverified purchases, and the gap.

    ``gap`` = verified mean minus unverified mean (null when either side has no rating).
    Conditional aggregates in one pass; null categories form their own group.
    """
    r = F.col("rating")
    v = F.col("verified")
    return (enriched_with_flag.groupBy("main_cat").agg(
        F.count_if(v).alias("n_verified"), F.count_if(~v).alias("n_unverified"),
        F.avg(F.when(v, r)).alias("avg_rating_verified"), F.avg(F.when(~v, r)).alias("avg_rating_unverified"))
        .withColumn("gap", F.col("avg_rating_verified") - F.col("avg_rating_unverified")))


def helpful_share_by_brand_year(enriched: DataFrame) -> DataFrame:
    """Per brand and UTC year: reviews, reviews with at least one helpful vote, and their share."""
    return (_non_blank_brand(enriched).filter(F.col("review_date").isNotNull())
            .groupBy("brand", F.year("review_date").alias("year")).agg(
                F.count(F.lit(1)).alias("n_reviews"),
                F.count_if(F.col("helpful_votes") > 0).alias("n_helpful"))
            .withColumn("helpful_share", F.col("n_helpful") / F.col("n_reviews")))


def review_bursts(reviews: DataFrame, gap_days: int = 3, min_reviews: int = 5) -> DataFrame:
    """Bursts of reviews by one reviewer: runs of review days at most ``gap_days`` apart
    holding at least ``min_reviews`` reviews (user_id, burst_start, burst_end, n_reviews, n_days).

    Reviews are first counted per (reviewer, day) with partial aggregation, so the
    per-reviewer window that finds the runs holds one row per review day, bounded by the
    calendar, even for an account with a very large share of all reviews.
    """
    daily = (reviews.filter(F.col("user_id").isNotNull() & F.col("review_date").isNotNull())
             .groupBy("user_id", "review_date").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("user_id").orderBy("review_date")
    gap = F.datediff("review_date", F.lag("review_date").over(w))
    runs = (daily.withColumn("starts", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
            .withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy("user_id", "run").agg(
        F.min("review_date").alias("burst_start"), F.max("review_date").alias("burst_end"),
        F.sum("n").alias("n_reviews"), F.count(F.lit(1)).alias("n_days"))
        .filter(F.col("n_reviews") >= min_reviews)
        .select("user_id", "burst_start", "burst_end", "n_reviews", "n_days"))
