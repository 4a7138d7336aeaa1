"""Data-quality reports over the raw tables and link extraction from catalogue fragments.

Each report runs its row-level checks as conditional counts in one aggregate (one scan,
partial aggregation per task) and unpivots the counts into (check, n_rows) rows.  The
repeated-row count needs a grouping by the full row and runs as a second aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revkit.functions.text import PRODUCT_ID, epoch_to_date

WS = "[ \\t\\n\\x0B\\f\\r]"
GROUPED_VOTES = "^[0-9]{1,3}(,[0-9]{3})+$"
PLAIN_VOTES = "^[0-9]+$"
PLAIN_PRICE = "^\\$?[0-9]+(\\.[0-9]+)?$"
HTML_IN_TEXT = "(?s)<.*>|&[A-Za-z]+;"


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def _unpivot(counts: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as (check, n_rows)")


def _repeats_beyond_first(df: DataFrame, by: list[str], name: str) -> DataFrame:
    return (df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias(name)))


def review_quality_report(raw_reviews: DataFrame) -> DataFrame:
    """Nine checks on raw reviews: (check, number of failing rows); zero rows still reported."""
    overall = F.col("overall")
    epoch = F.col("unixReviewTime")
    text = F.col("reviewText")
    vote = F.col("vote")
    written = F.to_date(F.try_to_timestamp(F.col("reviewTime"), F.lit("MM d, yyyy")))
    stamped = epoch_to_date(epoch)
    checks = raw_reviews.agg(
        F.count_if(overall.isNull() | F.isnan(overall)).alias("null_rating"),
        F.count_if(overall.isNotNull() & ~F.isnan(overall) & ~overall.between(1.0, 5.0)).alias("rating_out_of_range"),
        F.count_if(epoch.isNull()).alias("null_time"),
        F.count_if(epoch.isNotNull() & F.col("reviewTime").isNotNull()
                   & (written.isNull() | (written != stamped))).alias("time_date_mismatch"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(text.isNotNull() & (_trim_ws(text) == "")).alias("blank_text"),
        F.count_if(text.rlike(HTML_IN_TEXT)).alias("html_in_text"),
        F.count_if(vote.isNotNull() & ~vote.rlike(PLAIN_VOTES) & ~vote.rlike(GROUPED_VOTES)).alias("bad_vote"),
    )
    repeats = _repeats_beyond_first(raw_reviews, raw_reviews.columns, "repeated_row")
    names = ["null_rating", "rating_out_of_range", "null_time", "time_date_mismatch", "null_text",
             "blank_text", "html_in_text", "bad_vote"]
    return _unpivot(checks, names).unionByName(_unpivot(repeats, ["repeated_row"]))


def catalog_quality_report(raw_products: DataFrame) -> DataFrame:
    """Ten checks on raw catalogue rows: (check, number of failing rows)."""
    brand = F.col("brand")
    price = F.col("price")
    also_buy = F.col("also_buy")
    checks = raw_products.agg(
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(brand.isNull() | (_trim_ws(brand) == "")).alias("blank_brand"),
        F.count_if(brand.isNotNull() & (brand != _trim_ws(brand))).alias("padded_brand"),
        F.count_if(price.isNull() | (price == "")).alias("null_price"),
        F.count_if(price.isNotNull() & (price != "") & ~price.rlike(PLAIN_PRICE)).alias("unreadable_price"),
        F.count_if(F.col("main_cat").contains("<")).alias("html_main_cat"),
        F.count_if(F.coalesce(F.array_contains(also_buy, F.col("asin")), F.lit(False))).alias("self_also_buy"),
        F.count_if(F.size(also_buy) > F.size(F.array_distinct(also_buy))).alias("repeated_also_buy"),
        F.count_if(also_buy.isNull() | (F.size(also_buy) == 0)).alias("empty_also_buy"),
    )
    repeats = _repeats_beyond_first(raw_products.select("asin"), ["asin"], "repeated_asin")
    names = ["null_title", "blank_brand", "padded_brand", "null_price", "unreadable_price",
             "html_main_cat", "self_also_buy", "repeated_also_buy", "empty_also_buy"]
    return _unpivot(repeats, ["repeated_asin"]).unionByName(_unpivot(checks, names))


def similar_item_links(raw_products: DataFrame) -> DataFrame:
    """Product keys mentioned in similar-item fragments, one row per match, flagged if listed."""
    links = raw_products.select(
        "asin", F.posexplode(F.regexp_extract_all(F.col("similar_item"), F.lit(PRODUCT_ID), 0)))
    listed = raw_products.select(F.col("asin").alias("similar_asin")).distinct() \
        .withColumn("in_catalog", F.lit(True))
    return (links.select("asin", (F.col("pos") + 1).cast("int").alias("position"), F.col("col").alias("similar_asin"))
            .join(listed, "similar_asin", "left")
            .select("asin", "position", "similar_asin", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))
