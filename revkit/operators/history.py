"""Version history of the catalogue, and reports that use the version valid at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revkit.functions import text as T
from revkit.operators.relational import exact, round_half_up

VERSION_COLUMNS = ["asin", "title", "brand", "main_cat", "price", "also_buy", "valid_from", "valid_to"]


def catalogue_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every listing, valid from ``valid_from`` on and until before ``valid_to``.

    Catalogue rows are valid from the beginning (null) to the first change of their product.
    Each upsert starts a version with its own values; a delete only ends what was valid before.
    Of changes of a product at the same moment the one with the greatest ``update_seq`` counts, so
    a redelivered change adds nothing.  Rows without an end are the present catalogue.
    """
    counted = (updates.groupBy("asin", "updated_at")
               .agg(F.max(F.struct("update_seq", "change", "title", "brand", "main_cat", "price", "also_buy")).alias("c"))
               .withColumn("valid_to", F.lead("updated_at").over(Window.partitionBy("asin").orderBy("updated_at"))))
    changed = (counted.filter(F.col("c.change") == "upsert")
               .select("asin", "c.title", "c.brand", "c.main_cat", "c.price", "c.also_buy", F.col("updated_at").alias("valid_from"), "valid_to"))
    first = updates.groupBy("asin").agg(F.min("updated_at").alias("valid_to"))
    listed = products.withColumn("valid_from", F.lit(None).cast("timestamp")).join(first, "asin", "left")
    return listed.select(*VERSION_COLUMNS).unionByName(changed)


def monthly_brand_revenue(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Sales and revenue per brand and UTC month, each review being one sale at the price of its time.

    A review sells every version of its product that was valid when it was written.  Reviews are
    counted per product and moment before they meet the versions: review times are whole days, so
    even a product with a third of all reviews brings one row per day to the join.
    """
    moments = (reviews.filter(F.col("review_epoch").isNotNull())
               .groupBy("product_id", "review_epoch").agg(F.count(F.lit(1)).alias("sales"))
               .withColumn("at", F.timestamp_seconds("review_epoch")))
    versions = (history.filter(F.col("brand") != "")
                .select("asin", "brand", exact(T.parse_price(F.col("price"))).alias("price"), "valid_from", "valid_to"))
    valid = ((F.col("product_id") == F.col("asin"))
             & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("at")))
             & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    return (moments.join(versions, valid)
            .groupBy("brand", F.trunc(F.to_date("at"), "month").alias("month"))
            .agg(F.sum("sales").alias("sales_volume"), round_half_up(F.sum(F.col("price") * F.col("sales")), 2).alias("estimated_revenue")))
