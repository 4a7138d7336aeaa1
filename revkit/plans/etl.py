"""ETL jobs: stored reviews, products and users tables, merges and the month-partitioned table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revkit.operators import curate
from revkit.operators import merge as M
from revkit.plans import inputs
from revkit.plans.lines import parse_review_lines, write_converted, written_records
from revkit.session import work_path
from revkit.sources import lines as L
from revkit.sources.tables import read_table, write_table


def store_path(spark: SparkSession, base_dir: str) -> str:
    """The default table store for outputs derived from ``base_dir``."""
    return work_path(spark, "store-" + hashlib.sha1(base_dir.encode()).hexdigest()[:12])


def store_curated(raw_reviews: DataFrame, raw_products: DataFrame, store: str) -> DataFrame:
    """Curate raw reviews and listings and store ``reviews``, ``products`` and ``users``.

    Each table is replaced as a whole (see ``write_table``), so reruns are idempotent.  Returns
    (table, n_rows) read back from the stored tables.
    """
    spark = raw_reviews.sparkSession
    tables = {
        "reviews": curate.curate_reviews(raw_reviews),
        "products": curate.curate_products(raw_products, raw_reviews.select("asin")),
        "users": curate.curate_users(raw_reviews),
    }
    counts = []
    for name, df in tables.items():
        path = write_table(df, store, name)
        counts.append((name, spark.read.schema(df.schema).parquet(path).count()))
    return spark.createDataFrame(counts, "table string, n_rows bigint")


def run_etl(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Curate and store the raw tables of a folder."""
    return store_curated(inputs.raw_reviews(spark, base_dir), inputs.raw_products(spark, base_dir),
                         store or store_path(spark, base_dir))


def etl_from_json_files(spark: SparkSession, reviews: str, products: str, store: str) -> DataFrame:
    """Curate and store raw records from JSON-lines files, plain or compressed.

    ``reviews`` and ``products`` are files, folders or patterns.  A field of another type than
    expected is null, and lines that are no records are left out, as in ``run_etl_from_json``.
    """
    def records(path: str) -> DataFrame:
        lines = spark.read.text(path).select(F.lit(0).alias("line_id"), F.lit("").alias("source_file"), F.lit(None).alias("arrived_at"), F.col("value").alias("line"))
        return L.records(L.classify_lines(lines))

    return store_curated(L.raw_reviews(records(reviews)), L.raw_catalogue(records(products)), store)


def run_etl_from_json(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """From delivered lines to JSON-lines files, and from these files to the three stored tables.

    Returns (table, n_rows) for ``reviews``, ``products``, ``users`` and the ``rejected`` lines,
    which go to a quarantine.  Redelivered lines and empty records stay.
    """
    out = store or store_path(spark, base_dir) + "-json"
    written = {r["output"]: r["n_rows"] for r in write_converted(spark, base_dir, f"{out}/files").collect()}
    counts = store_curated(L.raw_reviews(written_records(spark, f"{out}/files", "review")),
                           L.raw_catalogue(written_records(spark, f"{out}/files", "catalogue")), out)
    return counts.unionByName(spark.createDataFrame([("rejected", written["quarantine"])], counts.schema))


def upsert_catalog_updates(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Apply the change feed to the catalogue and store the result as ``products_merged``."""
    products = inputs.raw_products(spark, base_dir, ["asin", "title", "brand", "main_cat", "price", "also_buy"])
    updates = read_table(spark, base_dir, "catalog_updates")
    merged = M.upsert_catalogue(products, updates)
    return spark.read.schema(merged.schema).parquet(write_table(merged, store or store_path(spark, base_dir), "products_merged"))


def merge_new_reviews(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge delivered reviews into the curated ones and store the result as ``reviews_merged``."""
    target = inputs.reviews(spark, base_dir).select("user_id", "product_id", "review_epoch", "rating",
                                                     "review_text", "helpful_votes")
    merged = M.merge_reviews(target, parse_review_lines(spark, base_dir))
    return spark.read.schema(merged.schema).parquet(write_table(merged, store or store_path(spark, base_dir), "reviews_merged"))


REVIEWS_BY_MONTH_SCHEMA = ("user_id string, product_id string, rating double, review_text string, "
                           "helpful_votes int, review_epoch bigint, review_date date, summary string, "
                           "verified boolean, style struct<format:string,color:string,size:string>, "
                           "image array<string>, review_month string")


def write_reviews_by_month(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Store curated reviews partitioned by review month; (review_month, n_rows) per partition.

    Readers filtering on ``review_month`` read only those partition folders.  The table is
    replaced on every run.
    """
    reviews = M.with_review_month(inputs.reviews(spark, base_dir))
    path = write_table(reviews, store or store_path(spark, base_dir), "reviews_by_month", partition_by=["review_month"])
    stored = spark.read.schema(REVIEWS_BY_MONTH_SCHEMA).parquet(path)
    return stored.groupBy("review_month").agg(F.count(F.lit(1)).alias("n_rows"))
