"""Curation and dashboard jobs: curated tables, KPI reports and data-quality checks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revkit.functions import text as T
from revkit.operators import curate, kpis, quality
from revkit.plans import etl, inputs
from revkit.session import work_path
from revkit.sources.tables import export_csv, read_csv_report


def sample_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5% review sample (seed 42), chosen by key so any layout gives the same rows."""
    return curate.sample_rows(inputs.raw_reviews(spark, base_dir), 0.05, 42)


def curate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.reviews(spark, base_dir)


def curate_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate.curate_users(inputs.raw_reviews(spark, base_dir, ["reviewerID", "reviewerName"]))


def curate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.products(spark, base_dir)


def enrich_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.enriched(spark, base_dir).select(
        "user_id", "product_id", "rating", "helpful_votes", "brand", "main_cat", "price")


def top_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_brands(inputs.enriched(spark, base_dir))


def category_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.category_issues(inputs.enriched(spark, base_dir))


def top_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_reviewers(inputs.reviews(spark, base_dir))


def most_reviewed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.most_reviewed_products(inputs.complete_reviews(spark, base_dir))


def product_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.product_rating_summary(inputs.reviews(spark, base_dir))


def review_volume_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.review_volume_by_month(inputs.reviews(spark, base_dir))


def brand_category_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.brand_category_ratings(inputs.enriched(spark, base_dir))


def rating_distribution_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.rating_distribution_by_category(inputs.enriched(spark, base_dir))


def brand_yearly_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.brand_yearly_ratings(inputs.enriched(spark, base_dir))


def top_reviewers_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_reviewers_by_brand(inputs.enriched(spark, base_dir))


def orphan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.orphan_reviews(inputs.raw_reviews(spark, base_dir, ["asin", "reviewerID"]),
                               inputs.raw_products(spark, base_dir, ["asin"]))


def reviewer_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.reviewer_name_conflicts(inputs.raw_reviews(spark, base_dir, ["reviewerID", "reviewerName"]))


def dedupe_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.dedupe_reviews(inputs.raw_reviews(spark, base_dir))


def verified_rating_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do verified purchases rate differently?  Per category, verified vs unverified ratings."""
    reviews = inputs.reviews(spark, base_dir).select("product_id", "rating", "verified")
    listings = curate.catalogue_view(inputs.catalogue(spark, base_dir)).select("product_id", "main_cat")
    return kpis.verified_rating_gap(reviews.join(listings, "product_id"))


def helpful_share_by_brand_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which brands' reviews readers find helpful, year by year."""
    return kpis.helpful_share_by_brand_year(inputs.enriched(spark, base_dir))


def review_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewers' bursts of activity (possible review campaigns)."""
    return kpis.review_bursts(inputs.reviews(spark, base_dir).select("user_id", "review_date"))


def review_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.review_quality_report(inputs.raw_reviews(spark, base_dir))


def catalog_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.catalog_quality_report(inputs.raw_products(spark, base_dir))


def similar_item_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.similar_item_links(inputs.raw_products(spark, base_dir, ["asin", "similar_item"]))


def dashboard_reports(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three dashboard reports under their folder names."""
    reviews = inputs.reviews(spark, base_dir)
    enriched = inputs.enriched(spark, base_dir)
    return {
        "top_brands": kpis.top_brands(enriched),
        "category_issues": kpis.category_issues(enriched),
        "top_users": kpis.top_reviewers(reviews),
    }


def write_reports(reports: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each report as one CSV file with a header into ``out_dir/<report>``; reads them back.

    Reports are bounded top-k lists, so one output file each is cheap.
    """
    written = {}
    for name, df in reports.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        export_csv(df, path)
        written[name] = read_csv_report(df.sparkSession, path, df.schema)
    return written


def write_dashboard(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the reports (see ``write_reports``); (report, n_rows) of what was written."""
    rows = [(name, df.count()) for name, df in write_reports(dashboard_reports(spark, base_dir), out_dir).items()]
    return spark.createDataFrame(rows, "report string, n_rows bigint")


def _folder(spark: SparkSession, kind: str, base_dir: str) -> str:
    return work_path(spark, f"{kind}-" + hashlib.sha1(base_dir.encode()).hexdigest()[:12])


def run_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard entry point: replaces the reports of ``base_dir`` in the working folder."""
    return write_dashboard(spark, base_dir, _folder(spark, "dashboard", base_dir))


def refresh_dashboard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge new deliveries into the stored tables and publish the reports of the merged data.

    Stores ``reviews_merged`` and ``products_merged`` and writes the three reports as CSV files
    under ``out_dir``.  Each step replaces what an earlier run left, so a run stopped half-way is
    simply repeated.  Returns the rows of all reports in one shape.
    """
    out = (out_dir or _folder(spark, "refreshed-dashboard", base_dir)).rstrip("/")
    reviews = etl.merge_new_reviews(spark, base_dir, f"{out}/tables")
    listings = etl.upsert_catalog_updates(spark, base_dir, f"{out}/tables").select(
        F.col("asin").alias("product_id"), "brand", T.clean_category(F.col("main_cat")).alias("main_cat"), T.parse_price(F.col("price")).alias("price"))
    enriched = reviews.select("product_id", "rating").join(listings, "product_id")
    reports = write_reports({"top_brands": kpis.top_brands(enriched), "category_issues": kpis.category_issues(enriched),
                             "top_users": kpis.top_reviewers(reviews)}, f"{out}/reports")
    columns = {"top_brands": ("brand", "sales_volume", "avg_rating", "estimated_revenue"),
               "category_issues": ("main_cat", "total_reviews", "avg_rating", "negative_ratio"),
               "top_users": ("user_id", "reviews_count", "avg_score", "total_helpful_votes")}
    rows = [reports[report].select(F.lit(report).alias("report"), "position", F.col(name).alias("name"), F.col(n).alias("n_reviews"),
                                   F.col(rating).alias("avg_rating"), F.col(measure).cast("double").alias("measure"))
            for report, (name, n, rating, measure) in columns.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
