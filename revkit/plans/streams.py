"""Streaming jobs over the delivered review lines of a data folder.

Each job runs its queries with an available-now trigger: it processes every line present,
commits, and stops.  Run again, it resumes from its checkpoint and processes only lines
that arrived since, so the stored results are never counted twice.  Results are read back
from the sinks.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from revkit.plans import inputs
from revkit.plans.sentiment import sentiment_model
from revkit.session import is_folder, work_path
from revkit.sources.tables import write_table
from revkit.streaming import reviews as R


def stream_dir(spark: SparkSession, base_dir: str) -> str:
    return work_path(spark, "review-streams-" + hashlib.sha1(base_dir.encode()).hexdigest()[:12])


def _source(spark: SparkSession, base_dir: str) -> tuple[str, str | None]:
    """The folder to watch and a file-name filter: a single-file table is watched in its folder."""
    path = f"{base_dir.rstrip('/')}/review_lines.parquet"
    if is_folder(spark, path):
        return path, None
    return base_dir, "review_lines.parquet"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    source, glob = _source(spark, base_dir)
    return R.line_stream(spark, source, glob)


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def ingest(spark: SparkSession, base_dir: str) -> str:
    """Run (or resume) the ingest queries; returns the output folder."""
    out = stream_dir(spark, base_dir)
    source, glob = _source(spark, base_dir)
    _await(*R.start_ingest(spark, source, out, glob))
    return out


def stream_ingest_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    out = ingest(spark, base_dir)
    return R.ingested(spark, out).select(
        "line_id", "arrived_at", "reviewerID", "asin", "overall", "unixReviewTime", "reviewText")


def stream_dedupe_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    out = stream_dir(spark, base_dir)
    _await(R.start_changelog(R.dedupe_by_identity(R.parsed_review_lines(_lines(spark, base_dir))), out, "dedupe"))
    return R.read_changelog(spark, out, "dedupe", ["reviewerID", "asin", "unixReviewTime"],
                            "reviewerID string, asin string, unixReviewTime bigint, line_id bigint, "
                            "arrived_at timestamp, overall double, copies bigint")


def stream_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    out = stream_dir(spark, base_dir)
    _await(R.start_changelog(R.late_arrivals(R.parsed_review_lines(_lines(spark, base_dir))), out, "late_arrivals"))
    return R.read_changelog(spark, out, "late_arrivals", ["arrival_date"],
                            "arrival_date date, n_lines bigint, n_late bigint, max_lateness_days double")


def stream_daily_product_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    out = ingest(spark, base_dir)
    _await(R.start_changelog(R.daily_product_ratings(R.ingested_stream(spark, out)), out, "daily_product_ratings"))
    return R.read_changelog(spark, out, "daily_product_ratings", ["asin", "review_date"],
                            "asin string, review_date date, n_reviews bigint, avg_rating double")


def stream_brand_review_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = ingest(spark, base_dir)
    # Stored once, so that micro-batches do not curate the catalogue again.
    brands = write_table(inputs.products(spark, base_dir).select("product_id", "brand"), out, "brands")
    products = spark.read.schema("product_id string, brand string").parquet(brands)
    _await(R.start_changelog(R.brand_review_counts(R.ingested_stream(spark, out), products), out, "brand_counts"))
    return R.read_changelog(spark, out, "brand_counts", ["brand"], "brand string, n_reviews bigint, avg_rating double")


def stream_score_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score ingested reviews with the saved classifier (loaded once; the stream never trains)."""
    model = sentiment_model(spark, base_dir)
    out = ingest(spark, base_dir)
    _await(R.start_scoring(R.ingested_stream(spark, out), model, out))
    scores = spark.read.parquet(f"{out}/scores")
    return R.with_first_arrivals(spark, scores, out).select("line_id", "asin", "overall", "probability", "prediction")


def stream_negative_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert for every run of three or more negative reviews of a product, in order of arrival."""
    out = ingest(spark, base_dir)
    _await(R.start_streak_alerts(spark, out))
    return R.streak_alerts(spark, out)
