"""Structured Streaming jobs over delivered review lines.

Layout under one output folder:

* ``reviews/``     -- typed review rows, one per distinct line text (exactly-once file sink)
* ``quarantine/``  -- lines that are not records, with the reason (exactly-once file sink)
* ``scores/``      -- sentiment scores of ingested reviews (exactly-once file sink)
* ``arrivals/``    -- per distinct line text, when and under which id it first arrived
* ``streaks/changes/batch=<id>/`` -- alerts of the products that each micro-batch touched
* ``<name>/changes/batch=<id>/`` -- running aggregates, rows changed by each micro-batch
* ``_checkpoints/<name>/`` -- progress and state of every query

Ingest writes each line text once, however often it is delivered.  Copies differ only in their
id and arrival time, so the earliest of these is kept beside the rows as a running minimum and
joined to them on reading (``ingested``); an earlier copy may thus be delivered later.  Running aggregates run in update mode;
each micro-batch writes the rows it changed into its own folder, replacing that folder if
the batch is replayed after a failure, so the changelog is exactly-once; reading keeps the
latest row per key.  No watermark is set, so late lines are never dropped; the state grows
with the number of keys and lives in the checkpoint.  Downstream jobs read the ingest sink
as a stream, which Spark does through the sink's own commit log.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revkit.functions import text as TX
from revkit.operators import sentiment as S
from revkit.operators.relational import top_k_per_group
from revkit.session import path_exists, rename_path
from revkit.sources import lines as L

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()), T.StructField("line", T.StringType()),
])

INGESTED_SCHEMA = T.StructType([
    T.StructField("line_hash", T.StringType()), T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()), T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()), T.StructField("reviewerName", T.StringType()),
    T.StructField("reviewText", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("overall", T.DoubleType()), T.StructField("vote", T.StringType()),
    T.StructField("verified", T.BooleanType()), T.StructField("unixReviewTime", T.LongType()),
])


def line_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines arriving as Parquet files in ``source_dir`` (optionally name-filtered)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def parsed_review_lines(lines: DataFrame) -> DataFrame:
    """Typed review rows of every review record line (redeliveries included), with a line hash."""
    classified = L.classify_lines(lines.filter(F.col("source_file").startswith("reviews_")))
    recs = (classified.filter(F.col("record").isNotNull())
            .withColumn("line_hash", F.sha2(F.col("line"), 256)))
    return L.parse_reviews(recs, carry=("line_hash", "line_id", "arrived_at"))


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Per distinct text of a review line: its earliest arrival, then smallest id."""
    earliest = F.min(F.struct(F.col("arrived_at").isNull().alias("undated"), "arrived_at", "line_id")).alias("first")
    return (lines.filter(F.col("source_file").startswith("reviews_"))
            .groupBy(F.sha2(F.col("line"), 256).alias("line_hash")).agg(earliest)
            .select("line_hash", "first.arrived_at", "first.line_id"))


def _checkpoint(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/_checkpoints/{name}"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest, quarantine and first-arrival queries; returns their StreamingQuery handles."""
    out = out_dir.rstrip("/")
    lines = line_stream(spark, source_dir, file_glob, max_files_per_trigger)
    reviews = parsed_review_lines(lines).dropDuplicates(["line_hash"])
    rejected = L.rejected(L.classify_lines(lines))
    q1 = _trigger(reviews.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", _checkpoint(out, "reviews")), available_now).start(f"{out}/reviews")
    q2 = _trigger(rejected.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", _checkpoint(out, "quarantine")), available_now).start(f"{out}/quarantine")
    return q1, q2, start_changelog(first_arrivals(lines), out, "arrivals", available_now)


def with_first_arrivals(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Give rows of ingested lines the id and time under which their text first arrived."""
    first = read_changelog(spark, out_dir, "arrivals", ["line_hash"], "line_hash string, arrived_at timestamp, line_id bigint")
    return rows.drop("arrived_at", "line_id").join(first, "line_hash")


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested reviews, one row per distinct line text, as of its first arrival."""
    rows = spark.read.schema(INGESTED_SCHEMA).parquet(f"{out_dir.rstrip('/')}/reviews")
    return with_first_arrivals(spark, rows, out_dir)


def ingested_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingest sink read as a stream (only committed files, in commit order)."""
    return spark.readStream.schema(INGESTED_SCHEMA).parquet(f"{out_dir.rstrip('/')}/reviews")


def start_changelog(agg: DataFrame, out_dir: str, name: str, available_now: bool = True):
    """Run an update-mode aggregate, writing each micro-batch's changed rows to its own folder.

    A batch is written completely to a staging folder of its attempt and then renamed to
    ``batch=<id>``; a replayed batch whose folder already exists was committed before and
    is skipped, so every batch lands exactly once and nothing is deleted.
    """
    return _start_batches(agg, "update", lambda batch: batch, out_dir, name, available_now)


def _start_batches(stream: DataFrame, mode: str, result: Callable[[DataFrame], DataFrame], out_dir: str, name: str, available_now: bool):
    """Write ``result`` of every micro-batch to a folder of its own, exactly once."""
    target = f"{out_dir.rstrip('/')}/{name}/changes"
    staging = f"{out_dir.rstrip('/')}/{name}/_staging"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        final = f"{target}/batch={batch_id}"
        if path_exists(batch.sparkSession, final):
            return
        attempt = f"{staging}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        result(batch).write.parquet(attempt)
        rename_path(batch.sparkSession, attempt, final)

    writer = (stream.writeStream.outputMode(mode).foreachBatch(write_batch)
              .option("checkpointLocation", _checkpoint(out_dir, name)))
    return _trigger(writer, available_now).start()


def read_changelog(spark: SparkSession, out_dir: str, name: str, keys: list[str], schema: str) -> DataFrame:
    """Current result of a changelog: per key, the row written by the latest micro-batch."""
    path = f"{out_dir.rstrip('/')}/{name}/changes"
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    changes = spark.read.parquet(path)
    values = [c for c in empty.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*empty.columns)


def dedupe_by_identity(parsed: DataFrame) -> DataFrame:
    """First arrival and number of lines per (reviewerID, asin, unixReviewTime)."""
    keyed = parsed.filter(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()
                          & F.col("unixReviewTime").isNotNull())
    agg = keyed.groupBy("reviewerID", "asin", "unixReviewTime").agg(
        F.min(F.struct("arrived_at", "line_id", "overall")).alias("f"), F.count(F.lit(1)).alias("copies"))
    return agg.select("reviewerID", "asin", "unixReviewTime", F.col("f.line_id").alias("line_id"),
                      F.col("f.arrived_at").alias("arrived_at"), F.col("f.overall").alias("overall"), "copies")


LATE_AFTER_SECONDS = 3 * 86400


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """Per UTC arrival day: lines, lines later than three days after their review, worst lateness."""
    timed = parsed.filter(F.col("unixReviewTime").isNotNull()).withColumn(
        "lateness", F.unix_timestamp("arrived_at") - F.col("unixReviewTime"))
    return timed.groupBy(TX.utc_date(F.col("arrived_at")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("lateness") > LATE_AFTER_SECONDS).alias("n_late"),
        (F.max("lateness") / 86400.0).alias("max_lateness_days"))


def daily_product_ratings(ingested: DataFrame) -> DataFrame:
    """Per product and UTC review day: count and mean rating, late reviews included."""
    rated = ingested.filter(F.col("asin").isNotNull() & F.col("overall").isNotNull()
                            & F.col("unixReviewTime").isNotNull())
    return rated.groupBy("asin", TX.epoch_to_date(F.col("unixReviewTime")).alias("review_date")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("avg_rating"))


def brand_review_counts(ingested: DataFrame, products: DataFrame) -> DataFrame:
    """Running review counts and mean ratings per brand (stream joined to the catalogue)."""
    listings = products.select(F.col("product_id").alias("asin"), "brand") \
        .filter(F.col("brand").isNotNull() & (F.col("brand") != ""))
    return ingested.join(listings, "asin").groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("avg_rating"))


def scored_reviews(ingested: DataFrame, model: PipelineModel) -> DataFrame:
    """Sentiment scores of ingested reviews with a cleaned text longer than five characters."""
    texts = ingested.withColumn("review_text", TX.clean_review_text(F.col("reviewText"))) \
        .filter(F.length("review_text") > 5)
    with_tokens = S.tokens_of(texts.withColumn("text_cleaned", TX.letters_only(F.col("review_text"), "space")))
    scored = model.transform(with_tokens)
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select("line_hash", "asin", "overall", p.alias("probability"),
                         F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def start_scoring(ingested: DataFrame, model: PipelineModel, out_dir: str, available_now: bool = True):
    writer = (scored_reviews(ingested, model).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", _checkpoint(out_dir, "scores")))
    return _trigger(writer, available_now).start(f"{out_dir.rstrip('/')}/scores")


def negative_streaks(ingested: DataFrame, length: int = 3, below: float = 3.0) -> DataFrame:
    """(line_id, asin, started_at, alert_at) for every run of at least ``length`` negative reviews of a product.

    A product's rated reviews follow each other by arrival time, then id, and one that is not
    negative ends a run.  Runs are told apart by how many such reviews came before.  These are
    counted within each day and over the days, so a product with very many reviews is spread over
    tasks, and of every run only the first ``length`` reviews are shuffled.
    """
    day = F.coalesce(F.to_date("arrived_at"), F.lit("0001-01-01").cast("date"))
    rated = (ingested.filter(F.col("asin").isNotNull() & F.col("overall").isNotNull())
             .select("asin", "line_id", "arrived_at", day.alias("day"), (F.col("overall") < below).alias("negative")))
    ended = F.when(~F.col("negative"), 1).otherwise(0)
    days = rated.groupBy("asin", "day").agg(F.sum(ended).alias("ended"))
    earlier = F.sum("ended").over(Window.partitionBy("asin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    before = days.select("asin", "day", F.coalesce(earlier, F.lit(0)).alias("before"))
    today = F.sum(ended).over(Window.partitionBy("asin", "day").orderBy("arrived_at", "line_id").rowsBetween(Window.unboundedPreceding, 0))
    runs = (rated.withColumn("today", today).filter("negative").join(before, ["asin", "day"])
            .select("asin", "line_id", "arrived_at", (F.col("before") + F.col("today")).alias("run")))
    first = top_k_per_group(runs, ["asin", "run"], [F.asc("arrived_at"), F.asc("line_id")], length)
    return (first.groupBy("asin", "run").agg(
        F.max(F.when(F.col("position") == length, F.col("line_id"))).alias("line_id"), F.min("arrived_at").alias("started_at"),
        F.max(F.when(F.col("position") == length, F.col("arrived_at"))).alias("alert_at"))
        .filter("line_id IS NOT NULL").select("line_id", "asin", "started_at", "alert_at"))


def start_streak_alerts(spark: SparkSession, out_dir: str, available_now: bool = True):
    """Keep the alerts of negative streaks up to date with the ingest in ``out_dir``.

    Lines may be delivered in any order, and one that arrived earlier can join or part streaks.  A
    micro-batch therefore judges the products that it touches anew, and its alerts replace theirs.
    A product left without an alert gets one row of nulls.
    """
    out = out_dir.rstrip("/")
    moved = (spark.readStream.schema("line_hash string, arrived_at timestamp, line_id bigint")
             .option("recursiveFileLookup", True).parquet(f"{out}/arrivals/changes"))

    def alerts(batch: DataFrame) -> DataFrame:
        reviews = ingested(batch.sparkSession, out).select("line_hash", "asin", "overall", "arrived_at", "line_id")
        touched = reviews.join(batch.distinct(), "line_hash", "left_semi").select("asin").filter("asin IS NOT NULL").distinct()
        found = negative_streaks(reviews.join(touched, "asin", "left_semi"))
        return touched.join(found, "asin", "left")

    changed = ingested_stream(spark, out).select("line_hash").unionByName(moved.select("line_hash"))
    return _start_batches(changed, "append", alerts, out, "streaks", available_now)


def streak_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The present alerts: for every product those of the last micro-batch that touched it."""
    path = f"{out_dir.rstrip('/')}/streaks/changes"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "line_id bigint, asin string, started_at timestamp, alert_at timestamp")
    changes = spark.read.parquet(path)
    last = changes.groupBy("asin").agg(F.max("batch").alias("batch"))
    return (changes.join(last, ["asin", "batch"], "left_semi").filter("line_id IS NOT NULL")
            .select("line_id", "asin", "started_at", "alert_at"))
