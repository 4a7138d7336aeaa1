"""Streaming jobs against batch computations of the same rules, including a resumed run."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revkit.plans import lines, streams
from revkit.streaming import reviews as R


def _batch_first_arrivals(spark, base_dir):
    recs = lines.classified_lines(spark, base_dir).filter(
        F.col("record").isNotNull() & F.col("source_file").startswith("reviews_"))
    w = Window.partitionBy("line").orderBy("arrived_at", "line_id")
    first = recs.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")
    return {r["line_id"] for r in first.collect()}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_keeps_first_arrival_of_each_text(spark, sf001):
    got = streams.stream_ingest_review_lines(spark, sf001)
    assert {r["line_id"] for r in got.collect()} == _batch_first_arrivals(spark, sf001)
    parsed = lines.parse_review_lines(spark, sf001)
    expected = parsed.join(got.select("line_id"), "line_id", "left_semi").select(*got.columns)
    assert _rows(got) == _rows(expected)


def test_dedupe_and_late_arrivals_match_batch(spark, sf001):
    parsed = lines.parse_review_lines(spark, sf001)
    dedupe = R.dedupe_by_identity(parsed.withColumn("line_hash", F.lit("")))
    assert _rows(streams.stream_dedupe_review_lines(spark, sf001)) == _rows(dedupe)
    late = R.late_arrivals(parsed)
    assert _rows(streams.stream_late_arrivals(spark, sf001)) == _rows(late)


def test_aggregates_over_ingested_rows(spark, sf001):
    from revkit.plans import inputs
    ingested = spark.read.parquet(f"{streams.ingest(spark, sf001)}/reviews")
    assert _rows(streams.stream_daily_product_ratings(spark, sf001)) == _rows(R.daily_product_ratings(ingested))
    brands = R.brand_review_counts(ingested, inputs.products(spark, sf001))
    assert _rows(streams.stream_brand_review_counts(spark, sf001)) == _rows(brands)


def test_scores_use_saved_model(spark, sf001):
    got = streams.stream_score_review_lines(spark, sf001).collect()
    assert got and all(0.0 <= r["probability"] <= 1.0 for r in got)
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in got)
    assert len({r["line_id"] for r in got}) == len(got)


@pytest.fixture()
def chunked_source(spark, sf001, tmp_path):
    """The delivered lines cut by arrival time into three files, written one at a time."""
    lines_df = spark.read.parquet(f"{sf001}/review_lines.parquet")
    ordered = lines_df.withColumn("chunk", F.ntile(3).over(Window.orderBy("arrived_at", "line_id"))).cache()
    src = tmp_path / "incoming"
    src.mkdir()

    def deliver(i):
        part = ordered.filter(F.col("chunk") == i).drop("chunk").coalesce(1)
        staging = str(tmp_path / f"staging{i}")
        part.write.parquet(staging)
        name = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.rename(os.path.join(staging, name), str(src / f"lines-{i}.parquet"))
    return str(src), deliver


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 1, 2)])
def test_resume_after_stop_gives_batch_result(spark, sf001, tmp_path, chunked_source, order):
    """Also when copies that arrived earlier are delivered in a later run."""
    src, deliver = chunked_source
    out = str(tmp_path / "out")

    def run():
        for q in R.start_ingest(spark, src, out):
            q.awaitTermination()
        return R.ingested(spark, out)

    deliver(order[0])
    first_run = run().count()
    deliver(order[1])
    deliver(order[2])
    got = run()
    assert got.count() > first_run
    assert {r["line_id"] for r in got.collect()} == _batch_first_arrivals(spark, sf001)
    assert run().count() == got.count()


def _streaks(reviews, length=3):
    """Every third review of an unbroken run of negative ones, found by walking through each product's reviews."""
    alerts, runs = set(), {}
    for r in sorted(reviews, key=lambda r: (r["arrived_at"], r["line_id"])):
        if r["asin"] is None or r["overall"] is None:
            continue
        run = runs.setdefault(r["asin"], [])
        if r["overall"] >= 3:
            run.clear()
            continue
        run.append(r["arrived_at"])
        if len(run) == length:
            alerts.add((r["line_id"], r["asin"], run[0], r["arrived_at"]))
    return alerts


def test_streaks_of_made_up_reviews(spark):
    """Ratings from a fixed pattern over several days, with ties in arrival time and missing ratings."""
    start = datetime.datetime(2020, 1, 1)
    rows = [(i, f"p{i % 3}", start + datetime.timedelta(hours=5 * (i // 2)), [1.0, 2.0, None, 2.5, 5.0, 1.0, 1.0, 3.0][(i * i // 7) % 8])
            for i in range(400)]
    reviews = spark.createDataFrame(rows, "line_id bigint, asin string, arrived_at timestamp, overall double")
    want = _streaks(reviews.collect())
    assert len(want) > 10 and {tuple(r) for r in R.negative_streaks(reviews).collect()} == want


def test_streak_alerts_follow_late_deliveries(spark, tmp_path, chunked_source):
    src, deliver = chunked_source
    out = str(tmp_path / "out")
    for part in (3, 1, 2):
        deliver(part)
        for q in R.start_ingest(spark, src, out):
            q.awaitTermination()
        R.start_streak_alerts(spark, out).awaitTermination()
        found = [tuple(r) for r in R.streak_alerts(spark, out).collect()]
        assert len(found) == len(set(found)) and set(found) == _streaks(R.ingested(spark, out).collect())
    assert found
