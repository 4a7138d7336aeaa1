"""Dashboard CSV reports read back to exactly their query's rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from revkit.operators import kpis
from revkit.plans import dashboard, etl
from revkit.sources.tables import export_csv, read_csv_report
from tests.oracle import normalised


def test_dashboard_reports_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "dash")
    counts = {r["report"]: r["n_rows"] for r in dashboard.write_dashboard(spark, sf001, out).collect()}
    reports = dashboard.dashboard_reports(spark, sf001)
    assert set(counts) == {"top_brands", "category_issues", "top_users"}
    for name, df in reports.items():
        back = read_csv_report(spark, f"{out}/{name}", df.schema)
        assert counts[name] == df.count() == back.count()
        assert normalised(back.collect(), 6) == normalised(df.collect(), 6)


def test_csv_keeps_awkward_text(spark, tmp_path):
    # made-up brand names with a comma, quotes, a newline, an empty string and a null
    rows = [(1, 'Acme, Inc.'), (2, 'The "Best"'), (3, "two\nlines"), (4, ""), (5, None)]
    df = spark.createDataFrame(rows, "position int, brand string")
    path = str(tmp_path / "awkward")
    export_csv(df, path)
    back = sorted(read_csv_report(spark, path, df.schema).collect())
    assert [tuple(r) for r in back] == rows


def test_stored_table_stays_readable_when_a_run_stops(spark, tmp_path, monkeypatch):
    from revkit.sources import tables
    store = str(tmp_path / "store")
    first, second, third = (spark.createDataFrame([(v,)], "v int") for v in (1, 2, 3))

    def rows() -> list[int]:
        return [r["v"] for r in tables.read_stored(spark, store, "t").collect()]

    tables.write_table(first, store, "t")
    with monkeypatch.context() as stop:  # after the files are written, before they become current
        stop.setattr(tables, "set_current", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.write_table(second, store, "t")
    assert rows() == [1]
    broken = third.select(F.raise_error("made to fail").cast("int").alias("v"))
    with pytest.raises(Exception, match="made to fail"):  # while the files are written
        tables.write_table(broken, store, "t")
    assert rows() == [1]
    before = tables.read_stored(spark, store, "t")
    tables.write_table(third, store, "t")
    assert rows() == [3] and before.collect() == first.collect()
    with pytest.raises(FileNotFoundError):
        tables.read_stored(spark, store, "missing")


def test_refreshed_dashboard(spark, sf001, tmp_path):
    out = str(tmp_path / "refreshed")
    first = sorted(dashboard.refresh_dashboard(spark, sf001, out).collect())
    assert sorted(dashboard.refresh_dashboard(spark, sf001, out).collect()) == first
    reviews = [r.asDict() for r in etl.merge_new_reviews(spark, sf001, str(tmp_path / "a")).select("user_id", "product_id", "rating", "helpful_votes").collect()]
    brands: dict[str, list[str]] = {}
    for r in etl.upsert_catalog_updates(spark, sf001, str(tmp_path / "b")).select("asin", "brand").collect():
        brands.setdefault(r["asin"], []).append(r["brand"])
    volume = Counter(b for r in reviews for b in brands.get(r["product_id"], []) if b)
    votes = Counter()
    for r in reviews:
        votes[r["user_id"]] += r["helpful_votes"]
    by_report = {name: [r for r in first if r["report"] == name] for name in ("top_brands", "category_issues", "top_users")}
    assert [len(by_report["top_brands"]), len(by_report["top_users"])] == [min(50, len(volume)), 100]
    assert all(r["n_reviews"] == volume[r["name"]] for r in by_report["top_brands"])
    assert [(r["name"], r["measure"]) for r in by_report["top_users"]] == sorted(votes.items(), key=lambda v: (-v[1], v[0]))[:100]


def test_huge_price_does_not_stop_the_report(spark):
    # Made-up rows: a price that is readable but too large for an exact sum.
    rows = [("acme", 1e40, 5.0), ("acme", 2.5, float("nan")), ("acme", None, 4.0)]
    found = kpis.top_brands(spark.createDataFrame(rows, "brand string, price double, rating double")).first()
    assert (found["sales_volume"], found["avg_price"], found["estimated_revenue"], found["avg_rating"]) == (3, 2.5, 2.5, 4.5)
