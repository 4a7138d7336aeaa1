"""Catalogue history, revenue over it, brand names and co-reviewed pairs against SQL and made-up rows."""

from __future__ import annotations

import datetime
from collections import Counter
from itertools import combinations

import pytest

from revkit.operators import history, pairs
from revkit.plans import sql as oracle_sql
from tests.oracle import assert_same


def test_revenue_follows_the_versions(spark):
    """Made-up listings and changes: a new price, a deletion, two changes at one time and a repeated listing."""
    at = [datetime.datetime(2019, month, 1) for month in range(1, 13)]
    listed = [("P", "t", "acme", "c", "$1.00", None), ("P", "t", "acme", "c", "$1.50", None), ("Q", "t", "", "c", "$9", None)]
    changes = [(1, "P", at[2], "upsert", "t", "acme", "c", "$2.00", None), (3, "P", at[4], "delete", None, None, None, None, None),
               (2, "P", at[4], "upsert", "t", "acme", "c", "$7.00", None), (4, "P", at[6], "upsert", "t", "zen", "c", "free", None)]
    versions = history.catalogue_history(
        spark.createDataFrame(listed, "asin string, title string, brand string, main_cat string, price string, also_buy array<string>"),
        spark.createDataFrame(changes, "update_seq bigint, asin string, updated_at timestamp, change string, title string, brand string, "
                                       "main_cat string, price string, also_buy array<string>"))
    epochs = [int(t.replace(tzinfo=datetime.timezone.utc).timestamp()) for t in at]
    sold = [("P", epochs[m]) for m in (0, 0, 1, 2, 3, 4, 5, 6, 7)] + [("P", None), ("Q", epochs[0]), ("P", epochs[2] - 1)]
    found = history.monthly_brand_revenue(spark.createDataFrame(sold, "product_id string, review_epoch bigint"), versions)
    assert sorted((r["brand"], r["month"].month, r["sales_volume"], r["estimated_revenue"]) for r in found.collect()) == [
        ("acme", 1, 4, 5.0), ("acme", 2, 4, 5.0), ("acme", 3, 1, 2.0), ("acme", 4, 1, 2.0), ("zen", 7, 1, None), ("zen", 8, 1, None)]


def test_pairs_of_a_reviewer_of_many_products(spark):
    rows = [("many", f"p{i:03}") for i in range(90)] + [("other", f"p{i:03}") for i in range(0, 90, 2)] + [("few", "p001"), ("few", "p003"), (None, "p001")]
    found = pairs.co_reviewed_products(spark.createDataFrame(rows * 2, "reviewerID string, asin string"), block=8)
    want = {pair: 2 for pair in combinations([f"p{i:03}" for i in range(0, 90, 2)], 2)} | {("p001", "p003"): 2}
    assert {(r["product_a"], r["product_b"]): r["n_reviewers"] for r in found.collect()} == want


def test_pairs_of_the_busiest_reviewer_alone_are_not_made(spark):
    rows = [("busiest", f"p{i:03}") for i in range(60)] + [("busy", f"p{i:03}") for i in range(20)] + [("third", f"p{i:03}") for i in range(10, 30)]
    rows += [(f"few{i}", f"p{i:03}") for i in range(60)] + [("pair", "p001"), ("pair", "p050")]
    reviews = spark.createDataFrame(rows, "reviewerID string, asin string")
    found = pairs.co_reviewed_products(reviews, block=8)
    held = {}
    for user, product in rows:
        held.setdefault(user, set()).add(product)
    shared = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    assert {(r["product_a"], r["product_b"]): r["n_reviewers"] for r in found.collect()} == {p: n for p, n in shared.items() if n > 1}
    # The busiest reviewer alone has 1770 pairs; only those that someone else shares are made.
    assert pairs.pairs_by_reviewer(reviews, block=8).count() == sum(n > 1 for n in shared.values())
