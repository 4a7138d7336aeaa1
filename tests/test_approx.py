"""Approximate summaries checked against exact answers with their stated error bounds."""

from __future__ import annotations

from revkit.plans import approx
from revkit.plans import sql as oracle_sql
from tests.oracle import assert_same, duck_rows

PRODUCTS_CTE = "WITH {products_cte} "


def test_distinct_reviewers_within_five_percent(spark, sf001):
    got = {r["brand"]: (r["n_reviews"], r["approx_reviewers"]) for r in
           approx.approx_distinct_reviewers_by_brand(spark, sf001).collect()}
    sql = oracle_sql.load("enrich_reviews").replace(
        "SELECT user_id, product_id, rating, helpful_votes, brand, main_cat, price FROM enriched",
        "SELECT brand, count(*), count(DISTINCT user_id) FROM enriched WHERE brand IS NOT NULL AND brand <> '' GROUP BY brand")
    _, exact = duck_rows(sql, sf001)
    assert set(got) == {b for b, _, _ in exact}
    for brand, n, d in exact:
        assert got[brand][0] == n
        assert abs(got[brand][1] - d) <= 0.05 * d


def test_price_quartiles_within_one_percent_rank(spark, sf001):
    rows = approx.approx_price_quantiles_by_category(spark, sf001).collect()
    sql = oracle_sql.load("curate_products").replace("SELECT * FROM products",
                                                     "SELECT main_cat, price FROM products WHERE price IS NOT NULL")
    _, prices = duck_rows(sql, sf001)
    groups = {}
    for cat, p in prices:
        groups.setdefault(cat, []).append(p)
    assert {r["main_cat"] for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r["main_cat"]])
        n = len(values)
        assert r["n_prices"] == n
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, v in [(0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])]:
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            tol = max(1.0, 0.01 * n)
            assert any(abs(rank - q * n) <= tol + 1 for rank in ranks)


def test_top_terms(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(approx.approx_top_review_terms(spark, d), oracle_sql.load("approx_top_review_terms"), d)
