"""Curation, KPI and quality jobs against their DuckDB statements, on sf0.01 and the odd rows."""

from __future__ import annotations

import pytest

from revkit.plans import dashboard
from revkit.plans import sql as oracle_sql
from tests.oracle import assert_same

NAMES = [
    "sample_reviews", "curate_reviews", "curate_users", "curate_products", "enrich_reviews",
    "top_brands", "category_issues", "top_reviewers", "most_reviewed_products",
    "product_rating_summary", "review_volume_by_month", "brand_category_ratings",
    "rating_distribution_by_category", "brand_yearly_ratings", "top_reviewers_by_brand",
    "orphan_reviews", "reviewer_name_conflicts", "dedupe_reviews", "review_quality_report",
    "catalog_quality_report", "similar_item_links", "verified_rating_gap", "helpful_share_by_brand_year", "review_bursts",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(getattr(dashboard, name)(spark, sf001), oracle_sql.load(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd_rows(spark, odd_dir, name):
    assert_same(getattr(dashboard, name)(spark, odd_dir), oracle_sql.load(name), odd_dir)
