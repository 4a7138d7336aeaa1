"""Keyphrase jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from revkit.plans import dashboard, keyphrases
from revkit.plans import sql as oracle_sql
from tests.oracle import assert_same

NAMES = ["keyphrase_top_terms", "common_terms", "keyphrase_pros_cons_all_products", "run_keyphrases",
         "sentiment_pros_cons"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(getattr(keyphrases, name)(spark, sf001), oracle_sql.load(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd_rows(spark, odd_dir, name):
    assert_same(getattr(keyphrases, name)(spark, odd_dir), oracle_sql.load(name), odd_dir)


def test_most_reviewed_odd_rows(spark, odd_dir):
    assert_same(dashboard.most_reviewed_products(spark, odd_dir), oracle_sql.load("most_reviewed_products"), odd_dir)
