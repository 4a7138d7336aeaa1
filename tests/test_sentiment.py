"""Sentiment jobs: exact steps against DuckDB, the learned model against properties."""

from __future__ import annotations

import pytest

from revkit.functions.text import TAG
from revkit.plans import sentiment
from revkit.plans import sql as oracle_sql
from revkit.sources.tables import read_stored
from tests.oracle import assert_same

EXACT = ["sentiment_training_set", "review_tokens", "term_vocabulary", "tf_idf_features"]


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(getattr(sentiment, name)(spark, sf001), oracle_sql.load(name), sf001)


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql_odd_rows(spark, odd_dir, name):
    assert_same(getattr(sentiment, name)(spark, odd_dir), oracle_sql.load(name), odd_dir)


def test_texts_are_cleaned_once(spark, sf0001):
    """The filter on the length of a text must not clean it once more."""
    plan = sentiment.sentiment_training_set(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(TAG) == 1


@pytest.fixture(scope="module")
def weights(spark, sf001):
    return {r["term"]: r["weight"] for r in sentiment.train_sentiment_model(spark, sf001).collect()}


def test_weights_cover_vocabulary(spark, sf001, weights):
    vocab = {r["term"] for r in sentiment.term_vocabulary(spark, sf001).collect()}
    assert set(weights) == vocab | {"(intercept)"}


def test_planted_words_have_expected_signs(weights):
    for word in ["died", "broke", "defective"]:
        if word in weights:
            assert weights[word] < 0, word
    for word in ["excellent", "flawless"]:
        if word in weights:
            assert weights[word] > 0, word


def test_auc_and_counts(spark, sf001):
    row = sentiment.sentiment_auc(spark, sf001).first()
    scores = sentiment.sentiment_scores(spark, sf001)
    assert row["n_test"] == scores.count() == row["n_pos"] + row["n_neg"]
    assert row["auc"] > 0.75


def test_drivers_are_ordered(spark, sf001):
    rows = sentiment.sentiment_drivers(spark, sf001).collect()
    pos = [r["weight"] for r in rows if r["side"] == "positive"]
    neg = [r["weight"] for r in rows if r["side"] == "negative"]
    assert len(pos) == len(neg) == 10
    assert min(pos) >= max(neg)
    assert pos == sorted(pos, reverse=True) and neg == sorted(neg)


def test_scores_in_range(spark, sf001):
    for r in sentiment.sentiment_scores(spark, sf001).collect():
        assert 0.0 <= r["probability"] <= 1.0
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_brand_sentiment_shape(spark, sf001):
    rows = sentiment.brand_sentiment(spark, sf001).collect()
    assert len(rows) <= 5
    ratings = [r["rating"] for r in rows]
    assert ratings == sorted(ratings, reverse=True)
    assert all(r["reviews"] > 20 and 0 <= r["sentiment_score"] <= 100 for r in rows)


def test_run_sentiment_counts_its_stored_reports(spark, sf001, tmp_path):
    counts = {r["report"]: r["n_rows"] for r in sentiment.run_sentiment(spark, sf001, str(tmp_path)).collect()}
    assert set(counts) == {"auc", "drivers", "brand_sentiment", "pros_cons"}
    assert counts["auc"] == 1 and counts["drivers"] == 20
    assert counts == {name: read_stored(spark, str(tmp_path), name).count() for name in counts}


def test_training_reads_partitions_of_bounded_size(spark, sf001, monkeypatch):
    plans, train = [], sentiment.S.train_model
    monkeypatch.setattr(sentiment.S, "train_model", lambda rows, vocab: (
        plans.append(rows._jdf.queryExecution().analyzed().toString()), train(rows, vocab))[1])
    sentiment.train_and_save(spark, sf001)
    assert "RebalancePartitions" in plans[0]
