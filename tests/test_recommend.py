"""Recommender jobs: exact steps against DuckDB, the factor model against properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from revkit.operators.scores import banded_blocks, best_of_block, highest_scores
from revkit.plans import sql as oracle_sql
from tests.oracle import assert_same


def test_highest_scores_equal_those_of_all_pairs(spark):
    # Factors made up for the test: many equal products, a user without any direction, several blocks.
    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(300, 4)), rng.normal(size=(200, 4))
    users[7], items[50:80] = 0, 3 * items[0]
    frames = [spark.createDataFrame([(f"{kind}{n}", v.tolist()) for n, v in enumerate(vecs)], "id string, vec array<double>")
              for kind, vecs in (("u", users), ("p", items))]
    scores = np.einsum("ij,kj->ik", users, items).astype(np.float32)
    want = {(f"u{u}", place + 1, f"p{p}") for u in range(300)
            for place, p in enumerate(sorted(range(200), key=lambda p: (-scores[u, p], f"p{p}"))[:5])}
    assert {tuple(r)[:3] for r in highest_scores(*frames, 5, block_rows=90).collect()} == want
    assert {tuple(r)[:3] for r in highest_scores(*frames, 5, block_rows=90, band_rows=30, probes=20).collect()} == want


def test_users_meet_a_smaller_share_of_more_products(spark):
    # Factors made up for the test.
    rng = np.random.default_rng(8)
    frames = [spark.createDataFrame([(str(n), v.tolist()) for n, v in enumerate(rng.normal(size=(rows, 3)))], "id string, vec array<double>")
              for rows in (200, 500, 4000)]
    few, many = (banded_blocks(frames[0], items, 5, block_rows=100, band_rows=50, probes=50).filter("side = 0").count() / items.count()
                 for items in frames[1:])
    assert many < few / 2


def test_products_are_ruled_out_by_groups_of_users():
    rng = np.random.default_rng(6)
    users, items = rng.normal(size=(900, 3)), rng.normal(size=(700, 3))
    names = np.array([f"p{n:03}" for n in range(700)], dtype=object)
    row, col, score = best_of_block(users, items, names, 5, group_size=16, probes=8, cells=512)
    assert np.array_equal(np.bincount(row), np.full(900, 5))
    best = np.sort(users @ items.T, axis=1)[:, -5:]
    assert np.allclose(np.sort(score[np.argsort(row, kind="stable")].reshape(900, 5), axis=1), best, atol=1e-5)
