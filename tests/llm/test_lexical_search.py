"""Lexical ranking against a plain scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from revkit.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k: int) -> list[tuple]:
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, []).extend(terms_of(text))
    out = []
    for item, words in asked.items():
        scored = []
        for doc, c in counts:
            score = 0
            for t in words:
                if c[t]:
                    m = 75 + 25 * sum(c.values()) * n_docs // n_terms
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scored.append((-score, -1 if doc is None else doc))
        out += [(item, rank + 1, None if doc < 0 else doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def made_up(seed: int):
    """Texts made up for the test, with repeated rows, nulls, blanks, odd characters and a very long one."""
    rng = np.random.default_rng(seed)
    words = ["One", "two", "THREE", "x1", "東京", "ÜBER", "über", "a", "b", "c-d", "e_f", "g\x00h", "i j", "\x85", "k\x1cl"]
    docs = [(int(i), " ".join(rng.choice(words, rng.integers(1, 30)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " ,. "), (5, docs[5][1]), (303, "two " * 5000 + "rare"), (None, "one two")] + [(400 + i, "copy of one text") for i in range(60)]
    items = [(1, "one two two"), (2, "rare copy"), (3, None), (4, "nothing known here"), (5, "über 東京 J h"), (None, "text of x1"), (1, "Three"), (6, "two " * 2000 + "a")]
    return docs, items


@pytest.mark.parametrize("options", [{}, {"query_tile": 2, "doc_tile": 7, "pass_terms": 6}])
def test_ranking_matches_brute_force(spark, options):
    docs, items = made_up(1)
    # Extra columns with names that the operator uses itself.
    frame = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id bigint, text string, term string, n int").repartition(3)
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id bigint, text string, score int")
    got = ls.rank_documents(frame, asked, 20, **options)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(docs, items, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert [tuple(r)[:3] for r in ls.rank_documents(docs, items).collect()] == [(1, 1, 1)]
    assert ls.rank_documents(docs.limit(0), items).count() == 0
    assert ls.rank_documents(docs, items.limit(0)).count() == 0


def test_parts_keep_sums_small():
    rng = np.random.default_rng(2)
    weights = rng.integers(0, 50, (6, 40)) * (rng.random((6, 40)) < 0.3)
    weights[0, 3] = 1000
    parts = list(ls.exact_parts(weights, 90))
    assert (sum(parts) == weights).all() and all(p.sum(axis=1).max() <= 90 for p in parts)
