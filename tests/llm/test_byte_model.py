"""The byte model against context-tree weighting written out by its definition."""

from __future__ import annotations

from collections import defaultdict
from math import lgamma, log, log10, pi

import numpy as np
import pyarrow as pa
import pytest

from revkit.llm import byte_model

# Made up for the tests: nulls, blanks, repeats, letter case, rare scripts and a very long text.
TEXTS = [None, "", " \n\t ", "One two", "one TWO", "a  b \n\n c\td ", "Ü é 東京 🙂 don't", "lorem ipsum dolor " * 4000,
         "abracadabra abracadabra", "abracadabra cadabra", "the quick brown fox", "zebra quartz one"]
HELD_OUT = {9, 11}


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split() + [b""]


class Reference:
    """Counts, evidence and predictions of every context, one decision at a time."""

    def __init__(self, texts):
        self.seen = defaultdict(lambda: [0, 0])
        self.below = defaultdict(set)
        for text in texts:
            for context, byte in self.steps(text):
                for node, bit in self.path(byte):
                    for d in range(7):
                        self.seen[context[6 - d:], node][bit] += 1
                        if d:
                            self.below[context[7 - d:], node].add(context[6 - d:])
        self.known: dict = {}

    @staticmethod
    def steps(text):
        data = b"\xff" * 6 + b" ".join(tokens(text)[:-1]) + b"\xff"
        return [(data[i - 6:i], data[i]) for i in range(6, len(data))]

    @staticmethod
    def path(byte):
        return [(1 << k | byte >> 8 - k, byte >> 7 - k & 1) for k in range(8)]

    def evidence(self, context, node):
        if (context, node) not in self.known:
            zeros, ones = self.seen[context, node]
            own = lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - log(pi)
            deeper = own if len(context) == 6 else sum(self.evidence(c, node)[1] for c in self.below[context, node])
            self.known[context, node] = own, own if len(context) == 6 else np.logaddexp(own, deeper) - log(2)
        return self.known[context, node]

    def one(self, context, node):
        mixed, left, last = 0.0, 1.0, 0.5
        for d in range(7):
            part = context[6 - d:]
            if (part, node) not in self.seen:
                break
            own, best = self.evidence(part, node)
            weight = 1.0 if d == 6 else np.exp(own - log(2) - best)
            zeros, ones = self.seen[part, node]
            last = (ones + 0.5) / (zeros + ones + 1)
            mixed, left = mixed + left * weight * last, left * (1 - weight)
        return mixed + left * last

    def score(self, text):
        total = 0.0
        for context, byte in self.steps(text):
            for node, bit in self.path(byte):
                p = min(max(self.one(context, node), 1e-12), 1 - 1e-12)
                total += log10(p if bit else 1 - p)
        return total


@pytest.mark.parametrize("frequent", [1 << 20, 40])
def test_scores_match_the_definition(spark, frequent):
    # Columns with names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, row int, key string")
    rows = byte_model.score(docs, ~docs["doc_id"].isin(*HELD_OUT), frequent_grams=frequent, frequent_words=frequent // 4).collect()
    learned = [t for i, t in enumerate(TEXTS) if i not in HELD_OUT]
    model, seen = Reference(learned), defaultdict(int)
    for text in learned:
        for word in tokens(text):
            seen[word] += 1
    total, distinct = sum(seen.values()), len(seen)
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        mine = tokens(TEXTS[r.doc_id])
        base = sum(log10((seen.get(w, 0) + 0.5) / (total + 0.5 * (distinct + 1))) for w in mine)
        assert r.base_score == pytest.approx(base) and r.n_tokens == len(mine) and r.n_known == sum(w in seen for w in mine)
        assert r.train_tokens == total
        assert r.score == pytest.approx(model.score(TEXTS[r.doc_id]), rel=1e-5)


def test_without_rows_or_training(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, None)], "doc_id bigint, text string")
    assert byte_model.score(docs.limit(0), docs["doc_id"] > 0).count() == 0
    for r in byte_model.score(docs, docs["doc_id"] < 0).collect():
        assert r.bits_per_byte == pytest.approx(8) and r.n_known == 0 and r.train_tokens == 0


def test_hash_table_finds_every_key():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 56, 5000))
    total, unknown = byte_model.HashTable(keys[::2], np.arange(len(keys[::2])) + 1.0).total(keys)
    assert total == sum(range(len(keys[::2]) + 1)) and unknown.tolist() == keys[1::2].tolist()


def test_batches_end_with_enough_rare_grams():
    measured = [(1, 1, -1.0, -2.0, 3, [], np.arange(n)) for n in [60, 50, 0, 200, 10]]  # made up
    batches = list(byte_model.bounded_batches(pa.array(range(5)), measured, limit=100))
    assert [b["doc_id"].to_pylist() for b in batches] == [[0, 1], [2, 3], [4]]
    assert [len(g) for b in batches for g in b["grams"].to_pylist()] == [60, 50, 0, 200, 10]


def test_hash_table_takes_few_slots_for_its_keys():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 56, 60000))
    table = byte_model.HashTable(keys, np.ones(len(keys), np.float32))
    assert sum(len(held) for _, _, held, _ in table.parts) < 3 * len(keys)
    assert table.total(keys)[0] == len(keys)
