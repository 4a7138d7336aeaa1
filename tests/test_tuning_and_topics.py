"""Cross-validation, hit rate and topics on small made-up rows."""

from __future__ import annotations

import math

import pytest

from revkit.operators import embeddings, topics


def test_topics_part_two_kinds_of_text(spark):
    texts = [(["cable", "broken", "plug"],)] * 40 + [(["book", "boring", "plot"],)] * 25 + [(["unknown"],), ([],)]
    words = ["cable", "broken", "plug", "book", "boring", "plot"]
    found = topics.topics(spark.createDataFrame(texts, "tokens array<string>"), words, k=2, words=3).collect()
    assert sum(r["n_reviews"] for r in found if r["position"] == 1) == 65
    by_topic = {t: {r["term"] for r in found if r["topic"] == t} for t in (1, 2)}
    assert by_topic == {1: {"cable", "broken", "plug"}, 2: {"book", "boring", "plot"}}
    for t in (1, 2):
        weights = [r["weight"] for r in sorted(found, key=lambda r: r["position"]) if r["topic"] == t]
        assert weights == sorted(weights, reverse=True) and 0 < sum(weights) <= 1 + 1e-9
    assert topics.topics(spark.createDataFrame(texts[-2:], "tokens array<string>"), words).count() == 0
    assert topics.topics(spark.createDataFrame(texts, "tokens array<string>"), []).count() == 0


@pytest.mark.parametrize("parts", [2, 7])
def test_word_vectors_of_one_task_do_not_depend_on_the_layout(spark, parts):
    texts = spark.createDataFrame([([f"w{(i * j) % 9}" for j in range(1, 8)],) for i in range(300)], "tokens array<string>")

    def vectors(frame):
        return {r["word"]: r["vector"] for r in embeddings.vectors(embeddings.train(frame, dim=4, min_count=1, num_partitions=1)).collect()}

    want, got = vectors(texts.coalesce(1)), vectors(texts.repartition(parts))
    assert want.keys() == got.keys()
    assert all(math.isclose(a, b, abs_tol=1e-6) for word in want for a, b in zip(want[word], got[word]))
