"""Hard negatives against a comparison of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from revkit.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def brute_force(rows, anchors) -> list[tuple]:
    usable = [(i, lab, np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64)) for i, v, lab, _ in rows
              if lab is not None and v is not None and None not in v and all(map(math.isfinite, v))]
    out = []
    for a, lab, v in usable:
        if a not in anchors:
            continue
        scored = sorted((-int(v @ w), i, other == lab) for i, other, w in usable if i != a and len(w) == len(v))
        for positive, i, same in [s for s in scored if s[2]][:5]:
            fit = [(n, -s) for s, n, same in scored if not same and 80 * -positive <= 100 * -s <= 100 * -positive]
            out += [(a, i, rank + 1, n, -positive, s) for rank, (n, s) in enumerate(fit[:5])]
    return sorted(out)


def made_up_vectors(seed: int, count: int = 400, width: int = 12):
    """Vectors made up for the test, with copies, ties, odd lengths and unusable rows."""
    rng = np.random.default_rng(seed)
    centre = rng.standard_normal((6, width))
    rows = [(i, (centre[i % 6] + 0.7 * rng.standard_normal(width)).astype(np.float32).tolist(), int(rng.integers(0, 4)), "x") for i in range(count)]
    rows += [(1000 + i, rows[3][1], i % 3, "x") for i in range(80)]
    odd = [None, [None] * width, [math.nan] * width, [math.inf] * width, [0.0] * width]
    rows += [(2000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(2010, rows[1][1], None, "x")]
    return rows + [(3000 + i, rng.standard_normal(70).tolist(), i % 2, "x") for i in range(40)] + [(4000 + i, [], i % 2, "x") for i in range(8)]


@pytest.mark.parametrize("options", [{}, {"levels": 2, "block": 5, "tile": 3}])
def test_negatives_match_brute_force(spark, options):
    rows = made_up_vectors(1)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hn.mine(frame, frame.filter("vec_id % 25 = 0"), **options)
    want = brute_force(rows, {r[0] for r in rows if r[0] % 25 == 0})
    assert len(want) > 100 and sorted(tuple(r) for r in found.collect()) == want


def test_null_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (2, [0.9, 0.0], 2, "x"), (2, [0.9, 0.0], 2, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in hn.mine(frame, frame.filter("vec_id = 1")).collect())
    assert found == [(1, None, 1, 2, 256 * 256, 256 * 230), (1, None, 2, 2, 256 * 256, 256 * 230)]
    assert hn.mine(frame.limit(0), frame).count() == 0
    assert hn.mine(frame, frame.limit(0)).count() == 0


def test_intervals_hold_the_product():
    rng = np.random.default_rng(5)
    for width in (1, 64, 100):
        x, q = np.floor(rng.standard_normal((200, width)) * 256), np.floor(rng.standard_normal((20, width)) * 256)
        codes, aligned, rest = hn.one_bit_codes(x @ hn.rotation(width), 4)
        low, high = hn.AnchorTile(q).intervals(codes, aligned, rest, np.linalg.norm(x, axis=1))
        assert (low <= q @ x.T).all() and (q @ x.T <= high).all()
        assert width == 1 or (high - low).mean() < 0.4 * np.linalg.norm(x, axis=1).mean() * np.linalg.norm(q, axis=1).mean()
