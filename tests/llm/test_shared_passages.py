"""Removal of shared passages against a search of every 50-byte string."""

from __future__ import annotations

import numpy as np
import pytest

from revkit.llm import shared_passages as sp


def brute_force(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    texts = [(-1 if i is None else i, (t or "").encode()) for i, t in rows]
    first: dict[bytes, int] = {}
    for i, t in texts:
        for a in range(len(t) - length + 1):
            first[t[a:a + length]] = min(i, first.get(t[a:a + length], i))
    out = []
    for (i, t), (doc_id, _) in zip(texts, rows):
        gone = np.zeros(len(t) + 2, bool)
        for a in range(len(t) - length + 1):
            if first[t[a:a + length]] < i:
                gone[a + 1:a + length + 1] = True
        edge = np.flatnonzero(np.diff(gone)).tolist()
        spans = list(zip(edge[::2], edge[1::2]))
        out.append((doc_id, len(t), spans, bytes(b for b, g in zip(t, gone[1:]) if not g)))
    return sorted(out, key=str)


def found(frame) -> list[tuple]:
    return sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in frame.collect()), key=str)


def made_up_rows(seed: int) -> list[tuple[int | None, str | None]]:
    """Texts made up for the test: pieces in common, whole copies, runs of one letter, odd characters."""
    rng = np.random.default_rng(seed)
    pieces = ["".join(rng.choice(list("ab ü東"), size)) for size in rng.integers(5, 160, 40)] + ["a" * 90, " \n" * 60, "\x00" * 70]
    rows = [(int(i), "".join(pieces[p] for p in rng.integers(0, len(pieces), rng.integers(1, 8)))) for i in rng.permutation(60)]
    return rows + [(None, rows[3][1]), (70, rows[5][1]), (71, rows[5][1]), (71, rows[5][1] + "end"), (72, None), (73, ""), (74, "x" * 49), (75, "x" * 49), (76, "x" * 50), (77, "x" * 51)]


@pytest.mark.parametrize(("seed", "block_bytes", "common"), [(1, 1 << 21, 256), (2, 700, 256), (3, 700, 3)])
def test_cut_passages_match_brute_force(spark, seed, block_bytes, common):
    rows = made_up_rows(seed)
    # Extra columns with names that the operator uses itself.
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id bigint, text string, block int, owner string")
    assert found(sp.remove_shared_passages(docs.repartition(3), 50, block_bytes=block_bytes, common=common)) == brute_force(rows, 50)


def test_other_lengths_and_long_texts(spark):
    rng = np.random.default_rng(4)
    long = "".join(rng.choice(list("abcdefgh"), 30_000))
    rows = [(2, long), (1, long[5_000:9_000] + "z" + long[100:120]), (3, "q" + long[29_000:])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for length in (16, 24, 200):
        assert found(sp.remove_shared_passages(docs, length)) == brute_force(rows, length)
    assert sp.remove_shared_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        sp.remove_shared_passages(docs, 8)
