"""Product search, similar titles, clustering, ranks by price and record schemas."""

from __future__ import annotations

import json

import pytest

from revkit.operators import graph as G
from revkit.operators import search as W
from revkit.plans import lines
from revkit.plans import sql as oracle_sql
from revkit.sources import lines as L
from tests.oracle import assert_same


def test_clustering_of_a_hub(spark):
    """A hub linked to all of a ring, one link repeated and turned round, a self-loop and a lone vertex."""
    ring = [(f"r{i}", f"r{(i + 1) % 6}") for i in range(6)]
    edges = spark.createDataFrame([("hub", a) for a, _ in ring] + ring + [("r1", "r0"), ("hub", "hub")], "src string, dst string")
    vertices = spark.createDataFrame([(x,) for x in ["hub", "alone", *(a for a, _ in ring)]], "id string")
    found = {r["id"]: (r["n_neighbors"], r["n_triangles"], r["clustering"]) for r in G.clustering(vertices, edges).collect()}
    assert found == {"hub": (6, 6, 0.4), "alone": (0, 0, None)} | {a: (3, 2, 2 / 3) for a, _ in ring}


@pytest.mark.parametrize("n", [0, 3, 23])
def test_ranks_by_price(spark, n):
    """Made-up prices with ties; one product has a cheaper second listing, others have no usable price."""
    priced = [(f"p{i:02}", float(i // 2 + 1)) for i in range(n)]
    listed = priced + [("none", None), ("nan", float("nan")), ("endless", float("inf"))] + [(p, 99.0) for p, _ in priced[:1]]
    ranks = {p: 1.0 + i % 4 for i, (p, _) in enumerate(listed)}
    found = G.rank_by_price(spark.createDataFrame(list(ranks.items()), "id string, rank double"),
                            spark.createDataFrame(listed, "product_id string, price double")).orderBy("band").collect()
    at, want = 0, []
    for band in range(min(n, 10)):
        rows = priced[at:at + n // 10 + (band < n % 10)]
        at += len(rows)
        want.append((band + 1, len(rows), rows[0][1], rows[-1][1], pytest.approx(sum(ranks[p] for p, _ in rows) / len(rows)),
                     pytest.approx(sum(ranks[p] for p, _ in rows) / sum(ranks[p] for p, _ in priced))))
    assert [tuple(r) for r in found] == want


def test_field_types():
    record = {"style": {"Color:": [1, "x", [None]]}, "a.b": True, "empty": {}, "n": None}
    assert L.field_types(json.dumps(record)) == {
        ("style", "object"), ("style.Color:", "array"), ("style.Color:[]", "number"), ("style.Color:[]", "string"),
        ("style.Color:[]", "array"), ("style.Color:[][]", "null"), ("a.b", "boolean"), ("empty", "object"), ("n", "null")}
    assert L.field_types('{"a": 1, "a": "x"}') == {("a", "string")}


def test_schema_counts_records(spark, sf0001):
    found = {tuple(r)[:3]: r["n_records"] for r in lines.infer_record_schema(spark, sf0001).collect()}
    records = [(r["kind"], json.loads(r["record"])) for r in L.records(lines.classified_lines(spark, sf0001)).collect()]
    for kind, path, kind_of in [("review", "asin", str), ("review", "verified", bool), ("catalogue", "title", str), ("catalogue", "also_buy", list)]:
        name = {str: "string", bool: "boolean", list: "array"}[kind_of]
        assert found[kind, path, name] == sum(k == kind and isinstance(r.get(path), kind_of) for k, r in records)


def test_lengths_come_from_the_word_counts(spark):
    """Products whose reviews hold no token are listed too."""
    rows = spark.createDataFrame([("p", ["a", "b", "a"]), ("p", []), ("q", ["b"]), ("r", [])], "product_id string, tokens array<string>")
    counts = W.word_counts(rows)
    assert {tuple(r) for r in counts.filter("word IS NOT NULL").collect()} == {("a", "p", 2), ("b", "p", 1), ("b", "q", 1)}
    assert {tuple(r) for r in W.text_lengths(counts).collect()} == {("p", 3), ("q", 1), ("r", 0)}
