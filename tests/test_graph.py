"""Graph algorithms on a small hand-made graph with known answers, and random graphs
checked against a union-find."""

from __future__ import annotations

import random
import re

import pytest

from revkit.operators import graph as G
from revkit.plans import graph as jobs

# Directed edges with a repeat (1->2 twice), a self-loop (7->7) and vertex 9 outside the catalogue.
GOLDEN_EDGES = [("1", "2"), ("1", "2"), ("1", "3"), ("2", "3"), ("3", "1"), ("4", "3"), ("4", "9"),
                ("5", "6"), ("7", "7")]
CATALOGUE = ["1", "2", "3", "4", "5", "6", "7"]

EXPECTED_RANK = {"1": 1.928288, "2": 1.323708, "3": 1.997825, "4": 0.231012, "5": 0.231012,
                 "6": 0.427372, "7": 1.531590, "9": 0.329192}
EXPECTED_COMPONENT = {"1": "1", "2": "1", "3": "1", "4": "1", "5": "5", "6": "5", "7": "7", "9": "1"}
EXPECTED_LABEL = {"1": "2", "2": "1", "3": "1", "4": "2", "5": "6", "6": "5", "7": "7", "9": "1"}


@pytest.fixture(scope="module")
def golden(spark):
    vertices = spark.createDataFrame(
        [(v, v in CATALOGUE, f"title {v}", None) for v in CATALOGUE + ["9"]],
        "id string, in_catalog boolean, title string, main_cat string")
    edges = spark.createDataFrame(GOLDEN_EDGES, "src string, dst string")
    return vertices, edges


def test_pagerank_golden(golden):
    got = {r["id"]: r["rank"] for r in G.pagerank(*golden).collect()}
    assert set(got) == set(EXPECTED_RANK)
    for k, v in EXPECTED_RANK.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    assert sum(got.values()) == pytest.approx(len(got))


def test_pagerank_round_cap(golden):
    with pytest.raises(RuntimeError):
        G.pagerank(*golden, max_rounds=3)


def test_components_golden(golden):
    got = {r["id"]: r["component"] for r in G.connected_components(*golden).collect()}
    assert got == EXPECTED_COMPONENT
    big = G.largest_component(G.connected_components(*golden), golden[0]).first()
    assert (big["largest_size"], big["largest_component"], big["n_components"]) == (5, "1", 3)


def test_label_propagation_golden(golden):
    got = {r["id"]: r["community"] for r in G.label_propagation(*golden).collect()}
    assert got == EXPECTED_LABEL


def _joins(df):
    return re.findall(r"\w+Join", df._jdf.queryExecution().executedPlan().toString())


def test_label_propagation_broadcasts_nothing(golden):
    joins = _joins(G.label_propagation(*golden))
    assert joins and not [j for j in joins if j.startswith("Broadcast")]


def test_community_sizes_broadcast_no_vertices(golden):
    labels = golden[0].select("id", golden[0]["id"].alias("community"))
    assert set(_joins(jobs.top_communities_of(golden[0], labels))) == {"SortMergeJoin"}


def test_community_members_broadcast_only_the_top_list(golden):
    labels = golden[0].select("id", golden[0]["id"].alias("community"))
    assert sorted(_joins(jobs.community_members_of(golden[0], labels))) == ["BroadcastHashJoin", "SortMergeJoin", "SortMergeJoin"]


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # a long chain whose ids run against the order, so labels must travel far
    chain = [f"c{i:03d}" for i in range(60)][::-1]
    edges += list(zip(chain, chain[1:]))
    nodes += chain
    vertices = spark.createDataFrame([(n,) for n in nodes], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["component"] for r in G.connected_components(vertices, e).collect()}
    assert got == _union_find(nodes, edges)
