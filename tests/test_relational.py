"""Ordering helpers on data spread over many partitions, checked against Python sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revkit.operators.relational import top_k, top_k_per_group, with_global_position


def _data(spark, n=3000, seed=3):
    rng = random.Random(seed)
    # made-up rows with many ties and one group holding a third of the rows
    rows = [(f"g{0 if i % 3 == 0 else rng.randint(1, 40)}", rng.randint(0, 50), f"k{i:05d}") for i in range(n)]
    return rows, spark.createDataFrame(rows, "grp string, score int, key string").repartition(11)


def test_global_position_over_many_partitions(spark):
    rows, df = _data(spark)
    got = with_global_position(df, [F.desc("score"), F.asc("key")]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[2]))
    by_pos = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, len(rows) + 1))
    assert [(r["grp"], r["score"], r["key"]) for r in by_pos] == want


def test_global_position_from_zero(spark):
    _, df = _data(spark, n=500)
    got = sorted(r["idx"] for r in with_global_position(df, [F.asc("key")], position="idx", start=0).collect())
    assert got == list(range(500))


def test_top_k_and_per_group(spark):
    rows, df = _data(spark)
    top = [(r["position"], r["key"]) for r in top_k(df, [F.desc("score"), F.asc("key")], 7).collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[2]))[:7]
    assert sorted(top) == [(i + 1, r[2]) for i, r in enumerate(want)]
    per = top_k_per_group(df, ["grp"], [F.desc("score"), F.asc("key")], 3).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    expected = {(g, i + 1, r[2]) for g, rs in groups.items()
                for i, r in enumerate(sorted(rs, key=lambda r: (-r[1], r[2]))[:3])}
    assert {(r["grp"], r["position"], r["key"]) for r in per} == expected


def test_keyed_split_three_ways_is_layout_free(spark):
    from revkit.operators.relational import keyed_split
    df = spark.range(2000).withColumnRenamed("id", "k")
    one = keyed_split(df.repartition(1), ["k"], 7, (0.5, 0.3, 0.2), ("a", "b", "c"))
    many = keyed_split(df.repartition(13), ["k"], 7, (0.5, 0.3, 0.2), ("a", "b", "c"))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    shares = {r["split"]: r["count"] / 2000 for r in one.groupBy("split").count().collect()}
    assert abs(shares["a"] - 0.5) < 0.06 and abs(shares["b"] - 0.3) < 0.06 and abs(shares["c"] - 0.2) < 0.06


def test_sql_over_views(spark):
    from revkit.sources.tables import sql_over_views
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 5)], "k string, v int")
    got = sorted(tuple(r) for r in sql_over_views(spark, "SELECT k, sum(v) s FROM t GROUP BY k", t=df).collect())
    assert got == [("x", 3), ("y", 5)]
