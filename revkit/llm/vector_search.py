"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the neighbour graph is cut into balanced parts that keep neighbours
together.  A small classifier learns to predict, from a vector alone, in which parts its
neighbours lie.  It assigns every stored vector to its most probable part and routes each query
to several; there the exact inner products rank the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.llm.common import materialize, share
from revkit.operators.relational import top_k_per_group


def bisect(neighbours: np.ndarray, levels: int, seed: int) -> np.ndarray:
    """Cut a neighbour graph into 2**levels parts of equal size.

    Each cut smooths random values over the graph, which leaves a slow wave across it, and
    splits at the median.
    """
    part = np.zeros(len(neighbours), dtype=np.int64)
    rng = np.random.default_rng(seed)
    for _ in range(levels):
        inside = part[neighbours] == part[:, None]
        weight = np.maximum(inside.sum(axis=1), 1)
        wave = rng.standard_normal(len(part))
        for _ in range(50):
            wave = 0.5 * wave + 0.5 * (wave[neighbours] * inside).sum(axis=1) / weight
            for p in np.unique(part):
                mine = part == p
                wave[mine] = (wave[mine] - wave[mine].mean()) / (wave[mine].std() + 1e-12)
        order = np.lexsort((wave, part))
        sizes = np.bincount(part)
        rank = np.empty(len(part), dtype=np.int64)
        rank[order] = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)[:len(part)]
        part = part * 2 + (rank >= (sizes[part] + 1) // 2)
    return part


def fit_router(sample: np.ndarray, levels: int, neighbours: int = 20, steps: int = 300, seed: int = 7) -> np.ndarray:
    """Weights of a softmax classifier from a vector (and a constant) to its neighbours' parts."""
    parts = 1 << levels
    if len(sample) <= 2 * parts:
        return np.zeros((sample.shape[1] + 1, 1))
    k = min(neighbours, len(sample) - 1)
    near = np.argpartition(-(sample @ sample.T), k, axis=1)[:, :k + 1]
    part = bisect(near, levels, seed)
    wanted = np.stack([(part[near] == p).mean(axis=1) for p in range(parts)], axis=1)
    x = np.c_[sample / np.linalg.norm(sample, axis=1).mean(), np.ones(len(sample))]
    weights, speed = np.zeros((x.shape[1], parts)), 0.0
    for _ in range(steps):
        odds = x @ weights
        guess = np.exp(odds - odds.max(axis=1, keepdims=True))
        guess /= guess.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (wanted - guess) / len(x)
        weights += 2.0 * speed
    weights[:-1] /= np.linalg.norm(sample, axis=1).mean()
    return weights


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, levels: int = 4, probes: int = 13, sample: int = 4096,
            block: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest stored vectors of each query by inner product.

    ``queries`` holds rows of ``vectors``; a row is not its own neighbour.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id.  ``levels`` sets 2**levels partitions, of which a
    query visits ``probes``; the classifier is fitted on about ``sample`` vectors, chosen by
    hash, while every vector is indexed.

    Vectors that are null, all zero or hold null or non-finite components take no part, nor do
    those whose length is not the most common one.  Of equal vectors only the ``k + 1`` smallest
    ids can ever be among the nearest, so only these are searched, and equal queries are
    answered once.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vec"))
                .filter(finite & F.exists("vec", lambda x: x != 0)))

    stored = usable(vectors)
    lengths = stored.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width, total = (lengths["n"], lengths["count"]) if lengths else (0, 0)
    stored, asked = stored.filter(F.size("vec") == width), usable(queries).filter(F.size("vec") == width)
    share_of = min(1.0, sample / max(total, 1))
    drawn = stored.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share_of * (1 << 20))).orderBy("id").toPandas()
    router = fit_router(np.stack(drawn["vec"]) if len(drawn) else np.zeros((0, width)), levels)
    model = share(vectors, router)

    def routes(most: int):
        @F.pandas_udf("array<int>")
        def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            weights = model()
            for batch in batches:
                x = np.stack(batch) if len(batch) else np.zeros((0, len(weights) - 1))
                yield pd.Series(list(np.argsort(-(x @ weights[:-1] + weights[-1]), axis=1, kind="stable")[:, :most].astype(np.int32)))
        return route(F.col("vec"))

    items = materialize(top_k_per_group(stored, ["vec"], [F.col("id")], k + 1, "copy").drop("copy")
                        .withColumn("part", routes(1)[0]), "partitions")
    same = materialize(asked.groupBy("vec").agg(F.min("id").alias("rep")), "distinct-queries")
    probing = same.withColumn("part", F.explode(routes(probes)))
    # Large partitions meet their queries in blocks of bounded size.
    item_sizes = items.groupBy("part").agg(F.ceil(F.count("*") / block).alias("item_blocks"))
    sizes = materialize(item_sizes.join(probing.groupBy("part").agg(F.ceil(F.count("*") / block).alias("query_blocks")), "part"), "blocks")

    def spread(df: DataFrame, key: str, own: str, other: str, own_block: str, other_block: str) -> DataFrame:
        return (df.join(sizes, "part").withColumn(own_block, F.pmod(F.xxhash64(key), F.col(own)))
                .withColumn(other_block, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
                .select("part", "ib", "qb", key, "vec"))

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(wanted):
            return pd.DataFrame({"rep": [], "id": [], "score": []})
        ids, x, q = found["id"].to_numpy(), np.stack(found["vec"]), np.stack(wanted["vec"])
        out = []
        for rep, vector, rough in zip(wanted["rep"], q, q @ x.T):
            top = np.arange(len(ids))
            if len(ids) > k + 1:  # with some room for rounding, the exact score decides
                edge = np.partition(rough, len(ids) - k - 1)[len(ids) - k - 1]
                top = np.flatnonzero(rough >= edge - 1e-9 * max(1.0, abs(edge)))
            score = (x[top] * vector).sum(axis=1)
            best = np.lexsort((ids[top], -score))[:k + 1]
            out.append(pd.DataFrame({"rep": rep, "id": ids[top][best], "score": score[best]}))
        return pd.concat(out)

    keys = ["part", "ib", "qb"]
    hits = (spread(items, "id", "item_blocks", "query_blocks", "ib", "qb").groupBy(*keys)
            .cogroup(spread(probing, "rep", "query_blocks", "item_blocks", "qb", "ib").groupBy(*keys))
            .applyInPandas(search, "rep bigint, id bigint, score double"))
    best = (top_k_per_group(hits, ["rep"], [F.desc("score"), F.col("id")], k + 1, "place").groupBy("rep")
            .agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("near")))
    answers = materialize(same.join(best, "rep").select("vec", "near"), "answers")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return (asked.join(answers, "vec").select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias("vec_id"), F.col("n.score").alias("score")))
