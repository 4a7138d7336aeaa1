"""The products with the highest scores for each user, by the inner product of their factors.

Products are ordered by the length of their factors and cut into bands.  The longest few give every
user a score that the best ones reach at least, and no product shorter than that can change them: a
user only meets the bands that are long enough.  The more products there are, the smaller is the
share that a user meets.  Users meet a band in blocks, and within such a pair most products are
ruled out for many users at once: users are grouped by the direction of their factors, and a product
whose angle to the whole group is too wide for its length cannot reach any of its users' best
scores.  What is left is scored, so the result is that of scoring every pair.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.operators.relational import top_k_per_group, with_global_position

# Shipped to Python workers by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLACK = np.float32(1e-5)  # more than single precision can be off, as a share of the longest item


def best_of_block(users: np.ndarray, items: np.ndarray, names: np.ndarray, k: int,
                  group_size: int = 128, probes: int = 256, cells: int = 1 << 20,
                  least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(user row, item row, score) of each user's ``k`` highest inner products, ties to the smaller name.

    With ``least``, scores per unit of the users' length, lower ones may be left out.

    Each group's users are first scored against the ``probes`` items nearest to its centre, which
    gives every user a score that the best ``k`` reach at least.  At most about ``cells`` scores are
    held at a time.
    """
    k = min(k, len(items))
    by_length = np.argsort(-np.linalg.norm(items, axis=1), kind="stable")
    sorted_items = items[by_length].astype(np.float32)
    length = np.linalg.norm(sorted_items, axis=1)
    by_name = np.empty(len(names), np.int64)
    by_name[np.argsort(names, kind="stable")] = np.arange(len(names))
    norm = np.linalg.norm(users, axis=1)
    unit = (users / np.where(norm > 0, norm, 1.0)[:, None]).astype(np.float32)
    slack = SLACK * max(length[0], np.float32(1e-30))

    still = np.flatnonzero(norm == 0)  # every item scores 0
    first = np.argsort(by_name)[:k]
    found = [(np.repeat(still, k), np.tile(first, len(still)))]
    moving = np.flatnonzero(norm > 0)
    centres = unit[moving[::group_size]]
    step = max(1, cells // max(1, len(centres)))
    nearest = [(unit[moving[at:at + step]] @ centres.T).argmax(axis=1) for at in range(0, len(moving), step)]
    group = np.concatenate(nearest) if nearest else np.zeros(0, np.int64)
    members = np.split(moving[np.argsort(group, kind="stable")], np.cumsum(np.bincount(group, minlength=len(centres)))[:-1]) if len(moving) else []
    for centre, mine in zip(centres, members):
        if not len(mine):
            continue
        along = sorted_items[:1 << 15] @ centre
        near = np.argpartition(-along, min(max(probes, k), len(along)) - 1)[:max(probes, k)]
        reach = np.concatenate([np.partition(unit[part] @ sorted_items[near].T, -k, axis=1)[:, -k]
                                for part in np.array_split(mine, 1 + len(mine) * len(near) // cells)])
        reach = (reach if least is None else np.maximum(reach, least[mine].astype(np.float32))) - slack
        cos = np.clip((unit[mine] @ centre).min(), -1, 1)
        sin = np.sqrt(1 - cos * cos)
        # No user of the group is nearer to an item than the angle to the centre less the group's own.
        long = np.searchsorted(-length, -reach.min(), side="right")
        far, size = sorted_items[:long] @ centre, length[:long]
        most = np.where(far >= cos * size, size, cos * far + sin * np.sqrt(np.maximum(size * size - far * far, 0)))
        able = np.flatnonzero(most >= reach.min() - slack)
        if not len(able):
            continue
        rivals = sorted_items[able].T
        parts = 1 + len(mine) * len(able) // cells
        for part, enough in zip(np.array_split(mine, parts), np.array_split(reach, parts)):
            # Few scores are left, and NumPy finds those much faster in a flat array.
            row, col = np.divmod(np.flatnonzero((unit[part] @ rivals >= enough[:, None]).ravel()), len(able))
            found.append(_first_k(users, items, by_name, part[row], by_length[able[col]], k))
    row, col = (np.concatenate(side) for side in zip(*found))
    return row, col, _scores(users, items, row, col)


def _scores(users: np.ndarray, items: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", users[row], items[col]).astype(np.float32)


def _first_k(users: np.ndarray, items: np.ndarray, by_name: np.ndarray, row: np.ndarray, col: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((by_name[col], -_scores(users, items, row, col), row))
    row, col = row[order], col[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], col[kept]


def with_reach(users: DataFrame, longest: np.ndarray, tops: list[float], k: int) -> DataFrame:
    """Add ``reach``, per unit of a user's length a score that the best ``k`` reach, and ``bands``.

    ``longest`` holds the factors of a bounded number of long items.  ``bands`` is the number of
    bands whose longest item, given by ``tops`` in descending order, may still reach that score.
    """
    probes, edges = longest.astype(np.float32).T, -np.array(tops)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            reach = np.full(len(pdf), -np.inf)
            if len(pdf) and probes.shape[1] >= k:
                vecs = np.vstack(pdf["vec"].to_numpy())
                norm = np.linalg.norm(vecs, axis=1)
                unit = (vecs / np.where(norm > 0, norm, 1.0)[:, None]).astype(np.float32)
                for part in np.array_split(np.arange(len(pdf)), 1 + len(pdf) // 256):
                    reach[part] = np.partition(unit[part] @ probes, -k, axis=1)[:, -k]
                reach[norm == 0] = -np.inf  # every item scores 0, so all names count
            yield pdf.assign(reach=reach, bands=np.searchsorted(edges, SLACK * tops[0] - reach, side="right").astype(np.int32))

    return users.mapInPandas(run, "id string, vec array<double>, reach double, bands int")


def banded_blocks(users: DataFrame, items: DataFrame, k: int, block_rows: int, band_rows: int, probes: int) -> DataFrame:
    """(band, block, side, id, vec, reach): each block of users together with each band it needs once.

    Rows with equal ``band`` and ``block`` belong together; ``side`` is 0 for users.
    """
    vec = F.col("vec").cast("array<double>")
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x))
    placed = with_global_position(items.select("id", vec.alias("vec")).withColumn("length", length), [F.desc("length"), F.asc("id")],
                                  position="place", start=0, kind="bigint").withColumn("band", F.floor(F.col("place") / band_rows).cast("int"))
    tops = [r["top"] for r in placed.groupBy("band").agg(F.max("length").alias("top")).orderBy("band").collect()]
    longest = [r["vec"] for r in placed.filter(F.col("place") < probes).select("vec").collect()]
    reached = with_reach(users.select("id", vec.alias("vec")), np.array(longest, ndmin=2), tops or [0.0], k).checkpoint(eager=True)
    needing = {r["bands"]: r["count"] for r in reached.groupBy("bands").count().collect()}
    blocks = F.array(*[F.lit(math.ceil(sum(n for bands, n in needing.items() if bands > band) / block_rows)) for band in range(len(tops) or 1)])
    lhs = (reached.filter("bands > 0").withColumn("band", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)))
           .select("band", F.pmod(F.xxhash64("id"), blocks[F.col("band")]).cast("int").alias("block"), F.lit(0).alias("side"), "id", "vec", "reach"))
    rhs = (placed.filter(blocks[F.col("band")] > 0)
           .select("band", F.explode(F.sequence(F.lit(0), blocks[F.col("band")] - 1)).alias("block"), F.lit(1).alias("side"), "id", "vec",
                   F.lit(None).cast("double").alias("reach")))
    return lhs.unionByName(rhs)


def highest_scores(users: DataFrame, items: DataFrame, k: int, block_rows: int = 1 << 16, band_rows: int = 1 << 17,
                   probes: int = 1 << 12) -> DataFrame:
    """(user_id, position, product_id, score): each user's ``k`` products of the highest inner product.

    Both frames have columns ``id`` (string) and ``vec``; ties go to the smaller product id.
    """
    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = pdf[pdf["side"] == 0], pdf[pdf["side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame({"user_id": [], "product_id": [], "score": []}).astype({"user_id": object, "product_id": object})
        names = right["id"].to_numpy()
        row, col, score = best_of_block(np.vstack(left["vec"].to_numpy()), np.vstack(right["vec"].to_numpy()), names, k,
                                        least=left["reach"].to_numpy())
        return pd.DataFrame({"user_id": left["id"].to_numpy()[row], "product_id": names[col], "score": score})

    found = (banded_blocks(users, items, k, block_rows, band_rows, probes).groupBy("band", "block")
             .applyInPandas(best, "user_id string, product_id string, score float"))
    return (top_k_per_group(found, ["user_id"], [F.desc("score"), F.asc("product_id")], k)
            .select("user_id", "position", "product_id", "score"))
