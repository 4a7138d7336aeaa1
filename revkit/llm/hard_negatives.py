"""Hard negatives for contrastive training: close vectors of another label.

Every vector is rotated and stored as a few one-bit codes: the signs of its components, then
the signs of what the codes before leave over, each with its alignment, the inner product of code
and vector.  Counting common bits of these codes and the bit planes of an anchor estimates the
inner product of both vectors, and the Cauchy-Schwarz inequality bounds what the estimate leaves
out.  Only vectors whose interval reaches the wanted scores are multiplied out, in whole numbers,
so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.llm.common import BestRows, materialize, share, size_in_tasks
from revkit.operators.relational import top_k_per_group

PLANES = 8
LOWEST = np.iinfo(np.int64).min


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation, which spreads every vector evenly over its components."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0] if width else np.zeros((0, 0))


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    room = np.zeros((*bits.shape[:-1], -bits.shape[-1] % 64), bool)
    return np.packbits(np.concatenate([bits, room], axis=-1), axis=-1).view(np.uint64)


def one_bit_codes(turned: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes and alignments of rotated vectors, and the length of what they leave over."""
    rest, codes, aligned = turned.copy(), [], []
    for _ in range(levels):
        sign = rest >= 0
        along = np.abs(rest).mean(axis=1) if rest.shape[1] else np.zeros(len(rest))
        rest -= np.where(sign, along[:, None], -along[:, None])
        codes.append(pack_bits(sign))
        aligned.append(along)
    return np.stack(codes, axis=1), np.stack(aligned, axis=1), np.linalg.norm(rest, axis=1)


class AnchorTile:
    """Anchors of one width and label as bit planes, ready to be compared with codes."""

    def __init__(self, values: np.ndarray):
        self.values = values
        turned = values @ rotation(values.shape[1])
        self.low = turned.min(axis=1, initial=0)
        self.step = np.maximum(turned.max(axis=1, initial=0) - self.low, 1e-300) / (2**PLANES - 1)
        level = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = pack_bits((level[:, None, :] >> np.arange(PLANES)[None, :, None]) & 1 > 0)
        near = self.low[:, None] + self.step[:, None] * level
        self.total, self.size, self.off = near.sum(axis=1), np.linalg.norm(turned, axis=1), np.linalg.norm(turned - near, axis=1)

    def intervals(self, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner product of every anchor with every coded vector."""
        guess = np.zeros((len(self.values), len(codes)))
        for level in range(codes.shape[1]):
            common = np.zeros(guess.shape, np.int64)
            for word in range(codes.shape[2]):
                for plane in range(PLANES):
                    common += np.bitwise_count(self.planes[:, plane, word, None] & codes[None, :, level, word]).astype(np.int64) << plane
            ones = np.bitwise_count(codes[:, level]).sum(axis=1)
            # Twice the sum over the code's ones, less the sum over all: the product with its signs.
            guess += (2 * (self.low[:, None] * ones + self.step[:, None] * common) - self.total[:, None]) * aligned[:, level]
        reach = self.off[:, None] * (size + rest) + self.size[:, None] * rest + 1e-9 * self.size[:, None] * size
        return guess - reach, guess + reach


def encode(vectors: DataFrame, levels: int) -> DataFrame:
    """Whole-number vectors with their codes; rows without label or usable vector are left out."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            widths = batch.column("vec").value_lengths().to_numpy()
            for width in np.unique(widths):
                rows = batch.filter(pa.array(widths == width))
                values = np.floor(256 * rows.column("vec").flatten().to_numpy()).reshape(len(rows), width)
                codes, aligned, rest = one_bit_codes(values @ turns.setdefault(width, rotation(width)), levels)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("label"), pa.array(np.full(len(rows), width, np.int64)),
                     *(pa.array([r.tobytes() for r in part]) for part in (values.astype(np.int64), codes, aligned)), pa.array(rest)],
                    ["id", "label", "width", "value", "codes", "aligned", "rest"])

    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("label").isNotNull() & finite)
            .mapInArrow(code, "id bigint, label string, width bigint, value binary, codes binary, aligned binary, rest double"))


def unpack(rows: pd.Series, kind, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), *shape)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, lowest: int = 80, levels: int = 4,
         block: int = 1 << 13, tile: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The closest vectors of another label that are no closer to an anchor than its positives.

    ``anchors`` holds rows of ``vectors``.  Scores are inner products of the vectors times 256,
    rounded down to whole numbers; ties go to the smaller id.  An anchor's positives are the first
    ``positives`` other rows of its label.  For each of them the first ``negatives`` rows of other
    labels are returned whose score is at most the positive's and at least ``lowest`` per cent of
    it: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without a label, without a vector or with a null or non-finite component take no part.
    Vectors of different lengths do not meet.  Rows with the anchor's id are never its positives or
    negatives; an id that occurs in several anchor rows is one anchor, and other repeated rows count
    as often as they occur.  A null id is smaller than all others.  Products must fit in 64 bits.

    ``block`` anchors are held in memory at once; each block takes two passes over the codes.
    """
    def plain(df: DataFrame) -> DataFrame:
        return df.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(int(LOWEST))).alias("id"), F.col(label_col).cast("string").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("vec"))

    stored = materialize(encode(plain(vectors), levels), "vector-codes")
    rows = stored.count()
    single = plain(anchors).filter("label is not null and vec is not null").groupBy("id").agg(F.min(F.struct("label", "vec")).alias("a"))
    asked = materialize(encode(single.select("id", "a.*"), levels).select("id", "label", "width", "value"), "anchors")
    blocks = 1 + asked.count() // block
    found = None
    for number in range(blocks):
        chosen = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toPandas()
        part = mine_block(size_in_tasks(stored, rows), chosen, positives, negatives, lowest, levels, tile)
        found = part if found is None else found.unionByName(part)
    null = F.lit(int(LOWEST))
    return (top_k_per_group(found, ["anchor", "place"], [F.desc("negative_score"), F.col("negative")], negatives, "rank")
            .select(F.nullif("anchor", null).alias("anchor_id"), F.nullif("positive", null).alias("positive_id"), "rank",
                    F.nullif("negative", null).alias("negative_id"), "positive_score", "negative_score"))


def mine_block(stored: DataFrame, chosen: pd.DataFrame, positives: int, negatives: int, lowest: int, levels: int, tile: int) -> DataFrame:
    """Negatives of a block of anchors held in memory, the best of every part of ``stored``."""
    tiles = [(width, label, rows.iloc[at:at + tile]) for (width, label), rows in chosen.groupby(["width", "label"]) for at in range(0, len(rows), tile)]
    tiles = [(width, label, rows["id"].to_numpy(), unpack(rows["value"], np.int64, width)) for width, label, rows in tiles]
    asked = share(stored, tiles)

    def scan(batches: Iterator[pa.RecordBatch], same: bool, look: Callable) -> None:
        """Show each tile of anchors the vectors of its own label, or of all others, with their intervals."""
        wanted = [AnchorTile(values.astype(np.float64)) for _, _, _, values in asked()]
        for batch in batches:
            rows = batch.to_pandas()
            for width, group in rows.groupby("width"):
                ids, labels, rest = group["id"].to_numpy(), group["label"].to_numpy(), group["rest"].to_numpy()
                values, aligned = unpack(group["value"], np.int64, width), unpack(group["aligned"], np.float64, levels)
                codes, size = unpack(group["codes"], np.uint64, levels, -(-width // 64)), np.linalg.norm(values.astype(np.float64), axis=1)
                for number, ((own_width, label, own, _), anchor) in enumerate(zip(asked(), wanted)):
                    at = np.flatnonzero((labels == label) == same)
                    if own_width != width or not len(at):
                        continue
                    low, high = anchor.intervals(codes[at], aligned[at], rest[at], size[at])
                    other = own[:, None] != ids[at]
                    low[~other] = high[~other] = -np.inf

                    def exact(row: np.ndarray, column: np.ndarray) -> np.ndarray:
                        return np.einsum("ij,ij->i", anchor.values.astype(np.int64)[row], values[at[column]])

                    look(number, low, high, exact, ids[at])

    def edge_of(low: np.ndarray, k: int) -> np.ndarray:
        """The ``k``-th highest of the lower bounds: scores below it cannot be among the best ``k``."""
        return np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestRows(len(own), positives, LOWEST) for _, _, own, _ in asked()]

        def look(number, low, high, exact, ids):
            row, column = np.nonzero((high >= np.maximum(edge_of(low, positives), best[number].edge)[:, None]) & (high > -np.inf))
            best[number].add(row, ids[column], exact(row, column))

        scan(batches, True, look)
        for (_, _, own, _), top in zip(asked(), best):
            yield pa.RecordBatch.from_arrays([pa.array(own[top.group]), pa.array(top.id), pa.array(top.score)], ["anchor", "id", "score"])

    near = top_k_per_group(stored.mapInArrow(nearest, "anchor bigint, id bigint, score bigint"), ["anchor"],
                           [F.desc("score"), F.col("id")], positives, "place").toPandas()
    # One row for each anchor of a tile and one column for each place among its positives.
    score = [np.full((len(own), positives), LOWEST) for _, _, own, _ in tiles]
    name = [np.zeros((len(own), positives), np.int64) for _, _, own, _ in tiles]
    at = {anchor: (number, row) for number, (_, _, own, _) in enumerate(tiles) for row, anchor in enumerate(own.tolist())}
    for anchor, positive, value, place in near[["anchor", "id", "score", "place"]].itertuples(index=False):
        number, row = at[anchor]
        score[number][row, place - 1], name[number][row, place - 1] = value, positive
    bounds = share(stored, (score, name))

    def harder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, name = bounds()
        best = [BestRows(s.size, negatives, LOWEST) for s in score]

        def look(number, low, high, exact, ids):
            for place in range(positives):
                top = score[number][:, place, None]
                mine = np.arange(len(top)) * positives + place
                sure = np.where((high <= top) & (low >= lowest / 100 * top), low, -np.inf)
                least = np.maximum(np.maximum(edge_of(sure, negatives), best[number].edge[mine])[:, None], lowest / 100 * top - 1)
                row, column = np.nonzero((high >= least) & (low <= top) & (top > LOWEST) & (high > -np.inf))
                value, most = exact(row, column), top[row, 0]
                kept = (lowest * most <= 100 * value) & (value <= most)
                best[number].add(mine[row[kept]], ids[column[kept]], value[kept])

        scan(batches, False, look)
        for (_, _, own, _), top, s, n in zip(asked(), best, score, name):
            row, place = np.divmod(top.group, positives)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (own[row], place, n[row, place], s[row, place], top.id, top.score)],
                                             ["anchor", "place", "positive", "positive_score", "negative", "negative_score"])

    return stored.mapInArrow(harder, "anchor bigint, place bigint, positive bigint, positive_score bigint, negative bigint, negative_score bigint")
