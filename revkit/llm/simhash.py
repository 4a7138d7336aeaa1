"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint holds, per bit, the majority vote of the document's word shingles.  Two
fingerprints link when few bits differ.  To find links without comparing all pairs, the 64 bits
are cut into one segment more than the allowed distance and laid out as a ring.  For any pair
within the distance there is a segment from which every chain of consecutive segments has at
most its proportional share of the differences: none in the first segment, at most one in the
first two, and so on.  The first two lengths serve as an equality key (the second segment with
one bit masked), the longer chains prune the remaining candidates, and the full Hamming
distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.llm.common import materialize
from revkit.operators.graph import connected_components

SEED = 42
LANES = np.uint64(0x0101010101010101)
#: Groups up to this size are compared pair by pair; larger ones give a spanning forest.
SMALL_GROUP = 32


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``."""
    n = len(hashes)
    if not n:
        return 0
    counts = np.empty((8, 8), dtype=np.int64)
    cuts = np.arange(0, n, 255)  # up to 255 ones fit in a byte
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, cuts)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits((counts * 2 > n).ravel(), bitorder="little").view("<u8")[0])


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text: A-Z lower-cased, XXH64 over word shingles, repeats included.

    A text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return majority_bits(np.array([xxhash.xxh64_intdigest(joined, SEED)], dtype=np.uint64))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.fromiter(
        (digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[shingle - 1:])), np.uint64, len(words) - shingle + 1))


def segments(distance: int) -> list[tuple[int, int]]:
    """(start, width) of the ring's segments, counted from the highest bit."""
    n = distance + 1
    widths = [64 // n + (i < 64 % n) for i in range(n)]
    return [(sum(widths[:i]), w) for i, w in enumerate(widths)]


def _rotated(fp: np.ndarray, start: int) -> np.ndarray:
    return fp if not start else (fp << np.uint64(start)) | (fp >> np.uint64(64 - start))


def _chains_hold(diff: np.ndarray, ring: list[tuple[int, int]], first: int, distance: int) -> np.ndarray:
    """Whether all chains from segment ``first`` keep to their share, up to the whole ring."""
    turned = _rotated(diff, ring[first][0])
    ok, width = np.ones(len(diff), dtype=bool), 0
    for length in range(1, len(ring) + 1):
        width += ring[(first + length - 1) % len(ring)][1]
        ok &= np.bitwise_count(turned >> np.uint64(64 - width)) <= length * distance // len(ring)
    return ok


def _forest(fp: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all of a large group's linked members: at most one per member."""
    rest = np.arange(len(fp))
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(fp[rest] ^ fp[at]) <= distance
            if near.any():
                yield at, rest[near]
                frontier.extend(rest[near])
                rest = rest[~near]


def _links(key: np.ndarray, fp: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs among rows sorted by bucket key."""
    ring = segments(distance)
    cuts = np.flatnonzero(np.diff(key)) + 1
    starts, stops = np.r_[0, cuts], np.r_[cuts, len(key)]
    size = np.repeat(stops - starts, stops - starts)
    tag = (key >> 48).astype(np.int64)
    left, right = [], []
    for lag in range(1, min(SMALL_GROUP, len(key))):
        at = np.flatnonzero((key[:-lag] == key[lag:]) & (size[:-lag] <= SMALL_GROUP))
        if not len(at):
            break
        diff = fp[at] ^ fp[at + lag]
        for first in range(len(ring)):
            mine = tag[at] // 64 == first
            hit = at[mine][_chains_hold(diff[mine], ring, first, distance)]
            left.append(ids[hit])
            right.append(ids[hit + lag])
    for a, b in zip(starts, stops):
        if b - a > SMALL_GROUP:
            for at, near in _forest(fp[a:b], distance):
                left.append(np.full(len(near), ids[a + at]))
                right.append(ids[a + near])
    if not left:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
    return pairs[0], pairs[1]


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints within ``distance`` bits.

    ``prints`` holds distinct fingerprints ``fp`` with an ``id``.  Every pair within the
    distance ends up connected; of a large group of mutually close fingerprints only a
    spanning forest is returned, so the links grow with the rows, not with their square.
    """
    if not 2 <= distance <= 15:
        raise ValueError("distance must lie between 2 and 15 bits")
    ring = segments(distance)
    keys = []
    for i, (start, width) in enumerate(ring):
        after = ring[(i + 1) % len(ring)][1]
        turned = F.expr(f"shiftleft(fp, {start}) | shiftrightunsigned(fp, {64 - start})") if start else F.col("fp")
        chain = F.shiftrightunsigned(turned, 64 - width - after)
        keys += [chain.bitwiseAND(F.lit(~(1 << b))).bitwiseOR(F.lit((i * 64 + b) << 48)) for b in range(after)]
    buckets = prints.select("id", "fp", F.explode(F.array(*keys)).alias("key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def found(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            src, dst = _links(rows[0], rows[1].view(np.uint64), rows[2], distance)
            return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

        for batch in batches:
            rows = tuple(batch.column(c).to_numpy() for c in ("key", "fp", "id"))
            if not len(rows[0]):
                continue
            last = int(np.searchsorted(rows[0], rows[0][-1]))  # the last group may go on
            if last or (held and held[-1][0][-1] != rows[0][0]):
                held.append(tuple(x[:last] for x in rows))
                yield found(tuple(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append(tuple(x[last:] for x in rows))
        if held:
            yield found(tuple(np.concatenate(x) for x in zip(*held)))

    return (buckets.repartition("key").sortWithinPartitions("key")
            .mapInArrow(search, "src bigint, dst bigint").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint every document and group those linked through at most ``distance`` bits.

    Returns one row per input row: ``doc_id``, ``fp`` (64 bits as a signed long),
    ``component_id``, the smallest id reachable over links, its own included, and ``text_hash``.  Copies share a
    fingerprint and enter the search once.  Null, empty and blank texts have fingerprint 0 and
    link like any other.  Rows with a null id get a fingerprint and the component of the other
    rows near it, or null if there are none.
    """
    @F.pandas_udf("bigint")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], dtype=np.uint64).view(np.int64))

    hashed = materialize(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                                     simhash(F.col(text_col)).alias("fp")), "fingerprints")
    prints = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("id")).filter("id IS NOT NULL"), "distinct-prints")
    groups = connected_components(prints.select("id"), link_fingerprints(prints, distance))
    components = materialize(prints.join(groups, "id").select("fp", F.col("component").alias("component_id")), "components")
    return hashed.join(components, "fp", "left").select("doc_id", "fp", "component_id", "text_hash")


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate group, the one with the smallest id.

    Different texts that share an id are judged each on its own.  Rows without an id stay.  Which
    documents go is stored first: Spark then knows the size of that list, and while it is small no
    text is shuffled.
    """
    groups = near_duplicates(docs, shingle, distance, id_col, text_col)
    dropped = materialize(groups.filter("doc_id <> component_id")
                          .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text")), "near-copies")
    rows = docs.select(F.struct("*").alias("_doc"), F.col(id_col).cast("bigint").alias("_id"), F.xxhash64(text_col).alias("_text"))
    return rows.join(dropped, ["_id", "_text"], "left_anti").select("_doc.*")
