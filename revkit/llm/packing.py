"""Packing documents into training sequences by cutting-stock column generation.

Every document becomes token ids and an end id, cut into pieces of at most one sequence.  Only
the last piece of a document is shorter; rounded up to a few tokens, the pieces' lengths form a
histogram of at most a few hundred classes, whatever the size of the corpus.  A linear program
over patterns (how many pieces of each class share a sequence) finds how often to use each
pattern; new patterns come from a knapsack over the classes' current prices.  The rounded
pattern counts are laid over the documents in rank order, which tells every piece its sequence
without looking at any other piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revkit.llm.common import materialize
from revkit.llm.tokenizing import PieceCache, WordEncoder, tokenizer_text
from revkit.operators.relational import with_global_position

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern of the highest total price that fits: an unbounded knapsack."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        value[room] = value[room - 1]
        if fits:
            totals = prices[:fits] + value[room - sizes[:fits]]
            at = int(totals.argmax())
            if totals[at] > value[room]:
                value[room], choice[room] = totals[at], at
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3,
                  rounds: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to use each, covering ``demand`` exactly.

    ``sizes`` are distinct and ascending.  Column generation stops when the linear program is
    within ``gap`` of its lower bound.  Counts are rounded down; what that leaves over, a few
    pieces per pattern, is packed first-fit, largest first.
    """
    basis = np.diag((capacity // sizes).astype(float))
    inverse, amounts = np.linalg.inv(basis), demand / np.diag(basis)
    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        pattern = best_pattern(prices, sizes, capacity)
        worth = float(prices @ pattern)
        if worth <= 1 + gap:  # total / worth is a lower bound of the optimum
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        amounts = np.maximum(amounts - ratios[out] * step, 0)
        amounts[out] = ratios[out]
        basis[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    counts = np.floor(amounts + 1e-9).astype(np.int64)
    patterns = basis.T.round().astype(np.int64)
    left = demand - counts @ patterns
    while (left < 0).any():  # rounding noise: take back a use of a pattern that overshoots
        counts[np.flatnonzero((patterns[:, left < 0] > 0).any(axis=1) & (counts > 0))[0]] -= 1
        left = demand - counts @ patterns
    room: list[int] = []
    extra: list[np.ndarray] = []
    for at in range(len(sizes) - 1, -1, -1):
        for _ in range(int(left[at])):
            size = int(sizes[at])
            where = next((i for i, r in enumerate(room) if r >= size), len(room))
            if where == len(room):
                room.append(capacity)
                extra.append(np.zeros(len(sizes), dtype=np.int64))
            room[where] -= size
            extra[where][at] += 1
    used = counts > 0
    return (np.concatenate([patterns[used], np.array(extra, dtype=np.int64).reshape(-1, len(sizes))]),
            np.concatenate([counts[used], np.ones(len(extra), dtype=np.int64)]))


def slots(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(class, from, to, per sequence, first sequence) for pieces ranked by class.

    The pieces ranked from ``from`` up to but without ``to`` fill that many places of
    consecutive sequences, ``per sequence`` at a time.
    """
    patterns, counts = plan_patterns(sizes, demand, capacity)
    first = np.concatenate([[0], np.cumsum(counts)])
    out, rank = [], 0
    for at, size in enumerate(sizes):
        for p in np.flatnonzero(patterns[:, at]):
            n = int(counts[p] * patterns[p, at])
            out.append((int(size), rank, rank + n, int(patterns[p, at]), int(first[p])))
            rank += n
    return out


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str, text_col: str, cached: int) -> DataFrame:
    """Tokenize every document and cut it into pieces of at most ``capacity`` ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # White space separates tokens and is dropped, so words can be encoded one by one.
        words = PieceCache(WordEncoder(shared.value, cached), limit=cached)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                pieces = (text.as_py() or "").replace("\n", " ").split(" ")
                ids = b"".join(map(words.__getitem__, pieces)) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 5, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer_file: str = "word_bpe_49k.json", tokenizer_dir: str | None = None, end_id: int = 2,
         capacity: int = 4096, unit: int = 16, id_col: str = "doc_id", text_col: str = "text", cached: int = 1 << 19) -> DataFrame:
    """Lay all documents into sequences of at most ``capacity`` tokens.

    The tokenizer must drop white space and split words by a pattern.  Returns one row per piece of a document: ``doc_id``,
    ``start`` and ``length`` (which of the document's ids), ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its
    place there).  A null text is an empty one and consists of its end id.  Rows that share an
    id are packed each on their own; an empty table gives an empty result.

    Every task remembers the ids of up to ``cached`` words; fewer take less memory and more time.
    """
    if capacity % unit:
        raise ValueError("capacity must be a multiple of unit")
    spark = docs.sparkSession
    pieces = materialize(
        token_pieces(docs, tokenizer_text(tokenizer_file, tokenizer_dir), end_id, capacity, id_col, text_col, cached)
        .withColumn("class", F.ceil(F.col("length") / unit)), "pieces")
    histogram = sorted((r["class"], r["count"]) for r in pieces.groupBy("class").count().collect())  # capacity / unit rows at most
    places = slots(*(np.array(c, dtype=np.int64) for c in zip(*histogram)), capacity // unit) if histogram else []
    table = spark.createDataFrame(places, "slot_class bigint, low bigint, high bigint, each bigint, first bigint")
    ranked = with_global_position(pieces, [F.col(c) for c in ("class", "doc_id", "start", "ids_crc32")], "rank", 0, "bigint")
    here = (F.col("class") == F.col("slot_class")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = (ranked.join(F.broadcast(table), here)
              .withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each"))))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("bigint").alias("offset"))
