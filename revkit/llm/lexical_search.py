"""Ranked lexical search by dense blocked matrix products.

A tile of queries keeps a compact vocabulary: the terms of its own queries.  A tile of documents
becomes a dense matrix of term impacts over that vocabulary, and one matrix product in double
precision scores every document of the tile for every query.  All numbers are integers, and partial
sums stay below 2**53, so the scores are exact and ties are real ties.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.llm.common import BestRows, materialize, share, size_in_tasks
from revkit.operators.relational import top_k_per_group

#: ASCII letters, lower-cased, digits and all bytes of other characters make terms; the rest parts them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: No impact reaches this: (10**9 * tf) / (1000 * tf + 12 * m) with m above 0.
IMPACT_BOUND = 10**6
LOWEST = np.iinfo(np.int64).min


def terms(text: str | None, piece: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece, so that a very long text needs no list of all of them."""
    data = (text or "").encode().translate(TERM_BYTES)
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + piece)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


def exact_parts(weights: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """Split a matrix of whole numbers into matrices whose rows sum to ``limit`` at most."""
    while weights.any():
        before = np.cumsum(weights, axis=1) - weights
        part = np.clip(limit - before, 0, weights)
        yield part.astype(np.float64)
        weights = weights - part


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text", query_tile: int = 64, doc_tile: int = 1024,
                   pass_terms: int = 1 << 17) -> DataFrame:
    """The ``k`` documents that score highest for each query.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; only scores above 0 count and
    equal scores are ordered by id, a null id first.  A term found ``tf`` times in a document of
    ``n`` terms adds ``w * (10**9 * tf // (1000 * tf + 12 * m))`` for each of its occurrences in the
    query, where ``w`` falls with the number of documents that hold the term and ``m`` grows with
    ``n`` over the mean length.

    A null or blank text has no terms: such a document is never found and such a query finds
    nothing.  Query rows with equal ids make one query.  Repeated documents are ranked as often
    as they occur.  Queries are few beside the documents: about ``pass_terms`` of their terms are
    held in memory at once, and each such block takes a pass over the documents.
    """
    def count_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(item, term, n) for item, text in zip(*(c.to_pylist() for c in batch.columns))
                    for term, n in sum((Counter(part) for part in terms(text)), Counter()).items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.int64(), pa.binary(), pa.int64()))],
                                             ["item", "term", "n"])

    asked = materialize(queries.select(F.col(query_id).cast("bigint"), query_text)
                        .mapInArrow(count_query, "item bigint, term binary, n bigint")
                        .groupBy("item", "term").agg(F.sum("n").alias("n")), "query-terms")
    blocks = 1 + asked.count() // pass_terms
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        chosen = asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toPandas()
        part = search_block(texts, chosen, k, query_tile, doc_tile)
        found = part if found is None else found.unionByName(part)
    return (top_k_per_group(found, ["item"], [F.desc("score"), F.col("doc")], k, "rank")
            .select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score"))


def search_block(texts: DataFrame, chosen: pd.DataFrame, k: int, query_tile: int, doc_tile: int) -> DataFrame:
    """The best documents of every part of ``texts`` for a block of queries held in memory."""
    number, vocabulary = pd.factorize(chosen["term"].map(bytes))
    query, items = pd.factorize(chosen["item"].astype("Int64"), use_na_sentinel=False)
    known = share(texts, {term: i for i, term in enumerate(vocabulary)})

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known()
        for batch in batches:
            length, size, term, tf = [], [0], [], []
            for text in batch.column(1):
                n, counts = 0, Counter()
                for part in terms(text.as_py()):
                    n += len(part)
                    counts.update(map(numbers.get, part))
                counts.pop(None, None)
                term.extend(counts.keys())
                tf.extend(counts.values())
                length.append(n)
                size.append(len(term))
            lists = [pa.ListArray.from_arrays(pa.array(size, pa.int32()), pa.array(values, kind)) for values, kind in ((term, pa.int32()), (tf, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length, pa.int64()), *lists], ["doc", "n", "term", "tf"])

    counted = materialize(texts.mapInArrow(count_terms, "doc bigint, n bigint, term array<int>, tf array<bigint>"), "term-counts")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(known()), np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(held))
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "df"])

    total = counted.filter("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    spread = counted.select("term").mapInArrow(holders, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    df = np.zeros(len(vocabulary), np.int64)
    df[spread["term"]] = spread["df"]
    weight = np.floor(1000 * np.log((2 * total["docs"] + 2) / (2 * df + 1))).astype(np.int64)
    worth = weight[number] * chosen["n"].to_numpy(np.int64)
    asked = share(texts, (query, number, worth, [None if pd.isna(i) else int(i) for i in items], len(vocabulary), total["docs"], total["terms"]))

    def tiles(query: np.ndarray, number: np.ndarray, worth: np.ndarray, terms: int):
        """For each tile of queries the column of every term and the exact parts of its weights."""
        for first in range(0, query.max(initial=-1) + 1, query_tile):
            mine = (query >= first) & (query < first + query_tile)
            own, column = np.unique(number[mine], return_inverse=True)
            weights = np.zeros((query[mine].max() - first + 1, len(own)), np.int64)
            weights[query[mine] - first, column] = worth[mine]
            columns = np.full(terms, -1)
            columns[own] = np.arange(len(own))
            yield columns, list(exact_parts(weights, 2**53 // IMPACT_BOUND)), BestRows(len(weights), k, 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, number, worth, items, size, docs, terms = asked()
        wanted = list(tiles(query, number, worth, size))
        for batch in batches:
            for first in range(0, len(batch), doc_tile):
                tile = batch.slice(first, doc_tile)
                ids = tile.column(0).fill_null(LOWEST).to_numpy()
                row = np.repeat(np.arange(len(tile)), tile.column(2).value_lengths().to_numpy())
                term, tf = tile.column(2).flatten().to_numpy(), tile.column(3).flatten().to_numpy()
                m = 75 + 25 * tile.column(1).to_numpy() * docs // terms
                impact = 10**9 * tf // (1000 * tf + 12 * m[row])
                for columns, parts, best in wanted:
                    column = columns[term]
                    held = column >= 0
                    impacts = np.zeros((len(tile), parts[0].shape[1] if parts else 0))
                    if parts:
                        impacts[row[held], column[held]] = impact[held]
                        scores = sum((part @ impacts.T).astype(np.int64) for part in parts)
                        edge = best.edge
                        if len(tile) > k:
                            edge = np.maximum(edge, np.partition(scores, -k, axis=1)[:, -k])
                        asking, at = np.nonzero(scores >= edge[:, None])
                        best.add(asking, ids[at], scores[asking, at])
        for first, (_, _, best) in enumerate(wanted):
            ids = [items[first * query_tile + q] for q in best.group]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(best.id, mask=best.id == LOWEST), pa.array(best.score)],
                                             ["item", "doc", "score"])

    return size_in_tasks(counted.filter(F.size("term") > 0), total["docs"]).mapInArrow(score, "item bigint, doc bigint, score bigint")
