"""Removal of passages that documents with smaller ids already hold.

A passage is any string of ``length`` bytes.  Texts are packed into blocks, and every passage gets
a key that depends on its bytes alone: the least hash of the strings two thirds as long inside it.  Passages
with a key that no other document has are settled at once.  The others meet by key, and there a
Burrows-Wheeler transform of their text is searched breadth first: strings grow backwards by
one byte a step, so common prefixes of neighbouring suffixes show in order of their length.  The
search stops at ``length``; suffixes not told apart by then start with the same passage.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.llm.common import materialize
from revkit.session import fresh_path

#: Bytes that UTF-8 never uses: one between texts, one after the last of them.
GAP, END = b"\xfe", b"\xff"


def hash_at(text: np.ndarray, length: int, places: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A 64-bit hash of the ``length`` (at least 8) bytes from every position, or some, of a text on."""
    n = len(text) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    value = np.uint64(0)
    for at in [*range(0, length - 8, 8), length - 8]:
        value = value ^ np.ndarray(n, "<u8", text.data, at, (1,))[places]
        value *= np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
    return value


def passage_keys(text: np.ndarray, length: int) -> np.ndarray:
    """The least hash of the seeds, strings about two thirds as long, in each passage of a text."""
    seed = length * 2 // 3 // 8 * 8
    low, width, have = hash_at(text, seed), length - seed + 1, 1
    while 2 * have <= width:
        low, have = np.minimum(low[:-have], low[have:]), 2 * have
    return np.minimum(low[:len(low) - (width - have)], low[width - have:])


def keyed_runs(text: np.ndarray, ends: np.ndarray, alive: np.ndarray, length: int, piece: int = 1 << 20):
    """Runs of neighbouring passages with one key: key, start, number of passages, document.

    ``ends`` tells where each document ends; those not ``alive`` are left out.
    """
    found = []
    for first in range(0, max(len(text) - length + 1, 0), piece):
        keys = passage_keys(np.ascontiguousarray(text[first:first + piece + length - 1]), length)
        at = np.arange(first, first + len(keys))
        doc = np.searchsorted(ends, at, side="right")
        valid = (at + length <= ends[doc]) & alive[doc]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1]) | (valid[1:] != valid[:-1])
        start = np.flatnonzero(new)
        count, start = np.diff(np.r_[start, len(keys)])[valid[start]], start[valid[start]]
        found.append((keys[start], start + first, count, doc[start]))
    return [np.concatenate(part) for part in zip(*found)] if found else [np.zeros(0, t) for t in (np.uint64, int, int, int)]


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of a text in the order of at least their first ``depth`` bytes."""
    n = len(text)
    key = np.ndarray(n, ">u8", np.r_[text, np.zeros(8, np.uint8)].data, 0, (1,)).astype(np.uint64)
    order = np.argsort(key).astype(np.int32)
    slot, left, key, have = np.arange(n, dtype=np.int32), order, key[order], 8
    rank = np.zeros(n + 2 * depth + 8, np.uint32)
    while len(left):
        new = np.ones(len(key), bool)
        np.not_equal(key[1:], key[:-1], out=new[1:])
        rank[left] = slot[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))] + 1
        if have >= depth:
            break
        tied = ~new
        tied[:-1] |= ~new[1:]
        slot, left = slot[tied], left[tied]
        key = (rank[left].astype(np.uint64) << np.uint64(32)) | rank[left + have]
        inner = np.argsort(key)
        key, left, have = key[inner], left[inner], 2 * have
        order[slot] = left
    return order


def passage_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of a text, and the places where a new passage of ``length`` bytes begins.

    The last byte must occur nowhere else.  An interval holds all suffixes that start with one
    string.  Each step puts every possible byte before that string; an interval is followed
    further only while its end was not yet known as a border.
    """
    n = len(text)
    order = sort_suffixes(text, length)
    last = text[order - 1]
    by = np.argsort(last, kind="stable").astype(np.int32)
    step = np.empty(n, np.int32)
    step[by] = np.arange(n, dtype=np.int32)
    edge = np.flatnonzero(np.diff(last[by])) + 1
    before, after = np.full(n, -1, np.int32), np.full(n, n, np.int32)
    before[by[1:]], after[by[:-1]] = by[:-1], by[1:]
    before[by[np.r_[0, edge]]], after[by[np.r_[edge - 1, n - 1]]] = -1, n
    border = np.zeros(n + 1, bool)
    low, high = np.r_[0, edge], np.r_[edge, n]
    border[0] = border[high] = True
    for _ in range(length - 1):
        size = high - low
        at = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
        low, high = (np.sort(step[at[before[at] < np.repeat(low, size)]]),
                     np.sort(step[at[after[at] >= np.repeat(high, size)]]) + 1)
        fresh = ~border[high]
        low, high = low[fresh], high[fresh]
        border[high] = True
        if not len(low):
            break
    return order, border[:n]


def first_owners(segments: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The least owner of the passage at every position of some segments, and where each starts."""
    if not segments:
        return owners, owners
    text = np.frombuffer(GAP.join(segments) + END, np.uint8)
    size = np.array([len(s) for s in segments]) + 1
    start = np.cumsum(size) - size
    order, border = passage_classes(text, length)
    whole = np.arange(len(text)) + length < np.repeat(start + size, size)
    owner = np.where(whole, np.repeat(owners, size), np.iinfo(np.int64).max)[order]
    begin = np.flatnonzero(border)
    least = np.empty(len(text), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner, begin), np.diff(np.r_[begin, len(text)]))
    return least, start


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The indexes of the keys of each bucket."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cut = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cut) if len(order) else []:
        yield int(bucket[part[0]]), part


def texts_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """The blocks of a batch, one at a time, with their text unpacked."""
    for i in range(len(batch)):
        row = batch.slice(i, 1).to_pylist()[0]
        yield row | {"text": expand(row["text"])}


def batch_of(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))


def pack_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Documents in blocks: ids, where each text ends, a digest of each, and all texts as one.

    The blocks are stored by number, so that what is found out about them joins them in place.
    """
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            wide = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
            edges = np.frombuffer(texts.buffers()[1], wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
            data = texts.buffers()[2] or pa.py_buffer(b"")
            cuts = np.flatnonzero(np.diff((edges[1:] - edges[0]) // block_bytes)) + 1
            for first, stop in zip(np.r_[0, cuts], np.r_[cuts, len(texts)]) if len(texts) else []:
                text = data[edges[first]:edges[stop]].to_pybytes()
                ends = edges[first + 1:stop + 1] - edges[first]
                marks = [hashlib.blake2b(text[a:b], digest_size=16).digest() for a, b in zip(np.r_[0, ends[:-1]], ends)]
                yield batch_of([(ids[first:stop].to_pylist(), ends.tolist(), marks, squeeze(text))], ids=pa.list_(pa.int64()),
                               ends=pa.list_(pa.int64()), digests=pa.list_(pa.binary()), text=pa.binary())

    blocks = (docs.mapInArrow(pack, "ids array<bigint>, ends array<bigint>, digests array<binary>, text binary")
              .withColumn("block", F.monotonically_increasing_id()))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name, path = f"text_blocks_{uuid.uuid4().hex[:12]}", fresh_path(spark, "corpus", "text-blocks")
    (blocks.repartition(buckets, "block").write.bucketBy(buckets, "block").sortBy("block")
     .option("path", path).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its entry in the catalogue; the frame reads the files
    return stored


def owner_of(ids: list[int | None]) -> np.ndarray:
    return np.array([np.iinfo(np.int64).min if i is None else i for i in ids], np.int64)


def squeeze(data: bytes) -> bytes:
    """Data with its length, compressed before it is stored or sent."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def numbers(parts, kind) -> np.ndarray:
    """Numbers from the binary values of several rows."""
    return np.frombuffer(b"".join(parts), kind)


def remove_shared_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                           block_bytes: int = 1 << 21, common: int = 256) -> DataFrame:
    """Cut every passage that also starts in a document with a smaller id.

    Texts are compared as UTF-8 bytes; ``length`` is at least 16.  Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``spans`` (start and end of each maximal removed run of bytes) and
    ``kept`` (the remaining bytes).  Passages are judged on the whole input, not on what is left of
    it, and never reach across documents.  A null text is empty; a null id is smaller than all
    others.  Rows with equal ids do not remove each other's passages.  No rows give no rows.

    Keys that occur in ``common`` or more blocks would gather too many different surroundings in
    one place, so there each passage is compared under a key of its own.
    """
    if length < 16:
        raise ValueError("passages need at least 16 bytes")
    blocks = pack_blocks(docs.select(F.col(id_col).cast("bigint").alias("id"),
                                     F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")), block_bytes)
    total = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    key_buckets, text_buckets = 1 + (total >> 25), 1 + (total >> 22)

    # Of equal texts only the one with the least id is searched; the others go as a whole.
    each = (blocks.select("block", F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "doc"))
            .select("block", "place", "doc.digests", F.coalesce("doc.ids", F.lit(-(1 << 63))).alias("owner")))
    copies = (each.join(each.groupBy("digests").agg(F.min("owner").alias("first")), "digests").filter("first < owner")
              .groupBy("block").agg(F.collect_list("place").alias("copies")))
    copies = materialize(copies, "copied-texts")

    def runs_of(row: dict):
        text, ends, owners = np.frombuffer(row["text"], np.uint8), np.array(row["ends"]), owner_of(row["ids"])
        alive = np.ones(len(ends), bool)
        alive[row["copies"] or []] = False
        key, start, count, doc = keyed_runs(text, ends, alive, length)
        order = np.argsort(key, kind="stable")
        unique = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0][:len(key)])
        size = np.diff(np.r_[unique, len(key)])
        shared = np.zeros(len(key), bool)
        if len(key):
            inside = owners[doc[order]]
            shared[order] = np.repeat(np.minimum.reduceat(inside, unique) < np.maximum.reduceat(inside, unique), size)
        return key, start, count, owners[doc], shared, key[order][unique]

    def short(keys: np.ndarray) -> np.ndarray:
        # Keys that agree by chance in these bits only cause a comparison in vain.
        return (keys // np.uint64(key_buckets)).astype(np.uint32)

    def offer_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in texts_of(batch):
                keys = runs_of(row)[-1]
                rows = [(bucket, row["block"], short(keys[part]).tobytes()) for bucket, part in by_bucket(keys, key_buckets)]
                if rows:
                    yield batch_of(rows, bucket=pa.int64(), block=pa.int64(), keys=pa.binary())

    def find_shared(rows: pd.DataFrame) -> pd.DataFrame:
        keys = numbers(rows["keys"], np.uint32)
        held = np.repeat(np.arange(len(rows)), rows["keys"].str.len() // 4)
        order = np.argsort(keys, kind="stable")
        start = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        size = np.diff(np.r_[start, len(keys)])
        spread = np.empty(len(keys), np.int64)
        spread[order] = np.repeat(size, size)
        bounds = np.searchsorted(held, np.arange(len(rows) + 1))
        out = [(rows["block"].iat[i], rows["bucket"].iat[i], keys[a:b][spread[a:b] > 1].tobytes(), keys[a:b][spread[a:b] >= common].tobytes())
               for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if (spread[a:b] > 1).any()]
        return pd.DataFrame(out, columns=["block", "bucket", "shared", "common"])

    with_copies = blocks.join(copies.hint("shuffle_hash"), "block", "left")
    shared = (with_copies.select("block", "ids", "ends", "text", "copies").mapInArrow(offer_keys, "bucket bigint, block bigint, keys binary")
              .groupBy("bucket").applyInPandas(find_shared, "block bigint, bucket bigint, shared binary, common binary")
              .groupBy("block").agg(F.collect_list(F.struct("bucket", "shared", "common")).alias("known")))
    shared = materialize(shared, "shared-keys")

    def offer_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in texts_of(batch):
                key, start, count, owner, wanted, _ = runs_of(row)
                bucket, brief = (key % np.uint64(key_buckets)).astype(np.uint64), short(key)
                code = bucket << np.uint64(32) | brief
                known = row["known"] or []

                def among(name: str) -> np.ndarray:
                    found = [np.frombuffer(k[name], np.uint32) | np.uint64(k["bucket"]) << np.uint64(32) for k in known]
                    return np.isin(code, np.concatenate(found)) if found else np.zeros(len(code), bool)

                wanted, hot = wanted | among("shared"), among("common")
                split = np.flatnonzero(hot)
                if len(split):  # every passage of a common key by itself
                    places = np.concatenate([np.arange(a, a + c) for a, c in zip(start[split], count[split])])
                    own = hash_at(np.frombuffer(row["text"], np.uint8), length, places)
                    rest = wanted & ~hot
                    key, start = np.r_[key[rest], own], np.r_[start[rest], places]
                    owner = np.r_[owner[rest], np.repeat(owner[split], count[split])]
                    count = np.r_[count[rest], np.ones(len(places), int)]
                else:
                    key, start, count, owner = key[wanted], start[wanted], count[wanted], owner[wanted]
                if not len(key):
                    continue
                numbered: dict[bytes, int] = {}
                text, ends = row["text"], start + count + length - 1
                which = np.array([numbered.setdefault(text[a:b], len(numbered)) for a, b in zip(start.tolist(), ends.tolist())], np.uint32)
                segments = list(numbered)
                least, keys = np.full(len(segments), np.iinfo(np.int64).max), np.zeros(len(segments), np.uint64)
                np.minimum.at(least, which, owner)
                keys[which] = key
                rows = [(-1, row["block"], which.tobytes(), squeeze(start.astype(np.int64).tobytes()), (ends - start).astype(np.uint32).tobytes(), None, None)]
                for number, part in by_bucket(keys, text_buckets):
                    chosen = [segments[i] for i in part]
                    rows.append((number, row["block"], part.astype(np.uint32).tobytes(), squeeze(least[part].tobytes()),
                                 np.array([len(s) for s in chosen], np.uint32).tobytes(), (keys[part] >> np.uint64(32)).astype(np.uint32).tobytes(),
                                 squeeze(b"".join(chosen))))
                yield batch_of(rows, bucket=pa.int64(), block=pa.int64(), segment=pa.binary(), place=pa.binary(), size=pa.binary(), key=pa.binary(), text=pa.binary())

    def find_repeats(rows: pd.DataFrame) -> pd.DataFrame:
        size, owner = numbers(rows["size"], np.uint32).astype(np.int64), numbers(map(expand, rows["place"]), np.int64)
        text, ends = b"".join(map(expand, rows["text"])), np.cumsum(size)
        numbered: dict[bytes, int] = {}
        which = np.array([numbered.setdefault(text[a:b], len(numbered)) for a, b in zip((ends - size).tolist(), ends.tolist())])
        least = np.full(len(numbered), np.iinfo(np.int64).max)
        np.minimum.at(least, which, owner)
        # A segment that no other segment shares its key with has nothing to be compared with.
        key = np.zeros(len(numbered), np.uint32)
        key[which] = numbers(rows["key"], np.uint32)
        _, group, members = np.unique(key, return_inverse=True, return_counts=True)
        met = members[group] > 1
        begin = np.zeros(len(numbered), np.int64)
        first, begin[met] = first_owners([s for s, m in zip(numbered, met) if m], least[met], length)
        count = size - length + 1
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        lowest, compared = np.repeat(least[which], count), np.repeat(met[which], count)
        lowest[compared] = first[(np.repeat(begin[which], count) + inner)[compared]]
        gone = lowest < np.repeat(owner, count)
        edge = np.diff(np.r_[0, gone]) != 0
        edge[np.cumsum(count) - count] |= gone[np.cumsum(count) - count]
        start = np.flatnonzero(edge & gone)
        stop = np.r_[np.flatnonzero(np.r_[edge, True])]
        stop = stop[np.searchsorted(stop, start, side="right")]
        held = np.repeat(np.arange(len(rows)), rows["segment"].str.len() // 4)
        within = np.searchsorted(np.cumsum(count), start, side="right")
        segment = numbers(rows["segment"], np.uint32)[within]
        bounds = np.searchsorted(held[within], np.arange(len(rows) + 1))
        out = [(rows["block"].iat[i], segment[a:b].tobytes(), inner[start[a:b]].tobytes(), (stop - start)[a:b].tobytes())
               for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
        return pd.DataFrame(out, columns=["block", "segment", "first", "count"])

    segments = materialize(
        with_copies.join(shared.hint("shuffle_hash"), "block", "left").select("block", "ids", "ends", "text", "copies", "known")
        .mapInArrow(offer_segments, "bucket bigint, block bigint, segment binary, place binary, size binary, key binary, text binary"),
        "segments")
    repeats = (segments.filter("bucket >= 0").groupBy("bucket")
               .applyInPandas(find_repeats, "block bigint, segment binary, first binary, count binary")
               .groupBy("block").agg(F.collect_list(F.struct("segment", "first", "count")).alias("repeats")))
    places = segments.filter("bucket < 0").select("block", "segment", "place", "size")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in texts_of(batch):
                yield cut_block(row, length)

    return (with_copies.join(places.hint("shuffle_hash"), "block", "left").join(materialize(repeats, "repeats").hint("shuffle_hash"), "block", "left")
            .select("ids", "ends", "text", "copies", "segment", "place", "size", "repeats")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"))


def cut_block(row: dict, length: int) -> pa.RecordBatch:
    """The documents of a block without the passages found to be held elsewhere."""
    text, ends = np.frombuffer(row["text"], np.uint8), np.array(row["ends"], np.int64)
    begins, owners = np.r_[0, ends[:-1]], owner_of(row["ids"])
    copied = np.array(row["copies"] or [], np.int64)
    copied = copied[ends[copied] - begins[copied] >= length]
    starts, stops = [begins[copied]], [ends[copied]]
    if row["segment"]:
        which, place = np.frombuffer(row["segment"], np.uint32), np.frombuffer(expand(row["place"]), np.int64)
        owner = owners[np.searchsorted(ends, place, side="right")]
        least = np.full(which.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, which, owner)
        # A segment that this block has in a document with a smaller id goes as a whole ...
        later = owner > least[which]
        starts.append(place[later])
        stops.append(place[later] + np.frombuffer(row["size"], np.uint32)[later])
        # ... and from the others go the passages that other blocks hold.
        found = row["repeats"] or []
        segment = numbers([r["segment"] for r in found], np.uint32)
        first, count = (numbers([r[name] for r in found], np.int64) for name in ("first", "count"))
        order = np.argsort(segment, kind="stable")
        which, place = which[~later], place[~later]
        low, high = (np.searchsorted(segment[order], which, side=side) for side in ("left", "right"))
        runs = order[np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low) + np.arange((high - low).sum())]
        starts.append(np.repeat(place, high - low) + first[runs])
        stops.append(starts[-1] + count[runs] + length - 1)
    change = np.bincount(np.concatenate(starts), minlength=len(text) + 1) - np.bincount(np.concatenate(stops), minlength=len(text) + 1)
    gone = np.cumsum(change[:-1]) > 0
    edge = np.diff(np.r_[False, gone]) != 0
    edge[begins[begins < len(text)]] |= gone[begins[begins < len(text)]]
    start = np.flatnonzero(edge & gone)
    border = np.union1d(np.flatnonzero(np.r_[edge, True]), begins)
    stop = border[np.searchsorted(border, start, side="right")]
    left = np.r_[0, np.cumsum(~gone)]
    own = begins[np.searchsorted(ends, start, side="right")]
    spans = pa.StructArray.from_arrays([pa.array(start - own), pa.array(stop - own)], ["start", "end"])
    kept = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(left[np.r_[0, ends]].astype(np.int32)), pa.py_buffer(text[~gone].tobytes())])
    return pa.RecordBatch.from_arrays(
        [pa.array(row["ids"], pa.int64()), pa.array(ends - begins),
         pa.ListArray.from_arrays(np.searchsorted(start, np.r_[0, ends]).astype(np.int32), spans), kept],
        ["doc_id", "n_bytes", "spans", "kept"])
