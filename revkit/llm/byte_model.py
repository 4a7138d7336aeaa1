"""Scoring texts with a byte model by context-tree weighting.

Every byte is coded as eight binary decisions.  For each decision, the tree holds how often zero
and one followed the last 0, 1, ... 6 bytes of context.  Each context estimates the decision in
the Krichevsky-Trofimov way, and the estimates of all depths are mixed with the weights that
context-tree weighting derives from how well each depth codes the training texts.

Every context of the training texts has its node, so the tree grows with the corpus.  It lives in
a table of grams (a byte after its context): the subtrees below two bytes of context are weighed
apart from each other, and only their sums meet on the driver.  A text's score is the sum of its
grams' costs.  The most frequent grams are broadcast; the others meet their costs in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revkit.llm.common import materialize, share
from revkit.llm.tokenizing import PieceCache

DEPTH = 6  # bytes of context; with the byte itself they fill 56 bits
TOP = 2  # bytes of context that tell the subtrees apart
END = 0xFF  # no byte of UTF-8: ends every text and stands for what precedes it
CHUNK = 1 << 20
WORD, BYTES = 0, 1
ROOT = np.array([[0.0], [1.0], [0.5]])  # mixed so far, weight left, estimate of the deepest known context


def words_of(text: str | None) -> list[bytes]:
    """A-Z lower-cased words between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_key(word: bytes) -> int:
    """64-bit hash of a word as a signed number; the empty word is the end of a text."""
    return int(np.uint64(xxhash.xxh64_intdigest(word)).view(np.int64))


def context_grams(words: list[bytes]) -> Iterator[np.ndarray]:
    """Per byte of a text and its end: the six bytes before it, nearest first, and the byte, packed."""
    data = np.frombuffer(bytes([END]) * (DEPTH + 1) + b" ".join(words) + bytes([END]), dtype=np.uint8)
    windows = np.ndarray(len(data) - DEPTH - 1, "<i8", data, strides=(1,))  # overlapping: eight bytes from every byte on
    for at in range(0, len(windows), CHUNK):
        yield windows[at:at + CHUNK] & 0xFFFFFFFFFFFF00 | data[DEPTH + 1:][at:at + CHUNK]


def sum_by_key(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their sums; ``keys`` are ascending."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(n, first)


def count_corpus(docs: DataFrame) -> DataFrame:
    """Counts (``kind``, ``key``, ``n``) of words and grams in the texts marked ``training``.

    Grams that only other texts hold are listed with a count of zero.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        held: list[np.ndarray] = []  # grams as they come, the lowest bit tells those of training texts
        counted: list[tuple[np.ndarray, np.ndarray]] = []

        def rows(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(n)], ["kind", "key", "n"])

        def add_up() -> None:
            if held:
                marked, n = np.unique(np.concatenate(held), return_counts=True)
                held.clear()
                counted.append(sum_by_key(marked >> 1, n * (marked & 1)))
            if len(counted) > 1:
                keys, n = (np.concatenate(c) for c in zip(*counted))
                order = np.argsort(keys, kind="stable")
                counted[:] = [sum_by_key(keys[order], n[order])]

        def drain() -> Iterator[pa.RecordBatch]:
            if words:
                yield rows(WORD, np.array([word_key(w) for w in words], np.int64), np.array(list(words.values()), np.int64))
                words.clear()
            if counted:
                yield rows(BYTES, *counted.pop())

        size = 0
        for batch in batches:
            for text, training in zip(batch.column(0), batch.column(1).to_pylist()):
                found = words_of(text.as_py())
                if training:
                    words.update(found)
                    words[b""] += 1
                for grams in context_grams(found):
                    held.append(grams << 1 | int(training))
                    size += len(grams)
                    if size > 4 * CHUNK:
                        add_up()
                        size = 0
                        if len(counted[0][0]) > 4 * CHUNK or len(words) > CHUNK:
                            yield from drain()
        add_up()
        yield from drain()

    return (docs.select("text", "training").mapInArrow(count, "kind int, key bigint, n bigint")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x > 0, by Stirling's series eight steps up."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


SMALL = np.arange(1 << 12)
HALVES, WHOLES = log_gamma(SMALL + 0.5), log_gamma(SMALL + 1.0)


def code_length(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of all decisions taken in a context."""
    large = zeros + ones >= len(SMALL)
    z, o = (np.where(large, 0, n).astype(np.int64) for n in (zeros, ones))
    found = HALVES[z] + HALVES[o] - WHOLES[z + o]
    if large.any():
        z, o = zeros[large], ones[large]
        found[large] = log_gamma(z + 0.5) + log_gamma(o + 0.5) - log_gamma(z + o + 1)
    return found - np.log(np.pi)


def weigh(own: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code length of a context with all below it, and the weight of its own estimate."""
    best = np.logaddexp(own, deeper) - np.log(2)
    return best, np.exp(own - np.log(2) - best)


def descend(above: np.ndarray, weight: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Mix in the estimates of the next depth; contexts never seen in training change nothing."""
    mixed, left, _ = above
    estimate = (ones + 0.5) / (zeros + ones + 1)
    return np.where(zeros + ones > 0, np.stack([mixed + left * weight * estimate, left * (1 - weight), estimate]), above)


@dataclass
class Decisions:
    """The contexts of one depth at one of a byte's eight decisions."""

    of_gram: np.ndarray  # which of them each gram of this depth belongs to
    first: np.ndarray  # the first gram of each
    zeros: np.ndarray
    ones: np.ndarray
    best: np.ndarray
    weight: np.ndarray


class Subtrees:
    """All contexts below some pairs of nearest bytes, weighed from the deepest up.

    ``grams`` are distinct, ascending and complete for each pair.
    """

    def __init__(self, grams: np.ndarray, n: np.ndarray):
        self.grams = grams
        self.depths: list[list[Decisions]] = []  # deepest first
        self.up: list[np.ndarray] = []  # from the grams of a depth to those of the next one up
        for depth in range(DEPTH, TOP - 1, -1):
            if depth < DEPTH:
                grams, up = np.unique(grams >> 16 << 8 | grams & 255, return_inverse=True)
                n = np.bincount(up, n)
                self.up.append(up)
            self.depths.append([self._decide(grams, n, bit) for bit in range(8)])
        self.shallow = grams

    def _decide(self, grams: np.ndarray, n: np.ndarray, bit: int) -> Decisions:
        context = grams >> 8 - bit
        new = np.r_[True, context[1:] != context[:-1]]
        of_gram, first = np.cumsum(new) - 1, np.flatnonzero(new)
        ones = np.bincount(of_gram, n * (grams >> 7 - bit & 1))
        zeros = np.bincount(of_gram, n) - ones
        own = code_length(zeros, ones)
        if not self.depths:
            return Decisions(of_gram, first, zeros, ones, own, np.ones(len(own)))
        below = self.depths[-1][bit]
        deeper = np.bincount(of_gram[self.up[-1][below.first]], below.best, len(own))
        return Decisions(of_gram, first, zeros, ones, *weigh(own, deeper))

    def parents(self, bit: int) -> np.ndarray:
        """For each decision at the top: 256 times its nearest byte, plus which of a byte's 255 decisions it is."""
        grams = self.shallow[self.depths[-1][bit].first]
        return grams >> 8 * TOP << 8 | 1 << bit | (grams & 255) >> 8 - bit

    def costs(self, above: np.ndarray) -> np.ndarray:
        """log10 of each gram's probability, given the mix above for each of ``parents``."""
        total = np.zeros(len(self.grams))
        for bit in range(8):
            mix = above[:, self.parents(bit)]
            for at in range(len(self.depths) - 1, -1, -1):
                here = self.depths[at][bit]
                if at + 1 < len(self.depths):
                    mix = mix[:, self.depths[at + 1][bit].of_gram[self.up[at][here.first]]]
                mix = descend(mix, here.weight, here.zeros, here.ones)
            one = np.clip(mix[0] + mix[1] * mix[2], 1e-12, 1 - 1e-12)[here.of_gram]
            total += np.log10(np.where(self.grams >> 7 - bit & 1, one, 1 - one))
        return total


def mix_above(sums: pd.DataFrame) -> np.ndarray:
    """The mix of the contexts of no and one byte, from the sums of all that lies below each decision."""
    at = sums["parent"].to_numpy(np.int64)
    zeros, ones, deeper = (np.bincount(at, sums[c].to_numpy(float), 1 << 16).reshape(256, 256) for c in ("zeros", "ones", "best"))
    best, weight = weigh(code_length(zeros, ones), deeper)
    root = zeros.sum(axis=0), ones.sum(axis=0)
    mix = descend(np.repeat(ROOT, 256, axis=1), weigh(code_length(*root), best.sum(axis=0))[1], *root)
    return descend(np.repeat(mix[:, None], 256, axis=1), weight, zeros, ones).reshape(3, -1)


def gram_costs(grams: DataFrame, together: int = 1 << 18) -> DataFrame:
    """``key``, ``n`` and ``cost`` (log10 of the probability) of every counted gram.

    A task holds the distinct grams, not their occurrences, after one pair of bytes or after
    several pairs with about ``together`` grams.
    """
    def subtrees(part: pd.DataFrame) -> Subtrees:
        part.sort_values("key", inplace=True)
        return Subtrees(part["key"].to_numpy(), part["n"].to_numpy())

    def summarize(part: pd.DataFrame) -> pd.DataFrame:
        trees = subtrees(part)
        sums = {c: np.concatenate([getattr(d, c) for d in trees.depths[-1]]) for c in ("zeros", "ones", "best")}
        found = pd.DataFrame({"parent": np.concatenate([trees.parents(bit) for bit in range(8)])} | sums)
        return found.groupby("parent", as_index=False).sum()

    groups = 1 + grams.count() // together
    pair = F.shiftright("key", 8 * (DEPTH + 1 - TOP))
    by_pair = grams.select("key", "n", F.pmod(F.xxhash64(pair), F.lit(groups)).alias("group")).groupBy("group")
    sums = (by_pair.applyInPandas(summarize, "parent int, zeros double, ones double, best double")
            .groupBy("parent").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "best"))))
    above = share(grams, mix_above(sums.toPandas()))  # 65,536 rows at most

    def price(part: pd.DataFrame) -> pd.DataFrame:
        trees = subtrees(part)
        return pd.DataFrame({"key": part["key"], "n": part["n"], "cost": trees.costs(above())})

    return by_pair.applyInPandas(price, "key bigint, n bigint, cost double")


def most_frequent(counted: DataFrame, limit: int) -> DataFrame:
    """The rows with the highest ``n``, at most ``limit``; rows of about equal ``n`` go together."""
    size = F.floor(F.log2(F.col("n") + 1) * 8)
    least, rows = 1 << 10, 0
    for r in sorted(counted.groupBy(size.alias("size")).count().collect(), reverse=True):  # 8 * 64 rows at most
        rows += r["count"]
        if rows > limit:
            break
        least = r["size"]
    return counted.filter(size >= least)


class HashTable:
    """Values of 64-bit keys, looked up for whole arrays at a time.

    Of keys that meet in a slot one stays; the others move on to another table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.parts: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        while len(keys):
            bits, odd = len(keys).bit_length() + 1, 0x9E3779B97F4A7C15 + 2 * len(self.parts) * 0x632BE59BD9B4E019 & (1 << 64) - 1
            slots = self._slots(keys, bits, odd)
            held, what = np.full(1 << bits, -1), np.zeros(1 << bits, values.dtype)
            held[slots], what[slots] = keys, values
            self.parts.append((bits, odd, held, what))
            lost = held[slots] != keys
            keys, values = keys[lost], values[lost]

    @staticmethod
    def _slots(keys: np.ndarray, bits: int, odd: int) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(odd) >> np.uint64(64 - bits)).view(np.int64)

    def total(self, keys: np.ndarray) -> tuple[float, np.ndarray]:
        """Sum of the values of known keys, and the unknown keys."""
        total = 0.0
        for bits, odd, held, what in self.parts:
            slots = self._slots(keys, bits, odd)
            known = held[slots] == keys
            total += float(what[slots[known]].sum(dtype=np.float64))
            keys = keys[~known]
            if not len(keys):
                break
        return total, keys


def bounded_batches(ids: pa.Array, texts: Iterable[tuple], limit: int = CHUNK // 4) -> Iterator[pa.RecordBatch]:
    """What was measured of each text, with its id, in batches that end once they list ``limit`` rare grams.

    The larger the corpus, the more of its grams are rare, so a fixed number of texts would take more and more memory.
    """
    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    names = ["doc_id", "n_tokens", "n_frequent", "frequent_score", "frequent_cost", "n_bytes", "words", "grams"]
    first, held, size = 0, [], 0
    for at, row in enumerate(texts, 1):
        held.append(row)
        size += len(row[-1])
        if size >= limit or at == len(ids):
            yield pa.RecordBatch.from_arrays([ids[first:at], *(pa.array(c, t) for c, t in zip(zip(*held), types))], names)
            first, held, size = at, [], 0


def score(docs: DataFrame, training: Column, frequent_grams: int = 1 << 21, frequent_words: int = 1 << 18,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with models learned from the rows where ``training`` holds.

    Texts are taken as A-Z lower-cased words, separated by one space, and an end.  Returns one
    row per input row: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies), ``score`` (log10 probability under the byte model) and ``bits_per_byte``.
    Null texts are empty.  Without training rows the byte model is uniform over decisions and
    every word is unknown.

    The costs of up to ``frequent_grams`` grams and ``frequent_words`` words are broadcast; only
    the others meet theirs in a shuffle, as 64-bit numbers.
    """
    text = F.col(text_col).alias("text")
    counts = materialize(count_corpus(docs.select(text, F.coalesce(training, F.lit(False)).alias("training"))), "corpus-counts")
    words = counts.filter(F.col("kind") == WORD).select("key", "n")
    n_all, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    grams = materialize(gram_costs(counts.filter(F.col("kind") == BYTES)), "gram-costs")
    top = most_frequent(words, frequent_words).toArrow()
    top_grams = most_frequent(grams, frequent_grams).select("key", F.col("cost").cast("float")).toArrow()
    model = share(docs, (*(top[c].to_numpy() for c in ("key", "n")), *(top_grams[c].to_numpy() for c in ("key", "cost"))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ns, gram_keys, costs = model()
        known, table = dict(zip(keys.tolist(), np.log10(ns + 0.5).tolist())), HashTable(gram_keys, costs)
        del keys, ns, gram_keys, costs  # the tables hold them now
        logs = PieceCache(lambda word: known.get(word_key(word), 0.0), limit=CHUNK // 4)  # 0 only for words without a count

        def measured(text: str | None) -> tuple:
            found = words_of(text)
            n_bytes, cost, rare_grams = 0, 0.0, []
            for grams in context_grams(found):
                part, unknown = table.total(grams)
                n_bytes, cost = n_bytes + len(grams), cost + part
                rare_grams.append(unknown)
            found.append(b"")
            base = sum(map(logs.__getitem__, found))
            rare = [word_key(word) for word in found if not logs[word]]
            return len(found), len(found) - len(rare), base, cost, n_bytes, rare, np.concatenate(rare_grams)

        for batch in batches:
            yield from bounded_batches(batch.column(0), (measured(text.as_py()) for text in batch.column(1)))

    scored = materialize(
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text)
        .mapInArrow(measure, "doc_id bigint, n_tokens bigint, n_frequent bigint, frequent_score double, frequent_cost double, "
                             "n_bytes bigint, words array<bigint>, grams array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare_words = (scored.select("row", F.explode("words").alias("key")).join(words, "key", "left")
                  .groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("rare_score")))
    rare_grams = (scored.select("row", F.explode("grams").alias("key")).join(grams.select("key", "cost"), "key")
                  .groupBy("row").agg(F.sum("cost").alias("rare_cost")))
    scale = float(np.log10(n_all + 0.5 * (n_distinct + 1)))
    whole = F.col("frequent_cost") + F.coalesce("rare_cost", F.lit(0.0))
    return (scored.drop("words", "grams").join(rare_words, "row", "left").join(rare_grams, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    F.lit(int(n_all)).cast("bigint").alias("train_tokens"),
                    (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
                    whole.alias("score"), (-whole * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte")))
