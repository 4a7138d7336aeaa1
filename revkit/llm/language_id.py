"""Language identification by interpolated Kneser-Ney character models.

One model per language predicts each letter from the three characters before it.  A text gets
the language whose model codes it in the fewest bits per character.  A model is a set of sorted
arrays of n-gram hashes; their size is bounded by the alphabet, not by the corpus.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.llm.common import materialize, share

ORDER = 4
BITS = 6  # per character: 62 frequent letters, one class for all others, 0 for what is no letter
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that the hash of (order, n-gram) has no collisions


def char_classes(letters: str) -> np.ndarray:
    """The class of every code point, given the frequent letters."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    table[[c for c in range(sys.maxunicode + 1) if chr(c).isalpha()]] = (1 << BITS) - 1
    table[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
    return table


def ngrams(text: str | None, classes: np.ndarray) -> np.ndarray:
    """Every position's n-gram, packed; runs of what are no letters count as one boundary."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    chars = np.concatenate([np.zeros(ORDER - 1, np.uint32), classes[codes], np.zeros(1, np.uint32)]).astype(np.uint32)
    chars = chars[np.r_[np.ones(ORDER - 1, bool), (chars[ORDER - 1:] > 0) | (chars[ORDER - 2:-1] > 0)]]
    if not chars.any():
        return np.empty(0, np.uint32)
    packed = chars[:-(ORDER - 1)].copy()
    for i in range(1, ORDER):
        packed = packed << np.uint32(BITS) | chars[i:len(chars) - ORDER + 1 + i]
    return packed


def _hash(order: int, grams: np.ndarray) -> np.ndarray:
    return (grams.astype(np.uint64) | np.uint64(order << 40)) * MIX


@dataclass
class KneserNey:
    """Sorted hashes of n-grams with their discounted shares, and of contexts with the rest."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    rests: np.ndarray

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> KneserNey:
        """From distinct n-grams of the highest order and how often each occurred."""
        parts: list[list[np.ndarray]] = [[], [], [], []]
        for order in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.5
            context, at = np.unique(grams >> np.uint32(BITS), return_inverse=True)
            total = np.bincount(at, counts)
            for part, values in zip(parts, (_hash(order, grams), (counts - discount) / total[at],
                                            _hash(order, context), discount * np.bincount(at) / total)):
                part.append(values)
            # Lower orders count in how many different contexts an n-gram occurs.
            grams, counts = np.unique(grams & np.uint32((1 << BITS * (order - 1)) - 1), return_counts=True)
        keys, shares, contexts, rests = (np.concatenate(p) for p in parts)
        a, b = np.argsort(keys), np.argsort(contexts)
        return cls(keys[a], shares[a], contexts[b], rests[b])

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        p = np.full(len(grams), 1 / (1 << BITS))
        for order in range(1, ORDER + 1):
            tail = grams & np.uint32((1 << BITS * order) - 1)
            p = (self._find(self.grams, self.shares, _hash(order, tail), 0.0)
                 + self._find(self.contexts, self.rests, _hash(order, tail >> np.uint32(BITS)), 1.0) * p)
        return np.log(p)


@dataclass
class LanguageModels:
    languages: list[str]
    letters: str
    models: list[KneserNey]
    usual: list[tuple[float, float]]  # mean and deviation of a character's cost in the training texts


def train(labelled: DataFrame, docs_per_language: int = 2000, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> LanguageModels:
    """Fit one model per language on about ``docs_per_language`` texts each, chosen by hash.

    Rows without a text or language are left out.  The counts come to the driver; the alphabet
    bounds them to a few hundred thousand per language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                           (F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) / F.lit(float(1 << 20))).alias("draw"))
    rows = rows.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = rows.groupBy("lang").count().withColumn("share", F.lit(float(docs_per_language)) / F.col("count")).drop("count")
    # One row per language, as many as there are models: the texts stay where they are.
    sample = materialize(rows.join(F.broadcast(sizes), "lang").filter("draw < share").select("lang", "text"), "language-sample")

    def count_letters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(text.lower())
        yield pd.DataFrame([(c, n) for c, n in seen.items() if c.isalpha()], columns=["letter", "n"])

    top = (sample.mapInPandas(count_letters, "letter string, n bigint").groupBy("letter").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "letter").limit((1 << BITS) - 2).collect())
    letters = "".join(r.letter for r in top)

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = char_classes(letters)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([ngrams(t, classes) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    counts = (sample.mapInPandas(count_grams, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    found = LanguageModels([], letters, [], [])
    for lang, part in counts.sort_values(["lang", "gram"]).groupby("lang"):
        grams, n = part["gram"].to_numpy().astype(np.uint32), part["n"].to_numpy()
        model = KneserNey.fit(grams, n)
        cost = -model.log_probability(grams)
        mean = float(np.average(cost, weights=n))
        found.languages.append(str(lang))
        found.models.append(model)
        found.usual.append((mean, math.sqrt(np.average((cost - mean) ** 2, weights=n))))
    return found


class Scorer:
    """Scores texts with all models; every n-gram is looked up once per worker."""

    def __init__(self, found: LanguageModels, tolerance: float):
        self.found, self.tolerance = found, tolerance
        self.classes = char_classes(found.letters)
        self.row_of = np.full(1 << BITS * ORDER, -1, dtype=np.int32)
        self.costs = np.empty((0, len(found.languages)))

    def __call__(self, text: str | None) -> tuple[str, float, float, bool]:
        """Language, confidence, nats per character, and whether no model fits the text."""
        grams = ngrams(text, self.classes)
        if not len(grams) or not self.found.languages:
            return "und", 0.0, 0.0, True
        rows = self.row_of[grams]
        if (rows < 0).any():
            new = np.unique(grams[rows < 0])
            self.row_of[new] = np.arange(len(self.costs), len(self.costs) + len(new))
            self.costs = np.concatenate([self.costs, -np.stack([m.log_probability(new) for m in self.found.models], axis=1)])
            rows = self.row_of[grams]
        total = self.costs[rows].sum(axis=0)
        best = int(total.argmin())
        cost = total[best] / len(grams)
        mean, deviation = self.found.usual[best]
        strange = cost > self.tolerance * mean + 4 * deviation / math.sqrt(len(grams))
        return self.found.languages[best], float(1 / np.exp(total[best] - total).sum()), float(cost), bool(strange)


def identify(docs: DataFrame, found: LanguageModels, tolerance: float = 2.0, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score`` (the language's share of
    the likelihood, 0 to 1), ``cross_entropy`` (nats per character) and ``rejected``.  A text is
    rejected when its best model codes it worse than ``tolerance`` times the usual cost of that
    language, beyond what chance explains at its length.  Null texts and texts without a letter
    are ``und`` with score 0 and rejected; so is every text if no language was learned.  Ties go
    to the language that sorts first.
    """
    shared = share(docs, found)

    @F.pandas_udf("lang_pred string, score double, cross_entropy double, rejected boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = Scorer(shared(), tolerance)
        for batch in texts:
            yield pd.DataFrame([score(t) for t in batch], columns=["lang_pred", "score", "cross_entropy", "rejected"])

    return docs.select(F.col(id_col).alias("doc_id"), predict(F.col(text_col)).alias("p")).select("doc_id", "p.*")


def drop_rejected(docs: DataFrame, found: LanguageModels, tolerance: float = 2.0, text_col: str = "text") -> DataFrame:
    """The documents whose text some language model accepts, with all their columns."""
    shared = share(docs, found)

    @F.pandas_udf("boolean")
    def accepted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = Scorer(shared(), tolerance)
        for batch in texts:
            yield pd.Series([not score(t)[3] for t in batch], dtype=bool)

    return docs.filter(accepted(F.col(text_col)))
