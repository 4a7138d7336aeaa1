"""Token counts of whole texts by a two-tier lookup on the map side.

A byte-level BPE tokenizer encodes every pre-token on its own, so a text's length is the sum of
its pre-tokens' lengths.  A compact table of frequent pre-tokens and their lengths is broadcast;
each worker keeps the lengths of the others that it meets.  No pre-token of the corpus is
shuffled, and most texts are counted without running the tokenizer.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.llm.tokenizing import PieceCache, encoder, tokenizer_text

UNEVEN = re.compile(r"\s\s|\s\Z|\A\s")
BEFORE_WORD = re.compile(r" (?=\S)")


def pieces(text: str) -> list[str]:
    """Cut a text where a byte-level BPE tokenizer always cuts it too.

    A space before a visible character begins a pre-token.  Where white space is single, a line
    break is cut off as well.  Except for the first piece and those that start with a line
    break, a piece is returned without its leading space.
    """
    if UNEVEN.search(text):
        return BEFORE_WORD.split(text)
    return text.replace("\n", " \n").split(" ")


class TokenCounter:
    """Counts a text's tokens exactly as the tokenizer does."""

    def __init__(self, tokenizer: str, frequent: dict[str, int] | None = None):
        self.encode = encoder(tokenizer)
        self.special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
        self.lengths = PieceCache(self.length, frequent)

    def length(self, piece: str) -> int:
        return len(self.encode(piece if piece[:1] == "\n" else " " + piece))

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):  # these are cut out before all else
            return len(self.encode(text))
        first, *rest = pieces(text)
        return len(self.encode(first)) + sum(map(self.lengths.__getitem__, rest))


def frequent_lengths(docs: DataFrame, tokenizer: str, text_col: str, sample_every: int, size: int) -> dict[str, int]:
    """Lengths of the ``size`` most frequent pieces in one of every ``sample_every`` texts.

    This only warms the workers' caches: counts come out the same for any sample.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(pieces(text)[1:])
        yield pd.DataFrame(seen.most_common(size), columns=["piece", "n"])

    texts = docs.select(F.col(text_col).alias("text")).filter(
        F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(sample_every)) == 0))
    top = (texts.mapInPandas(count, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "piece").limit(size))
    counter = TokenCounter(tokenizer)
    return {row.piece: counter.length(row.piece) for row in top.collect()}


def count_tokens(docs: DataFrame, tokenizer_file: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None,
                 limit: int = 1024, sample_every: int = 64, frequent: int = 1 << 15, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count the tokens of every text with a byte-level BPE tokenizer.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  Special tokens spelled out in a text count as
    the tokenizer counts them by default; none are added.  A null text counts as empty; an empty
    table gives an empty result.
    """
    tokenizer = tokenizer_text(tokenizer_file, tokenizer_dir)
    table = frequent_lengths(docs, tokenizer, text_col, sample_every, frequent)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, table))  # both of bounded size

    @F.pandas_udf("bigint")
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = TokenCounter(*shared.value)
        for batch in texts:
            yield pd.Series([count(text) for text in batch], dtype="int64")

    text = F.col(text_col)
    return (docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
