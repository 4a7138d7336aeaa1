"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import string
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revkit.session import fresh_path

#: One word: a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bucket_of(key: Column, remainders: int) -> Column:
    """crc32 of a key's text, modulo ``remainders``: a split that any tool can repeat."""
    return F.crc32(key.cast("string")) % remainders


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to a new folder in the shared working folder and read it back.

    Cuts the lineage, so a lost executor costs only a read, and keeps a frame that is used
    more than once from being computed twice.  The folder belongs to the shared checkpoint
    area and follows its retention.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "corpus", label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def share(df: DataFrame, value: Any) -> Callable[[], Any]:
    """Broadcast an object of bounded size; the returned function gives tasks a copy.

    Its classes travel with it, so executors need not be able to import them.
    """
    shared = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(shared.value)


def size_in_tasks(df: DataFrame, rows: int, each: int = 1 << 13) -> DataFrame:
    """Read a stored table of small rows in tasks of about ``each`` rows.

    For searches, whose tasks each return their best rows for all queries: the number of these then
    follows the size of the table, not the number of its files.
    """
    return df.coalesce(1 + rows // each)


class BestRows:
    """The ``k`` best rows of each of several groups so far: highest score first, then smallest id.

    ``edge`` tells for each group the score that a row needs at least to get in.
    """

    def __init__(self, groups: int, k: int, least: int):
        self.k, self.edge = k, np.full(groups, least, np.int64)
        self.group, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        if not len(group):
            return
        group, ids, score = np.r_[self.group, group], np.r_[self.id, ids], np.r_[self.score, score]
        order = np.lexsort((ids, -score, group))
        first = np.searchsorted(group[order], np.arange(len(self.edge)))
        place = np.arange(len(order)) - first[group[order]]
        kept = order[place < self.k]
        self.group, self.id, self.score = group[kept], ids[kept], score[kept]
        full = order[place == self.k - 1]
        self.edge[group[full]] = score[full]
