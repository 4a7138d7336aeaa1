"""All stages of the corpus pipeline over real documents and odd rows made up for the test."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from revkit.llm import exact_dedup, mixing
from revkit.llm.queries import new_index


def test_pipeline_with_odd_rows(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    text = docs.filter("length(text) > 300").orderBy("doc_id").first()
    odd = spark.createDataFrame([(900_001, None, None, None, None), (900_002, "", "en", "x", 0), (900_003, "12 34", "en", None, 5),
                                 (text["doc_id"], text["text"] + " Some more words for another text under one id.", text["lang"], None, 1),
                                 (900_004, text["text"].upper(), text["lang"], "x", 1)], docs.schema)
    docs.unionByName(odd).write.parquet(str(tmp_path / "documents.parquet"))
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert not {r["doc_id"] for r in placed} & {900_001, 900_002, 900_003}
    used = defaultdict(int)
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]]
        used[r["sequence_id"]] += r["length"]
    assert placed and max(used.values()) <= 4096
    # Of the copies in upper case and as it is, the one with the largest id went on.
    assert docs.filter(F.col("doc_id").isin([r["doc_id"] for r in placed])).count() > 50


def test_texts_of_the_mix_move_only_to_their_shards(spark):
    # Documents made up for the test.
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 9 + 1).cast("int")).alias("text"),
                                      F.lit("a").alias("source"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, 1 << 17)
    try:
        mixed = mixing.mixed_documents(docs)
        assert "SortMergeJoin" not in mixed._jdf.queryExecution().toString()
        words = docs.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
        assert mixed.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] == round(1.5 * words)
    finally:
        spark.conf.set(limit, before)


def test_documents_sharing_a_bit_with_a_copy_stay(spark):
    # Texts made up for the test: every third document repeats another, one is there twice.
    rows = [(n, f"text {n % 3 and n}") for n in range(300)] + [(301, "twice"), (301, "twice"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = sorted({(n, t) for n, t in rows if n is not None and (n % 3 or n == 297)} | {(301, "twice")})
    for bits in (16, 1 << 26):
        got = [tuple(r) for r in exact_dedup.drop_copies(docs, *new_index(spark), bits=bits).collect()]
        assert sorted(r for r in got if r[0] is not None) == want and (None, "no id") in got
