"""Word vectors (Spark MLlib Word2Vec) learned from review texts, and synonym lookups.

The corpus is every curated review text longer than 10 characters, lower-cased with other
characters turned into spaces, split at white space, empty tokens dropped and English stop
words removed.  Words with at least ``min_count`` occurrences get vectors.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.functions import text as T
from revkit.operators.neighbors import cosine_top_k


def corpus(reviews: DataFrame, min_length: int = 10) -> DataFrame:
    """One token array per qualifying review (repeats kept).

    Exploding an array of one value keeps filters on that value from moving below it, where they
    would clean and split every text once more.
    """
    texts = reviews.select(F.explode(F.array("review_text")).alias("text")).filter(F.length("text") > min_length)
    tokens = F.array_remove(F.split(T.letters_only(F.col("text"), "space_untrimmed"), "[ \\t\\n\\x0B\\f\\r]"), "")
    split = texts.select(F.explode(F.array(tokens)).alias("raw_tokens"))
    remover = StopWordsRemover(inputCol="raw_tokens", outputCol="tokens", stopWords=T.ENGLISH_STOP_WORDS)
    return remover.transform(split).select("tokens")


def vocabulary(tokens: DataFrame, min_count: int = 50) -> DataFrame:
    """(word, freq) for words with at least ``min_count`` occurrences."""
    return (tokens.select(F.explode("tokens").alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= min_count))


def train(tokens: DataFrame, dim: int = 100, window: int = 5, min_count: int = 50, seed: int = 42,
          num_partitions: int = 8) -> Word2VecModel:
    """Skip-gram vectors, one pass, fixed seed; training is spread over ``num_partitions`` tasks.

    Texts are dealt to them by their hash and sorted, whatever the layout of the input.  With one
    task the same texts and seed always give the same vectors; with more, MLlib shuffles the
    texts once again by itself, and the vectors vary slightly between runs.
    """
    tokens = tokens.repartition(num_partitions, F.xxhash64("tokens")).sortWithinPartitions("tokens")
    w2v = Word2Vec(vectorSize=dim, windowSize=window, minCount=min_count, maxIter=1, seed=seed,
                   numPartitions=num_partitions, inputCol="tokens", outputCol="vector")
    return w2v.fit(tokens)


def vectors(model: Word2VecModel) -> DataFrame:
    """(word, vector array<float>) for every vocabulary word."""
    return model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))


def synonyms(vecs: DataFrame, terms: DataFrame, k: int = 10, block_rows: int = 2048) -> DataFrame:
    """(term, position, word, similarity): ``k`` nearest other words of each term.

    Terms are matched exactly; a term without a vector gets one row with nulls.
    """
    vocab = vecs.select(F.col("word").alias("id"), F.col("vector").alias("vec"))
    known = terms.join(vocab, terms["term"] == vocab["id"], "left_semi")
    queries = vocab.join(known.select(F.col("term").alias("id")), "id", "left_semi")
    found = cosine_top_k(queries, vocab, k, exclude_self=True, block_rows=block_rows)
    hits = found.select(F.col("lid").alias("term"), "position", F.col("rid").alias("word"), "similarity")
    unknown = (terms.join(vocab, terms["term"] == vocab["id"], "left_anti")
               .select("term", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("word"),
                       F.lit(None).cast("double").alias("similarity")))
    return hits.unionByName(unknown)


def all_synonyms(vecs: DataFrame, k: int = 10, block_rows: int = 2048) -> DataFrame:
    """(word, position, neighbor, similarity) for every vocabulary word."""
    vocab = vecs.select(F.col("word").alias("id"), F.col("vector").alias("vec"))
    found = cosine_top_k(vocab, vocab, k, exclude_self=True, block_rows=block_rows)
    return found.select(F.col("lid").alias("word"), "position", F.col("rid").alias("neighbor"), "similarity")
