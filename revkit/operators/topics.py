"""Topics of review texts by latent Dirichlet allocation."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revkit.operators.relational import top_k_per_group
from revkit.session import checkpoint_dir

TOPIC_SCHEMA = "topic int, n_reviews bigint, position int, term string, weight double"


def topics(token_rows: DataFrame, terms: list[str], k: int = 10, words: int = 10, max_iter: int = 20, seed: int = 42) -> DataFrame:
    """(topic, n_reviews, position, term, weight): the leading terms of ``k`` topics.

    ``token_rows`` has one array ``tokens`` per text; only ``terms``, a vocabulary of bounded size,
    count, and texts without any are skipped.  A text belongs to the topic with the largest share in
    it.  Topics are numbered by their texts, most first.  Terms of equal weight are ordered by name.
    """
    spark = token_rows.sparkSession
    if not terms:
        return spark.createDataFrame([], TOPIC_SCHEMA)
    counted = (CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")
               .transform(token_rows.select("tokens")).select("features")
               .filter(F.size(F.unwrap_udt("features")["indices"]) > 0).cache())
    if counted.isEmpty():
        return spark.createDataFrame([], TOPIC_SCHEMA)
    checkpoint_dir(spark)
    model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online").fit(counted)
    share = vector_to_array("topicDistribution")
    sizes = (model.transform(counted).groupBy((F.array_position(share, F.array_max(share)) - 1).cast("int").alias("found"))
             .agg(F.count(F.lit(1)).alias("n")))
    # Some terms more than asked for, so that equal weights at the end are settled by name.
    leading = (model.describeTopics(min(len(terms), 5 * words))
               .select(F.col("topic").alias("found"), F.inline(F.arrays_zip("termIndices", "termWeights"))))
    names = spark.createDataFrame(list(enumerate(terms)), "termIndices int, term string")
    ranked = top_k_per_group(leading.join(F.broadcast(names), "termIndices").filter("termWeights > 0"), ["found"],
                             [F.desc("termWeights"), F.col("term")], words)
    numbered = (spark.range(k).select(F.col("id").cast("int").alias("found")).join(sizes, "found", "left").fillna(0, "n")
                .withColumn("topic", F.row_number().over(Window.orderBy(F.desc("n"), "found"))))  # k rows
    result = (ranked.join(F.broadcast(numbered), "found")
              .select("topic", F.col("n").alias("n_reviews"), "position", "term", F.col("termWeights").alias("weight")))
    rows = result.collect()  # k * words rows
    counted.unpersist()
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
