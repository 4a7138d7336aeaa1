"""Review sentiment: labelled training data, tokens, vocabulary, TF-IDF features, a logistic
regression classifier (Spark MLlib) and the reports built on its scores.

The split into training and test rows is keyed (md5 of the row's identity), so it does not
depend on partitioning.  The vocabulary is chosen with DataFrame aggregates so its ties are
exact, then handed to MLlib as a fixed ``CountVectorizerModel``; it has at most
``vocab_size`` terms, which bounds what the driver holds and what is broadcast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, IDF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revkit.functions import keys
from revkit.functions import text as T
from revkit.operators.relational import exact, keyed_split, round_half_up, top_k

SPLIT_SEED = 1234
TRAIN_SHARE = 0.8
INTERCEPT = "(intercept)"


def row_key(df: DataFrame):
    return keys.key_text(F.col("user_id"), F.col("product_id"), F.col("review_epoch"))


def training_set(complete: DataFrame, min_length: int = 5) -> DataFrame:
    """Labelled, cleaned texts with a reproducible 80/20 split (repeats fall on one side).

    Exploding an array of one text keeps the filter on its length from moving below it, where it
    would clean every text once more.
    """
    texts = complete.select("user_id", "product_id", "review_epoch", "rating", F.explode(F.array("review_text")).alias("review_text"))
    df = keyed_split(texts.filter(F.length("review_text") > min_length),
                     ["user_id", "product_id", "review_epoch"], SPLIT_SEED, (TRAIN_SHARE, 1 - TRAIN_SHARE))
    return df.select(
        "user_id", "product_id", "review_epoch", "rating",
        T.letters_only(F.col("review_text"), "space").alias("text_cleaned"),
        F.when(F.col("rating") > 3, 1.0).otherwise(0.0).alias("label"),
        "split",
    )


def tokens_of(df: DataFrame) -> DataFrame:
    """Adds ``tokens``: ``text_cleaned`` split at white space, empty tokens and the classifier's
    stop words removed (order and repeats kept)."""
    split = df.withColumn("raw_tokens", F.array_remove(F.split("text_cleaned", "[ \\t\\n\\x0B\\f\\r]"), ""))
    remover = StopWordsRemover(inputCol="raw_tokens", outputCol="tokens", caseSensitive=False,
                               stopWords=T.ENGLISH_STOP_WORDS + T.CLASSIFIER_EXTRA_STOP_WORDS)
    return remover.transform(split).drop("raw_tokens")


def tokens(training: DataFrame) -> DataFrame:
    """Token rows of the training set (both splits)."""
    return tokens_of(training).select("user_id", "product_id", "review_epoch", "rating", "label", "split", "tokens")


def vocabulary(token_rows: DataFrame, size: int = 10000, min_df: int = 10) -> DataFrame:
    """(index, term, term_freq, doc_freq): most frequent terms in at least ``min_df`` training rows.

    Every row gives one entry per token and one per distinct token; both frequencies are sums
    over them, so only partial sums per term are shuffled.  The cut to ``size`` terms is a
    bounded top-k.
    """
    def entries(terms: Column, occurrences: int, rows: int) -> Column:
        return F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(occurrences).alias("occurrences"),
                                                     F.lit(rows).alias("rows")))

    both = F.concat(entries(F.col("tokens"), 1, 0), entries(F.array_distinct("tokens"), 0, 1))
    cand = (token_rows.filter(F.col("split") == "train").select(F.inline(both))
            .groupBy("term").agg(F.sum("occurrences").alias("term_freq"), F.sum("rows").alias("doc_freq"))
            .filter(F.col("doc_freq") >= min_df))
    ranked = top_k(cand, [F.desc("term_freq"), F.asc("term")], size, position="index")
    return ranked.select((F.col("index") - 1).cast("int").alias("index"), "term", "term_freq", "doc_freq")


def tf_idf(token_rows: DataFrame, vocab: DataFrame, n_train: int | None = None) -> DataFrame:
    """(row_key, term, count, tfidf) for every row and vocabulary term it contains.

    idf = ln((N + 1) / (doc_freq + 1)) with N the number of training rows.  Terms are counted
    within each row, so no text is shuffled.  The vocabulary is bounded by its size parameter;
    it is read once and broadcast.
    """
    if n_train is None:
        n_train = token_rows.filter(F.col("split") == "train").count()
    known = vocab.select("index", "term", "doc_freq").orderBy("index").collect()
    idf = (token_rows.sparkSession.createDataFrame(known, "index int, term string, doc_freq bigint")
           .select("index", "term", F.log((F.lit(n_train + 1.0)) / (F.col("doc_freq") + 1.0)).alias("idf")))
    # Without any known term, one that no row holds keeps the counter valid.
    counter = CountVectorizerModel.from_vocabulary([r["term"] for r in known] or [""], inputCol="tokens", outputCol="counts")
    found = F.unwrap_udt("counts")
    counts = (counter.transform(token_rows)
              .select(row_key(token_rows).alias("row_key"), F.inline(F.arrays_zip(found["indices"], found["values"])))
              .toDF("row_key", "index", "n"))
    return (counts.join(F.broadcast(idf), "index")
            .select("row_key", "term", F.col("n").cast("int").alias("count"), (F.col("n") * F.col("idf")).alias("tfidf")))


def train_model(token_rows: DataFrame, vocab: DataFrame, max_iter: int = 10, reg: float = 0.01) -> PipelineModel:
    """Fit count vectors over the fixed vocabulary, IDF and L2 logistic regression on training rows."""
    terms = [r["term"] for r in vocab.orderBy("index").select("term").collect()]
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="counts")
    idf = IDF(inputCol="counts", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                            elasticNetParam=0.0, standardization=True, fitIntercept=True)
    train = token_rows.filter(F.col("split") == "train")
    return Pipeline(stages=[cv, idf, lr]).fit(train)


def model_weights(model: PipelineModel, spark) -> DataFrame:
    """One row per vocabulary term with its coefficient, plus the intercept row.

    The vocabulary is bounded (at most the vocabulary size), so its coefficients are read
    from the fitted model on the driver.
    """
    cv, lr = model.stages[0], model.stages[-1]
    rows = list(zip(cv.vocabulary, [float(x) for x in lr.coefficients.toArray()]))
    rows.append((INTERCEPT, float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, weight double")


def score(model: PipelineModel, token_rows: DataFrame) -> DataFrame:
    """Probability of a positive review and a 0/1 prediction at 0.5, for test rows."""
    test = token_rows.filter(F.col("split") == "test")
    scored = model.transform(test)
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(row_key(scored).alias("row_key"), "product_id", "rating", "label",
                         p.alias("probability"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def roc_auc(scores: DataFrame) -> DataFrame:
    """Counts and the exact area under the ROC curve (ties count one half).

    MLlib's evaluator with ``numBins=0`` sorts the distinct scores across the cluster
    without down-sampling, which is the exact Mann-Whitney statistic.
    """
    counts = scores.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("label") == 1.0).alias("n_pos"),
                        F.count_if(F.col("label") == 0.0).alias("n_neg")).first()
    auc = None
    if counts["n_pos"] and counts["n_neg"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                                  metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(scores.select("probability", "label")))
    return scores.sparkSession.createDataFrame(
        [(counts["n_test"], counts["n_pos"], counts["n_neg"], auc)],
        "n_test bigint, n_pos bigint, n_neg bigint, auc double")


def drivers(weights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest and ``k`` smallest term weights (intercept excluded)."""
    terms = weights.filter(F.col("term") != INTERCEPT)
    pos = top_k(terms, [F.desc("weight"), F.asc("term")], k).withColumn("side", F.lit("positive"))
    neg = top_k(terms, [F.asc("weight"), F.asc("term")], k).withColumn("side", F.lit("negative"))
    return pos.unionByName(neg).select("side", "position", "term", "weight")


def brand_sentiment(scores: DataFrame, products: DataFrame, more_than: int = 20, k: int = 5) -> DataFrame:
    """Brands with more than ``more_than`` test reviews, by mean rating, with positive-prediction share."""
    joined = scores.join(products.select("product_id", "brand"), "product_id")
    agg = (joined.filter(F.col("brand").isNotNull() & (F.col("brand") != ""))
           .groupBy("brand").agg(F.count(F.lit(1)).alias("reviews"),
                                 round_half_up(F.avg(exact(F.col("rating"))), 2).alias("rating"),
                                 round_half_up(F.avg(exact(F.col("prediction"))) * 100, 1).alias("sentiment_score"))
           .filter(F.col("reviews") > more_than))
    return top_k(agg, [F.desc("rating"), F.asc("brand")], k).select("position", "brand", "reviews", "rating",
                                                                    "sentiment_score")


def product_summary(scores: DataFrame) -> DataFrame:
    """Per product: test rows, mean rating, label share and the model's view of them."""
    return scores.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg("rating").alias("avg_rating"),
        F.avg("label").alias("positive_label_share"), F.avg("prediction").alias("positive_prediction_share"),
        F.avg("probability").alias("mean_probability"))
