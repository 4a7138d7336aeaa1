"""Sentiment jobs: training data, vocabulary, features, the classifier and its reports."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from revkit.operators import keyphrases as K
from revkit.operators import sentiment as S
from revkit.operators.topics import topics
from revkit.plans import inputs
from revkit.session import files_version, fresh_path, path_exists, work_path
from revkit.sources.tables import read_stored, save_model, table_path, write_table


def model_path(spark: SparkSession, base_dir: str) -> str:
    """Where the classifier trained on ``base_dir`` is saved (under the shared working folder)."""
    return work_path(spark, "models", "sentiment-" + files_version(spark, table_path(base_dir, "review_records")))


def sentiment_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.training_set(inputs.complete_reviews(spark, base_dir))


def review_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.tokens(sentiment_training_set(spark, base_dir)).select(
        "user_id", "product_id", "review_epoch", "label", "split", "tokens")


def _token_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.tokens(sentiment_training_set(spark, base_dir))


def term_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.vocabulary(_token_rows(spark, base_dir))


def tf_idf_features(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _token_rows(spark, base_dir)
    return S.tf_idf(rows, S.vocabulary(rows))


def complaint_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten topics of negative reviews, with their leading words and how many reviews they cover."""
    rows = _token_rows(spark, base_dir).cache()
    terms = [r["term"] for r in S.vocabulary(rows).orderBy("index").collect()]
    found = topics(rows.filter("label = 0"), terms)
    rows.unpersist()
    return found


def train_and_save(spark: SparkSession, base_dir: str) -> PipelineModel:
    """Train the classifier on ``base_dir`` and save it, replacing an earlier one."""
    # Every round of training reads the cached rows: only what it uses, in partitions of bounded size, whatever the files' layout.
    rows = _token_rows(spark, base_dir).filter("split = 'train'").select("label", "split", "tokens").hint("rebalance").cache()
    model = S.train_model(rows, S.vocabulary(rows))
    save_model(spark, model, model_path(spark, base_dir))
    rows.unpersist()
    return model


def sentiment_model(spark: SparkSession, base_dir: str, refresh: bool = False) -> PipelineModel:
    """The saved classifier for ``base_dir``, trained and saved first if there is none
    for the present reviews, or on refresh."""
    path = model_path(spark, base_dir)
    if not refresh and path_exists(spark, path + "/metadata"):
        return PipelineModel.load(path)
    return train_and_save(spark, base_dir)


def train_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train (and save) the classifier; one weight per vocabulary term plus the intercept."""
    return S.model_weights(train_and_save(spark, base_dir), spark)


def sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.score(sentiment_model(spark, base_dir), _token_rows(spark, base_dir))


def sentiment_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.roc_auc(sentiment_scores(spark, base_dir))


def sentiment_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.drivers(S.model_weights(sentiment_model(spark, base_dir), spark))


def brand_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.brand_sentiment(sentiment_scores(spark, base_dir), inputs.catalogue(spark, base_dir))


def product_sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.product_summary(sentiment_scores(spark, base_dir))


def run_sentiment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the classifier, then write AUC, drivers, brand sentiment and pros/cons reports.

    Returns (report, n_rows) for the reports written under ``out_dir``.
    """
    out = (out_dir or fresh_path(spark, "sentiment")).rstrip("/")
    model = train_and_save(spark, base_dir)
    scores = S.score(model, _token_rows(spark, base_dir)).cache()
    titles = K.product_titles(inputs.raw_products(spark, base_dir, ["asin", "title"]))
    reports = {
        "auc": S.roc_auc(scores),
        "drivers": S.drivers(S.model_weights(model, spark)),
        "brand_sentiment": S.brand_sentiment(scores, inputs.catalogue(spark, base_dir)),
        "pros_cons": K.top_products_pros_and_cons(inputs.complete_reviews(spark, base_dir), titles, K.SENTIMENT),
    }
    rows = []
    for name, df in reports.items():
        write_table(df, out, name)
        rows.append((name, read_stored(spark, out, name, df.schema).count()))
    scores.unpersist()
    return spark.createDataFrame(rows, "report string, n_rows bigint")
