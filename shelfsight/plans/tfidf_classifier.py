"""Training, scoring and evaluation plans for classifiers that use TF-IDF features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfsight.concurrency import run_concurrently
from shelfsight.functions.text import TFIDF_TOKENIZER
from shelfsight.jobs import classify
from shelfsight.models import drift, evaluation, inspection, tuning
from shelfsight.models.count_model import CountModel
from shelfsight.models.linear_model import LinearModel
from shelfsight.models.tfidf_model import N_BUCKETS, TfidfModel, TfidfWeights
from shelfsight.operators import tokens
from shelfsight.sources.corpus import (
    deduplicate_reviews,
    filter_labeled,
    get_labeled_split,
    get_train_test_splits,
)
from shelfsight.sources.scratch import new_scratch_path
from shelfsight.sources.tables import read_table, read_tables
from shelfsight.sources.text_files import unpacked


def _read_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labeled_split(read_table(spark, data_dir, "reviews"), "train")


def tfidf_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full TF-IDF job on the four class files and return training and test accuracy."""
    output = new_scratch_path(spark, "tfidf-classifier")
    with unpacked(spark, data_dir, "review_lines") as (source,):
        return classify.run_tfidf_classifier(spark, source, output)


def tokens_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review, keeping tokens with at least three characters."""
    return tokens.token_lists(
        read_table(spark, data_dir, "reviews").drop("split"), TFIDF_TOKENIZER
    )


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per review and hash bucket."""
    return tokens.bucket_frequencies(
        tokens_min_length(spark, data_dir).drop("label"), N_BUCKETS
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each hash bucket in the training set."""
    return TfidfWeights.fit(_read_training_split(spark, data_dir)).idf_table()


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for training and test reviews, fitting IDF on the training set."""
    reviews = read_table(spark, data_dir, "reviews")
    weights = TfidfWeights.fit(get_labeled_split(reviews, "train"))
    features = weights.transform(
        filter_labeled(reviews).filter(reviews["split"].isin("train", "test"))
    )
    return features.select("doc_id", "bucket", "split", "label", "weight")


def tfidf_nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train Naive Bayes on TF-IDF features and return its parameters."""
    return (
        TfidfModel.fit(_read_training_split(spark, data_dir))
        .require_documents()
        .parameter_table()
    )


def tfidf_nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF classifier's scores and predicted class for each test review."""
    train_df, test_df = get_train_test_splits(read_table(spark, data_dir, "reviews"))
    return TfidfModel.fit(train_df).require_documents().predict(test_df)


def tfidf_nb_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF classifier's accuracy on the test set."""
    return evaluation.accuracy(tfidf_nb_predict(spark, data_dir))


def tfidf_nb_worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 test reviews that the TF-IDF model misclassifies by the largest margin."""
    train_df, test_df = get_train_test_splits(read_table(spark, data_dir, "reviews"))
    return evaluation.worst_errors(TfidfModel.fit(train_df).predict(test_df))


def tfidf_nb_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy over a 3x3 grid of bucket counts and minimum document frequencies."""
    return tuning.sweep_tfidf_model(
        *get_train_test_splits(read_table(spark, data_dir, "reviews"))
    )


def tfidf_nb_score_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a TF-IDF model, then use it to score the deduplicated review feed."""
    reviews, feed = read_tables(spark, data_dir, "reviews", "review_feed")
    scratch_dir = new_scratch_path(spark, "new-reviews")
    TfidfModel.fit(get_labeled_split(reviews, "train")).save(f"{scratch_dir}/model")
    documents = deduplicate_reviews(feed)
    return classify.score_documents(
        f"{scratch_dir}/model", documents, f"{scratch_dir}/predictions"
    )


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions among training terms for five bucket counts."""
    return inspection.hash_collisions(_read_training_split(spark, data_dir))


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top five terms by TF-IDF weight."""
    reviews = read_table(spark, data_dir, "reviews")
    return inspection.keywords(reviews, get_labeled_split(reviews, "train"))


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the count and TF-IDF classifiers' test predictions against the true labels."""
    train_df, test_df = get_train_test_splits(read_table(spark, data_dir, "reviews"))
    fit_tasks = (
        partial(model_cls.fit, train_df) for model_cls in (CountModel, TfidfModel)
    )
    count_model, tfidf_model = run_concurrently(spark, *fit_tasks)
    return evaluation.agreement(
        count=count_model.predict(test_df), tfidf=tfidf_model.predict(test_df)
    )


def tfidf_linear_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression probability and predicted class for each test review."""
    train_df, test_df = get_train_test_splits(read_table(spark, data_dir, "reviews"))
    return LinearModel.fit(train_df).predict(test_df)


def review_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly drift in the term distribution of new reviews relative to the training set."""
    feed = deduplicate_reviews(read_table(spark, data_dir, "review_feed"), "posted_at")
    return drift.weekly_drift(feed, _read_training_split(spark, data_dir))
