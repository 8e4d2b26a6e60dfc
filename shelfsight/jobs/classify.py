"""Train, apply and evaluate the review classifiers."""

from pyspark.sql import DataFrame, SparkSession

from shelfsight.models import evaluation
from shelfsight.models.count_model import CountModel
from shelfsight.models.files import read_model_kind
from shelfsight.models.tfidf_model import TfidfModel
from shelfsight.sources import versions
from shelfsight.sources.corpus import (
    get_labeled_split,
    write_corpus,
    get_train_test_splits,
)
from shelfsight.sources.tables import write_table
from shelfsight.sources.text_files import read_lines

MODELS = {"count": CountModel, "tfidf": TfidfModel}


def run_count_classifier(
    spark: SparkSession, review_files: str, output: str, compat: bool = False
) -> DataFrame:
    """Train on the two training files, classify the two test files, and return the accuracy.

    ``corpus``, ``model``, ``predictions`` and ``accuracy`` are published atomically. For
    ``compat``, see :meth:`CountModel.predict`.
    """
    with versions.publish(spark, output) as version_dir:
        corpus = write_corpus(read_lines(spark, review_files), f"{version_dir}/corpus")
        train_df, test_df = get_train_test_splits(corpus)
        model = CountModel.fit(train_df).require_tokens()
        model.save(f"{version_dir}/model")
        predictions = write_table(
            model.predict(test_df, compat), f"{version_dir}/predictions"
        )
        return write_table(
            evaluation.error_summary(predictions), f"{version_dir}/accuracy"
        )


def run_tfidf_classifier(
    spark: SparkSession, review_files: str, output: str
) -> DataFrame:
    """Train on the two training files, classify all four, and return the accuracy per split.

    ``corpus``, ``model``, ``predictions`` and ``accuracy`` are published atomically.
    """
    with versions.publish(spark, output) as version_dir:
        corpus = write_corpus(read_lines(spark, review_files), f"{version_dir}/corpus")
        model = TfidfModel.fit(get_labeled_split(corpus, "train")).require_documents()
        model.save(f"{version_dir}/model")
        predictions = write_table(model.predict(corpus), f"{version_dir}/predictions")
        return write_table(
            evaluation.accuracy(predictions, "split"), f"{version_dir}/accuracy"
        )


def load_classifier(spark: SparkSession, model_path: str) -> CountModel | TfidfModel:
    """Load the latest model saved at a path, detecting its type."""
    return MODELS[read_model_kind(spark, model_path)].load(spark, model_path)


def score_documents(model_path: str, documents: DataFrame, output: str) -> DataFrame:
    """Classify each document's ``text`` with a saved model and publish the predictions."""
    spark = documents.sparkSession
    model = load_classifier(spark, model_path)
    with versions.publish(spark, output) as version_dir:
        return write_table(model.predict(documents), version_dir)
