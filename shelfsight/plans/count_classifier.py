"""Queries that train, apply and evaluate the count classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfsight.functions.text import ALL_WORDS_TOKENIZER, COUNT_TOKENIZER
from shelfsight.jobs import classify, model_update
from shelfsight.models import evaluation, inspection, tuning
from shelfsight.models.count_model import CountModel
from shelfsight.operators import sentiment, sketches, tokens
from shelfsight.sources.corpus import (
    deduplicate_reviews,
    get_labeled_split,
    label_training_lines,
)
from shelfsight.sources.scratch import new_scratch_path
from shelfsight.sources.tables import read_table
from shelfsight.sources.text_files import unpacked


def _read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return get_labeled_split(read_table(spark, data_dir, "reviews"), split)


def _fit_model(spark: SparkSession, data_dir: str) -> CountModel:
    return CountModel.fit(_read_split(spark, data_dir, "train"))


def _run_job(spark: SparkSession, data_dir: str, compat: bool) -> DataFrame:
    output_dir = new_scratch_path(spark, "count-classifier")
    with unpacked(spark, data_dir, "review_lines") as (source,):
        return classify.run_count_classifier(spark, source, output_dir, compat)


def count_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole count-classifier job, from the four class files to its test accuracy."""
    return _run_job(spark, data_dir, compat=False)


def count_classifier_job_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole count-classifier job with the scoring of earlier runs."""
    return _run_job(spark, data_dir, compat=True)


def tokens_exact_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's three-character tokens with their positions."""
    texts = read_table(spark, data_dir, "reviews").select("doc_id", "text")
    return tokens.token_positions(texts, COUNT_TOKENIZER)


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequencies of each review."""
    texts = read_table(spark, data_dir, "reviews").select("doc_id", "text")
    return tokens.term_frequencies(texts, ALL_WORDS_TOKENIZER)


def class_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document, token and vocabulary counts, prior and unseen-term likelihood per class."""
    return _fit_model(spark, data_dir).class_table()


def nb_term_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term counts and Laplace-smoothed likelihoods per class."""
    return _fit_model(spark, data_dir).term_table()


def nb_term_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's contribution to both class scores of each test review."""
    model = _fit_model(spark, data_dir)
    return inspection.term_contributions(model, _read_split(spark, data_dir, "test"))


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and predicted class of each test review."""
    return _fit_model(spark, data_dir).predict(_read_split(spark, data_dir, "test"))


def nb_predict_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and predicted class of each test review, using legacy scoring."""
    return _fit_model(spark, data_dir).predict(
        _read_split(spark, data_dir, "test"), compat=True
    )


def nb_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count classifier's accuracy on the test reviews."""
    return evaluation.accuracy(nb_predict(spark, data_dir))


def class_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count classifier's error count, precision, recall and F1 per class."""
    return evaluation.class_report(nb_predict(spark, data_dir))


def nb_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count classifier's ROC AUC on the test reviews."""
    return evaluation.roc_auc(nb_predict(spark, data_dir))


def nb_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count classifier's predicted probabilities with the observed positive rate."""
    return evaluation.calibration(nb_predict(spark, data_dir))


def nb_indicative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 terms with the highest likelihood ratio for each class."""
    return inspection.indicative_terms(_fit_model(spark, data_dir))


def nb_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test tokens that are in vocabulary, out of vocabulary or filtered out by length."""
    model = _fit_model(spark, data_dir)
    return inspection.vocabulary_coverage(model, _read_split(spark, data_dir, "test"))


def nb_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count classifier's accuracy with five-fold cross-validation."""
    return tuning.cross_validate(read_table(spark, data_dir, "reviews"))


def nb_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy over a grid of three length rules and three smoothing values."""
    training = _read_split(spark, data_dir, "train")
    test = _read_split(spark, data_dir, "test")
    return tuning.sweep_count_model(training, test)


def nb_self_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate self-training of the count classifier on the pseudo-labeled review feed."""
    training = _read_split(spark, data_dir, "train")
    test = _read_split(spark, data_dir, "test")
    feed = deduplicate_reviews(read_table(spark, data_dir, "review_feed"))
    return tuning.self_train(
        training, feed.withColumnRenamed("review_id", "doc_id"), test
    )


def nb_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved count model's terms after an incremental update with new training files."""
    model_path = new_scratch_path(spark, "count-model")
    model_update.initialize(_read_split(spark, data_dir, "train"), model_path)
    new_documents = label_training_lines(read_table(spark, data_dir, "review_lines"))
    model_update.learn(new_documents, "review files", model_path)
    return model_update.read_growth(spark, model_path)


def nb_label_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabeled reviews with the saved count model."""
    output_dir = new_scratch_path(spark, "unlabelled-reviews")
    _fit_model(spark, data_dir).require_tokens().save(f"{output_dir}/model")
    unlabeled = read_table(spark, data_dir, "reviews").filter(col("label").isNull())
    documents = unlabeled.select("doc_id", "text")
    return classify.score_documents(
        f"{output_dir}/model", documents, f"{output_dir}/predictions"
    )


def sentiment_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of new reviews that the count classifier predicts positive, per author."""
    reviews = deduplicate_reviews(read_table(spark, data_dir, "review_feed"), "isbn")
    predictions = _fit_model(spark, data_dir).predict(reviews)
    return sentiment.summarize_by_author(
        predictions, read_table(spark, data_dir, "books")
    )


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of new reviews predicted positive, by the reviewer's rating of the book."""
    reviews = deduplicate_reviews(
        read_table(spark, data_dir, "review_feed"), "user_id", "isbn"
    )
    predictions = _fit_model(spark, data_dir).predict(reviews)
    return sentiment.summarize_by_reviewer_rating(
        predictions, read_table(spark, data_dir, "rating_feed")
    )


def approx_vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of the training reviews, per class and overall."""
    return sketches.vocabulary_sizes(_read_split(spark, data_dir, "train"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's most frequent training terms, with estimated counts."""
    return sketches.estimate_frequent_terms(_read_split(spark, data_dir, "train"))
