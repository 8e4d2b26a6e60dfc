import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql.functions import avg, col

from shelfsight.functions.text import TFIDF_TOKENIZER
from shelfsight.models.linear_model import LinearModel
from shelfsight.models.scoring import UntrainableError
from shelfsight.models.tfidf_model import TfidfModel
from shelfsight.operators.tokens import token_lists
from shelfsight.plans.tfidf_classifier import tfidf_linear_classifier
from shelfsight.sources.corpus import get_train_test_splits
from shelfsight.sources.tables import read_table
from tests.samples import DOCUMENTS_SCHEMA, TEST_ROWS, TRAINING_ROWS
from tests.support import assert_rows, make_df


def test_saved_model_produces_expected_scores(spark, output):
    TfidfModel.fit(make_df(spark, TRAINING_ROWS, DOCUMENTS_SCHEMA)).save(output)
    expected = [
        (11, 1.0, -29.674481, -27.224715, 1.0),
        (12, 1.0, -15.939292, -14.769223, 1.0),
        (13, 1.0, -29.309477, -27.462571, 1.0),
        (14, 0.0, -0.847298, -0.559616, 1.0),
        (15, 0.0, -0.847298, -0.559616, 1.0),
    ]
    predictions = TfidfModel.load(spark, output).predict(
        make_df(spark, TEST_ROWS, DOCUMENTS_SCHEMA)
    )
    assert_rows(predictions, expected, tolerance=1e-6)


@pytest.mark.parametrize("n_buckets, min_df", [(1 << 20, 2), (16, 30), (1000, 0)])
def test_scores_match_spark_ml_pipeline(spark, odd_dir, n_buckets, min_df):
    train_df, test_df = get_train_test_splits(
        read_table(spark, odd_dir, "reviews").coalesce(1)
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=n_buckets),
        IDF(inputCol="counts", outputCol="features", minDocFreq=min_df),
        NaiveBayes(),
    ]
    pipeline = Pipeline(stages=stages).fit(token_lists(train_df, TFIDF_TOKENIZER))
    expected = [
        (row.doc_id, row.label, *map(float, row.rawPrediction), row.prediction)
        for row in pipeline.transform(token_lists(test_df, TFIDF_TOKENIZER)).collect()
    ]
    assert_rows(TfidfModel.fit(train_df, n_buckets, min_df).predict(test_df), expected)


def test_error_identifies_missing_class(spark):
    model = TfidfModel.fit(make_df(spark, TRAINING_ROWS[3:], DOCUMENTS_SCHEMA))
    with pytest.raises(UntrainableError, match="class 1 has no training documents"):
        model.require_documents()


def test_linear_model_beats_majority_class_baseline_on_held_out_reviews(
    spark, data_dir
):
    predictions = tfidf_linear_classifier(spark, data_dir)
    is_correct = (col("prediction") == col("label")).cast("int")
    accuracy, positive_rate = predictions.agg(avg(is_correct), avg("label")).first()
    assert accuracy >= max(positive_rate, 1 - positive_rate) + 0.15


def test_linear_model_scores_edge_case_texts_without_label_leakage(spark):
    examples = [
        (1.0, "lovely film"),
        (0.0, "awful film"),
        (None, "awful"),
        (1.0, None),
        (0.0, ""),
    ]
    model = LinearModel.fit(
        make_df(
            spark, [(i, *row) for i, row in enumerate(examples * 5)], DOCUMENTS_SCHEMA
        ),
        64,
    )
    texts = ["LOVELY.", "lovely", "awful", None, "a b"]
    test_df = make_df(
        spark,
        [(i, float(i % 2), text) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    rows = sorted(model.predict(test_df).collect())
    assert [row.prediction for row in rows[:3]] == [1.0, 1.0, 0.0]
    assert rows[0].prob_positive == rows[1].prob_positive
    assert 0 < rows[3].prob_positive == rows[4].prob_positive < 1


def test_linear_model_trains_until_loss_converges(spark, data_dir):
    train_df, _ = get_train_test_splits(read_table(spark, data_dir, "reviews"))
    losses = (
        LinearModel.fit(train_df, 1 << 12).stages.stages[-1].summary.objectiveHistory
    )
    assert len(losses) > 11 and losses[-3] - losses[-1] < 1e-4 * losses[-1]
