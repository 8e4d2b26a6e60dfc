from itertools import permutations

import pytest

from shelfsight.functions.text import SPACE, Tokenizer
from shelfsight.models import evaluation
from shelfsight.models.count_model import CountModel
from shelfsight.models.scoring import UntrainableError
from shelfsight.models.tfidf_model import TfidfModel
from shelfsight.sources.corpus import get_train_test_splits
from shelfsight.sources.tables import read_table
from tests.samples import DOCUMENTS_SCHEMA, TEST_ROWS, TRAINING_ROWS
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def model(spark):
    return CountModel.fit(
        make_df(
            spark, [*TRAINING_ROWS, (6, None, "fun"), (7, 0.5, "bad")], DOCUMENTS_SCHEMA
        )
    )


def test_class_table(model):
    assert_rows(
        model.class_table(), [(1.0, 3, 0.6, 6, 3, 1 / 10), (0.0, 2, 0.4, 3, 2, 1 / 6)]
    )


def test_likelihoods(model):
    positive = [
        (1.0, "fun", 3, 4 / 10),
        (1.0, "top", 2, 3 / 10),
        (1.0, "the", 1, 2 / 10),
    ]
    assert_rows(
        model.term_table(), [*positive, (0.0, "bad", 2, 3 / 6), (0.0, "the", 1, 2 / 6)]
    )


def test_scores(spark, model):
    expected = [
        (11, 1.0, -6.291569, -3.547380, 1.0),
        (12, 1.0, -2.708050, -1.427116, 1.0),
        (13, 1.0, -6.291569, -6.255430, 1.0),
        (14, 0.0, -1.609438, -2.813411, 0.0),
        (15, 0.0, -0.916291, -0.510826, 1.0),
    ]
    assert_rows(
        model.predict(make_df(spark, TEST_ROWS, DOCUMENTS_SCHEMA)),
        expected,
        tolerance=1e-6,
    )


def test_compat_scores_use_all_tokens_and_raw_prior(spark, model):
    expected = [
        (11, 1.0, -4.975278, -2.436554, 1.0),
        (12, 1.0, -8.558797, -9.526631, 0.0),
        (13, 1.0, -4.975278, -5.144604, 0.0),
        (14, 0.0, -2.084907, -4.005170, 0.0),
        (15, 0.0, 0.4, 0.6, 1.0),
    ]
    assert_rows(
        model.predict(make_df(spark, TEST_ROWS, DOCUMENTS_SCHEMA), compat=True),
        expected,
        tolerance=1e-6,
    )


def test_ties_predict_class_0_regardless_of_word_order(spark):
    symmetric_rows = [
        (1, 1.0, "fun " * 6 + "top " * 2),
        (2, 0.0, "bad " * 6 + "sad " * 2),
    ]
    texts = [
        " ".join(words * 9)
        for words in permutations(["fun", "top", "bad", "sad", "new"])
    ]
    documents = [(i, 0.0, text) for i, text in enumerate([None, *texts])]
    model = CountModel.fit(make_df(spark, symmetric_rows, DOCUMENTS_SCHEMA))
    accuracy = evaluation.accuracy(
        model.predict(make_df(spark, documents, DOCUMENTS_SCHEMA))
    )
    assert_rows(accuracy, [(121, 121, 1.0)])


def test_likelihoods_sum_to_one_and_conflicting_labels_give_chance_accuracy(
    spark, odd_dir
):
    train_df, test_df = get_train_test_splits(read_table(spark, odd_dir, "reviews"))
    model = CountModel.fit(train_df, smoothing=0.3)
    likelihood_sums = model.term_table().groupBy("label").sum("prob")
    assert_rows(
        likelihood_sums,
        [(float(label), 1 - model.unseen_likelihood(label)) for label in (0, 1)],
    )
    conflicting_df = test_df.union(test_df.withColumn("label", 1 - test_df["label"]))
    assert evaluation.accuracy(model.predict(conflicting_df)).first().accuracy == 0.5


def test_probabilities_of_very_long_texts_stay_in_range(spark, model):
    documents = make_df(
        spark, [(1, 1.0, "fun " * 50_000), (2, 0.0, "bad " * 50_000)], DOCUMENTS_SCHEMA
    )
    assert_rows(
        evaluation.calibration(model.predict(documents)),
        [(9, 1, 1, 1.0), (0, 1, 0, 0.0)],
    )


def test_metrics_are_null_for_empty_test_set(spark, model):
    empty_predictions = model.predict(make_df(spark, [], DOCUMENTS_SCHEMA))
    assert_rows(evaluation.error_summary(empty_predictions), [(0, 0, 0, None)])
    assert_rows(evaluation.roc_auc(empty_predictions), [(0, 0, None)])
    empty_classes = [(label, 0, 0, 0, None, None, None) for label in (0.0, 1.0)]
    assert_rows(evaluation.class_report(empty_predictions), empty_classes)


def test_class_without_tokens_is_listed_but_predict_raises(spark):
    documents = make_df(spark, [(1, 0.0, "bad"), (2, 1.0, "lovely")], DOCUMENTS_SCHEMA)
    model = CountModel.fit(documents)
    assert_rows(
        model.class_table(), [(0.0, 1, 0.5, 1, 1, 1 / 3), (1.0, 1, 0.5, 0, 0, 1.0)]
    )
    with pytest.raises(UntrainableError, match="class 1 has no training tokens"):
        model.predict(documents)


def test_save_and_load_preserve_model_settings(spark, output):
    train_df = make_df(spark, TRAINING_ROWS, DOCUMENTS_SCHEMA)
    test_df = make_df(spark, TEST_ROWS, DOCUMENTS_SCHEMA)
    model = CountModel.fit(train_df, Tokenizer(SPACE, min_length=4), smoothing=0.5)
    model.save(output)
    assert_rows(
        CountModel.load(spark, output).predict(test_df),
        model.predict(test_df).collect(),
    )
    with pytest.raises(ValueError, match="holds a count model"):
        TfidfModel.load(spark, output)
