"""Test evaluation, tuning and model inspection on small datasets with hand-computed results.

Counting only three-letter tokens, the positive sample training reviews have the term counts fun=3,
top=2 and the=1, giving likelihoods of ``(n + 1) / 10``. The negative reviews have bad=2 and the=1,
giving ``(n + 1) / 6``. The prior odds are 3 : 2, and each occurrence multiplies them by a likelihood
ratio of 2.4 for "fun", 1.8 for "top", 0.2 for "bad" and 0.6 for any other term.
"""

import math
from datetime import date, datetime

import pytest

from shelfsight.models import drift, evaluation, inspection, tuning
from shelfsight.models.count_model import CountModel
from shelfsight.models.tfidf_model import TfidfModel
from shelfsight.operators import authors, sentiment
from shelfsight.sources.tables import RATING_FEED_SCHEMA, RATINGS_SCHEMA
from tests import samples
from tests.support import assert_rows, make_df


def reviews(spark, *labeled_texts):
    return make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(labeled_texts)],
        samples.DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def training(spark):
    return make_df(spark, samples.TRAINING_ROWS, samples.DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return CountModel.fit(training)


@pytest.mark.parametrize("kind", [CountModel, TfidfModel])
@pytest.mark.parametrize("columns", [["label", "text"], ["text"]])
def test_documents_without_ids_are_scored_per_row(spark, training, kind, columns):
    documents = reviews(
        spark, *[(1.0, "fun"), (1.0, "bad film"), (1.0, None), (0.0, "fun")] * 3
    )
    model = kind.fit(training)
    without_ids = model.predict(documents.select(*columns))
    assert_rows(
        without_ids, model.predict(documents).select(*without_ids.columns).collect()
    )
    assert without_ids.count() == 12


def test_auc_gives_ties_half_credit(spark, model):
    """Of the 3 negatives, "fun" outranks all, "top" outranks 2 and ties 1, "the" outranks 1 and ties 1."""
    test_df = reviews(
        spark, *zip([1.0] * 3 + [0.0] * 3, "fun top the top new bad".split())
    )
    assert_rows(evaluation.roc_auc(model.predict(test_df)), [(3, 3, 7 / 9)])


def test_cross_validation_scores_each_held_out_fold(spark):
    """Both folds are balanced, so an unseen term produces a tie and is predicted as class 0.

    The model trained on the odd fold treats "top" as negative and has not seen "sad" or "joy".
    """
    even_fold = [
        (1.0, "fun"),
        (1.0, "top"),
        (1.0, "joy"),
        (0.0, "bad"),
        (0.0, "sad"),
        (0.0, "ugh"),
    ]
    odd_fold = [
        (1.0, "fun"),
        (1.0, "wow"),
        (1.0, "yes"),
        (0.0, "bad"),
        (0.0, "top"),
        (0.0, "meh"),
    ]
    documents = reviews(
        spark, *(review for pair in zip(even_fold, odd_fold) for review in pair)
    )
    assert_rows(
        tuning.cross_validate(documents, n_folds=2), [(0, 6, 4, 4 / 6), (1, 6, 3, 0.5)]
    )


def test_count_sweep(spark, training):
    """The odds for "dull" and "top bad" are 1.5 and 0.54, or 1.5 and 0.85 with smoothing 100.

    When longer tokens are included, they are 0.6 and 0.96, or 1.48 and 1.47 with smoothing 100.
    """
    test_df = reviews(spark, (0.0, "dull"), (0.0, "top bad"))
    results = tuning.sweep_count_model(
        training, test_df, ["exactly_3", "at_least_3"], [1, 100]
    )
    n_correct = {("exactly_3", 1.0): 1, ("exactly_3", 100.0): 1, ("at_least_3", 1.0): 2}
    expected = [(*params, 2, n, n / 2) for params, n in n_correct.items()]
    assert_rows(results, [*expected, ("at_least_3", 100.0, 2, 0, 0.0)])


def test_tfidf_sweep(spark):
    """With one hash bucket, or below the minimum frequency, a term has no signal and the classes tie."""
    training = reviews(
        spark, (1.0, "fun"), (1.0, "fun top"), (0.0, "bad"), (0.0, "bad sad")
    )
    test_df = reviews(spark, (1.0, "fun"), (1.0, "top"), (0.0, "bad"), (0.0, None))
    n_correct = {
        (1, 1): 2,
        (1, 2): 2,
        (1, 3): 2,
        (1024, 1): 4,
        (1024, 2): 3,
        (1024, 3): 2,
    }
    results = tuning.sweep_tfidf_model(training, test_df, [1, 1024], [1, 2, 3])
    assert_rows(results, [(*params, 4, n, n / 4) for params, n in n_correct.items()])


def test_self_training_propagates_labels_to_cooccurring_terms(spark):
    """The unseen term "joy" ties at first, then becomes positive once "fun joy" is pseudo-labeled."""
    training = reviews(spark, (1.0, "fun"), (0.0, "bad"))
    unlabeled = reviews(spark, (None, "fun joy"), (None, "bad sad"))
    test_df = reviews(spark, (1.0, "joy"), (0.0, "sad"))
    assert_rows(
        tuning.self_train(training, unlabeled, test_df, 1), [(0, 1, 2, 1), (1, 1, 2, 2)]
    )


def test_indicative_terms(spark, model):
    positive = [(1.0, 1, "fun", 3, 0, 2.4), (1.0, 2, "top", 2, 0, 1.8)]
    negative = [(0.0, 1, "bad", 2, 0, 5.0), (0.0, 2, "the", 1, 1, 1 / 0.6)]
    assert_rows(inspection.indicative_terms(model, k=2), positive + negative)

    tied_model = CountModel.fit(
        reviews(spark, (1.0, "zoo bee bee bee ant"), (0.0, "bee"))
    )
    ranked = (
        inspection.indicative_terms(tied_model)
        .filter("label = 1")
        .select("place", "term")
    )
    assert_rows(ranked, [(1, "ant"), (2, "bee"), (3, "zoo")])


def test_vocabulary_coverage(spark, model):
    texts = ["fun fun top the", "fun film", "bad new old", ""]
    test_df = reviews(spark, *zip([1.0, 1.0, 0.0, 0.0], texts))
    expected = [
        (1.0, "positive_only", 4, 2, 2),
        (1.0, "both", 1, 1, 1),
        (1.0, "other_length", 1, 1, 1),
        (0.0, "negative_only", 1, 1, 1),
        (0.0, "unseen", 2, 2, 1),
    ]
    assert_rows(inspection.vocabulary_coverage(model, test_df), expected)


def test_hash_collisions_with_one_bucket_and_many_buckets(training):
    collisions = inspection.hash_collisions(training, [1, 1 << 20])
    assert_rows(collisions, [(1, 8, 1, 8, 15), (1 << 20, 8, 8, 0, 0)])


def test_keyword_ties_are_broken_alphabetically(spark, training):
    """Document frequencies in the five training reviews are film=3, fun=2, the=2, top=2 and bad=1."""
    documents = reviews(
        spark, (None, "top the fun film film bad bad bad"), (None, "bad")
    )
    expected = [
        (1, "film", 2 * math.log(1.5)),
        (2, "fun", math.log(2)),
        (3, "the", math.log(2)),
    ]
    assert_rows(
        inspection.keywords(documents, training, k=3), [(0, *row) for row in expected]
    )


def test_sentiment_shares(spark):
    prediction_rows = list(
        zip("uuvvw", ["a", "a", "b", None, "c"], [1.0, 0.0, 1.0, 1.0, 0.0])
    )
    predictions = make_df(
        spark, prediction_rows, "user_id STRING, isbn STRING, prediction DOUBLE"
    )
    book_rows = [
        ("a", "Reed"),
        ("b", "Reed"),
        ("b", "Reed"),
        ("c", None),
        (None, "Moss"),
    ]
    books = make_df(spark, book_rows, "isbn STRING, book_author STRING")
    assert_rows(
        sentiment.summarize_by_author(predictions, books),
        [("Reed", 4, 3, 0.75), (None, 1, 0, 0.0)],
    )

    noon = datetime(2024, 3, 1, 12)
    night = datetime(2024, 3, 1, 23)
    rating_rows = zip("uuuv", "aaab", [2.0, 9.0, 0.0, 4.0], [noon, noon, night, None])
    events = make_df(
        spark,
        [(i, *event, night) for i, event in enumerate(rating_rows)],
        RATING_FEED_SCHEMA,
    )
    assert_rows(
        sentiment.summarize_by_reviewer_rating(predictions, events), [(9.0, 2, 1, 0.5)]
    )


def test_drift_is_zero_for_identical_and_one_for_disjoint_terms(spark):
    sunday = datetime(2024, 3, 3, 23, 59)
    monday = datetime(2024, 3, 4)
    review_rows = [(sunday, "old fun"), (monday, "new"), (monday, "hip"), (None, "a")]
    feed = make_df(spark, review_rows, "posted_at TIMESTAMP_NTZ, text STRING")
    expected = [
        (date(2024, 2, 26), 1, 2, 0, 0.0, "fun"),
        (date(2024, 3, 4), 2, 2, 2, 1.0, "hip"),
        (None, 1, 0, 0, None, None),
    ]
    assert_rows(drift.weekly_drift(feed, reviews(spark, (1.0, "fun old"))), expected)


def test_initial_resolves_to_full_name_only_when_unambiguous(spark):
    names = [
        "A. Reed",
        "A. Reed",
        "ann  reed",
        "Ann Reed",
        "B. Moss",
        "Bo Moss",
        "Bea Moss",
        " ",
    ]
    books = make_df(
        spark, list(zip("11234567", names)), "isbn STRING, book_author STRING"
    )
    ratings = make_df(
        spark, [("u", "1", 0.0), ("u", "1", 0.0), ("u", "3", None)], RATINGS_SCHEMA
    )
    expected = [(name, "Ann Reed", 3, 2) for name in names[1:4]]
    assert_rows(
        authors.canonicalize_names(books, ratings),
        expected + [(n, n, 1, 0) for n in names[4:7]],
    )
