import numpy as np
from pyspark.sql.functions import avg, col, lit, sqrt

from shelfsight.models.biases import BiasModel
from shelfsight.operators.ratings import filter_explicit_ratings
from shelfsight.plans.discovery import predict_ratings
from shelfsight.sources.tables import RATINGS_SCHEMA, read_table
from tests.support import assert_matches_sql, assert_rows, make_df


def test_single_iteration_matches_hand_computed_values(spark):
    ratings = [("kind", "good", 10.0), ("kind", "poor", 6.0), ("harsh", "poor", 2.0)]
    ignored_ratings = [("kind", "good", 0.0), (None, "good", 1.0), ("harsh", None, 9.0)]
    model = BiasModel.fit(
        make_df(spark, ratings + ignored_ratings, RATINGS_SCHEMA),
        iterations=1,
        damping=0.0,
    )
    user_means = [("user", "kind", 2, 7.0), ("user", "harsh", 1, 4.0)]
    book_means = [("book", "good", 1, 10.0), ("book", "poor", 2, 4.0)]
    assert_rows(model.adjusted_means(), user_means + book_means)

    expected = [
        ("kind", "good", 10.0),
        ("harsh", "good", 8.0),
        ("", "poor", 4.0),
        (None, "", 6.0),
    ]
    pairs_df = make_df(spark, expected, RATINGS_SCHEMA).drop("book_rating")
    assert_rows(model.predict(pairs_df), expected)

    errors_df = model.errors(pairs_df.withColumn("book_rating", lit(9.0)))
    expected_errors = [
        (True, True, 2, 1.0, 3.0),
        (False, True, 1, 5.0, 3.0),
        (False, False, 1, 3.0, 3.0),
    ]
    assert_rows(errors_df, expected_errors)


def test_training_converges_to_least_squares_solution(spark):
    """Users rate only adjacent books, so separating user and book effects takes many iterations."""
    pairs = [(user, book) for user in range(8) for book in (user, user + 1)] * 4
    values = np.array([5.0 + user - book / 2 for user, book in pairs])
    design_matrix = np.array(
        [np.eye(17)[user] + np.eye(17)[8 + book] for user, book in pairs]
    )
    exact_effects = np.linalg.solve(
        design_matrix.T @ design_matrix + np.eye(17),
        design_matrix.T @ (values - values.mean()),
    )
    ratings = [
        (str(user), str(book), value) for (user, book), value in zip(pairs, values)
    ]
    model = BiasModel.fit(make_df(spark, ratings, RATINGS_SCHEMA), damping=1.0)
    expected = [
        (str(book), effect) for book, effect in enumerate(exact_effects[8:].tolist())
    ]
    assert_rows(model.books.select("isbn", "effect"), expected, tolerance=0.04)


def test_outperforms_mean_baseline_on_new_ratings(spark, data_dir):
    global_mean = (
        filter_explicit_ratings(read_table(spark, data_dir, "ratings"))
        .agg(avg("book_rating"))
        .first()[0]
    )
    rmse_exprs = (
        sqrt(avg((col("book_rating") - prediction) ** 2))
        for prediction in (col("predicted_rating"), global_mean)
    )
    model_rmse, baseline_rmse = (
        predict_ratings(spark, data_dir).agg(*rmse_exprs).first()
    )
    assert model_rmse <= 0.95 * baseline_rmse


def test_each_event_has_one_prediction_within_rating_range(spark, odd_dir, as_if_large):
    in_range_df = predict_ratings(spark, odd_dir).filter(
        col("predicted_rating").between(1, 10)
    )
    events_sql = """
        SELECT DISTINCT event_id, user_id, isbn, book_rating FROM rating_feed
        WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND book_rating > 0"""
    assert_matches_sql(in_range_df.drop("predicted_rating"), events_sql, odd_dir)
