"""Predicted review sentiment, aggregated by author and by reviewer rating."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from shelfsight.functions.numbers import sum_columns
from shelfsight.operators.joins import salted_join
from shelfsight.operators.ratings import latest_per_pair, filter_explicit_ratings
from shelfsight.sources.corpus import POSITIVE


def summarize_by_author(predictions: DataFrame, books: DataFrame) -> DataFrame:
    """Compute the review count and positive share per author. Predictions must include ``isbn``."""
    authors = books.select("isbn", "book_author")
    return _compute_positive_share(
        salted_join(authors, _count_predictions(predictions, "isbn"), "isbn"),
        "book_author",
    )


def summarize_by_reviewer_rating(
    predictions: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute the review count and positive share by the reviewer's rating of the book.

    Uses the latest explicit rating that has a timestamp. Predictions must include ``user_id`` and
    ``isbn``. A positive share that increases with the rating validates the classifier on these
    reviews without manual labels.
    """
    ratings = latest_per_pair(
        filter_explicit_ratings(events).filter(col("rated_at").isNotNull())
    )
    join_keys = ["user_id", "isbn"]
    return _compute_positive_share(
        _count_predictions(predictions, *join_keys).join(ratings, join_keys),
        "book_rating",
    )


def _count_predictions(predictions: DataFrame, *group_cols: str) -> DataFrame:
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("n_reviews"),
        count_if(col("prediction") == POSITIVE).alias("n_positive"),
    )


def _compute_positive_share(counts: DataFrame, group_col: str) -> DataFrame:
    totals = counts.groupBy(group_col).agg(*sum_columns("n_reviews", "n_positive"))
    return totals.withColumn("positive_share", col("n_positive") / col("n_reviews"))
