"""Data mining plans: book similarity, rating biases, recommendations and topic modelling."""

from pyspark.sql import DataFrame, SparkSession

from shelfsight.models import topics
from shelfsight.models.biases import BiasModel
from shelfsight.models.recommender import TasteModel
from shelfsight.operators import components, similarity
from shelfsight.operators.ratings import filter_explicit_ratings
from shelfsight.sources.tables import read_table, read_tables


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar books for each book, by cosine similarity of ratings."""
    return similarity.similar_books(read_table(spark, data_dir, "ratings"))


def reader_book_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of books linked by shared readers."""
    return components.book_components(read_table(spark, data_dir, "ratings"))


def user_book_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and book mean ratings, each adjusted for the other's bias."""
    return BiasModel.fit(
        read_table(spark, data_dir, "ratings"), iterations=10
    ).adjusted_means()


def _load_model_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[BiasModel, DataFrame]:
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    events = (
        filter_explicit_ratings(feed)
        .select("event_id", "user_id", "isbn", "book_rating")
        .distinct()
    )
    return BiasModel.fit(ratings, damping=2.0), events


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each explicit rating in the feed using a bias model fitted on stored ratings."""
    model, events = _load_model_and_events(spark, data_dir)
    return model.predict(events)


def rating_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating prediction errors for known and cold-start users and books."""
    model, events = _load_model_and_events(spark, data_dir)
    return model.errors(events)


def recommend_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unread books for each user."""
    return TasteModel.fit(read_table(spark, data_dir, "ratings")).recommend()


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommender's hit rate on the rating feed with a popularity baseline."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    return TasteModel.fit(ratings).hit_rates(feed)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract review topics with their top terms and sentiment."""
    return topics.discover_topics(read_table(spark, data_dir, "reviews"))
