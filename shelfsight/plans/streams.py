"""Plans that run the streaming jobs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfsight.models.count_model import CountModel
from shelfsight.sources import dumps
from shelfsight.sources.corpus import CLASSES, get_labeled_split
from shelfsight.sources.scratch import new_scratch_path
from shelfsight.sources.tables import read_table, stream_table
from shelfsight.sources.text_files import stream_lines, unpacked
from shelfsight.streaming import ingest, ratings, reviews


def stream_load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating files from the landing directory and return per-file load statistics."""
    output_path = new_scratch_path(spark, "ingested-ratings")
    with unpacked(spark, data_dir, "rating_lines") as (landing_dir,):
        ingest.start_ingest(
            stream_lines(spark, landing_dir), dumps.RATINGS, output_path
        ).awaitTermination()
    return ingest.summarize_rating_files(
        ingest.read_ingested(spark, dumps.RATINGS, output_path)
    )


def stream_daily_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed ratings and late arrivals per day and rating value."""
    output_path = new_scratch_path(spark, "daily-histogram")
    events = stream_table(spark, data_dir, "rating_feed")
    ratings.start_daily_histogram(events, output_path).awaitTermination()
    return ratings.read_daily_histogram(spark, output_path)


def stream_location_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of streamed ratings per location."""
    output_path = new_scratch_path(spark, "location-averages")
    events = stream_table(spark, data_dir, "rating_feed")
    users = read_table(spark, data_dir, "users")
    ratings.start_location_averages(events, users, output_path).awaitTermination()
    return ratings.read_location_averages(spark, output_path)


def stream_trending_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten authors by rating count in each seven-day sliding window."""
    output_path = new_scratch_path(spark, "author-trends")
    events = stream_table(spark, data_dir, "rating_feed")
    books = read_table(spark, data_dir, "books")
    ratings.start_author_trends(events, books, output_path).awaitTermination()
    return ratings.read_trending_authors(spark, output_path)


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest streamed rating for each user and book."""
    output_path = new_scratch_path(spark, "latest-ratings")
    events = stream_table(spark, data_dir, "rating_feed")
    ratings.start_latest_ratings(events, output_path).awaitTermination()
    return ratings.read_latest_ratings(spark, output_path)


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's rating events."""
    output_path = new_scratch_path(spark, "rating-sessions")
    events = stream_table(spark, data_dir, "rating_feed")
    ratings.start_sessions(events, output_path).awaitTermination()
    return ratings.read_sessions(spark, output_path)


def stream_rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed reviews to explicit ratings on user and book, within an hour of posting."""
    output_path = new_scratch_path(spark, "rated-reviews")
    review_events = stream_table(spark, data_dir, "review_feed")
    rating_events = stream_table(spark, data_dir, "rating_feed")
    reviews.start_matching(review_events, rating_events, output_path).awaitTermination()
    return reviews.read_matches(spark, output_path)


def stream_nb_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the count model incrementally on streamed lines and return its term table."""
    output_path = new_scratch_path(spark, "streamed-model")
    lines = stream_table(spark, data_dir, "review_lines")
    reviews.start_training(lines, output_path).awaitTermination()
    model = reviews.read_trained_model(spark, output_path)
    return model.term_table(prior=[lit(model.prior(label)) for label in CLASSES])


def stream_nb_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the count model, then use it to classify streamed reviews."""
    output_path = new_scratch_path(spark, "streamed-predictions")
    training = get_labeled_split(read_table(spark, data_dir, "reviews"), "train")
    CountModel.fit(training).require_tokens().save(f"{output_path}/model")
    review_events = stream_table(spark, data_dir, "review_feed")
    reviews.start_scoring(
        review_events, f"{output_path}/model", output_path
    ).awaitTermination()
    return reviews.read_predictions(spark, output_path)
