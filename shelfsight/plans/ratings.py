"""Reports on the stored ratings, users and books."""

from pyspark.sql import DataFrame, SparkSession

from shelfsight.operators import authors, breakdowns, integrity, ratings, sketches
from shelfsight.sources.tables import read_table, read_tables


def rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null ratings."""
    return ratings.count_ratings(read_table(spark, data_dir, "ratings"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per rating value."""
    return ratings.histogram(read_table(spark, data_dir, "ratings"))


def implicit_explicit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implicit (zero), explicit (non-zero) and total ratings."""
    return ratings.counts_by_kind(rating_histogram(spark, data_dir))


def avg_rating_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating sum, count and mean per user location."""
    return ratings.aggregate_by_location(
        *read_tables(spark, data_dir, "ratings", "users")
    )


def ratings_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user location."""
    return avg_rating_by_location(spark, data_dir).select("location", "n_ratings")


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location with the most ratings."""
    return ratings.get_top_locations(ratings_per_location(spark, data_dir))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user."""
    return ratings.count_by_user(read_table(spark, data_dir, "ratings"))


def ratings_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per author."""
    return ratings.count_by_author(*read_tables(spark, data_dir, "ratings", "books"))


def join_users_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings to users to add the user's location."""
    return ratings.with_location(*read_tables(spark, data_dir, "ratings", "users"))


def join_books_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings to books to add the book's author."""
    return ratings.with_author(*read_tables(spark, data_dir, "ratings", "books"))


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ratings dropped or duplicated by the user and book joins, and unrated keys."""
    return integrity.build_key_report(
        *read_tables(spark, data_dir, "ratings", "users", "books")
    )


def repairable_book_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map malformed ISBNs in orphaned ratings to their matching catalogue ISBNs."""
    return integrity.find_repairable_isbns(
        *read_tables(spark, data_dir, "ratings", "books")
    )


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rating count, distinct users and mean rating by city, region and country."""
    return breakdowns.summarize_by_location(
        *read_tables(spark, data_dir, "ratings", "users")
    )


def ratings_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by ten-year age band."""
    return breakdowns.summarize_by_age_band(
        *read_tables(spark, data_dir, "ratings", "users")
    )


def ratings_by_publisher_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rated book count, rating count and mean explicit rating by publisher and decade."""
    return breakdowns.summarize_by_publisher_and_decade(
        *read_tables(spark, data_dir, "ratings", "books")
    )


def book_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reader count and the mean and median rating for each book in the catalogue."""
    return breakdowns.summarize_by_book(
        *read_tables(spark, data_dir, "ratings", "books")
    )


def top_rated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-rated authors with at least ten explicit ratings."""
    return breakdowns.best_rated_authors(
        *read_tables(spark, data_dir, "ratings", "books")
    )


def top_authors_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three authors by rating count for each location."""
    tables = read_tables(spark, data_dir, "ratings", "users", "books")
    return breakdowns.favourite_authors_by_location(*tables)


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of ratings per user and the most active users' cumulative share."""
    return breakdowns.activity_distribution(
        *read_tables(spark, data_dir, "ratings", "users")
    )


def approx_readers_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct reader count per author."""
    return sketches.readers_per_author(
        *read_tables(spark, data_dir, "ratings", "books")
    )


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the rating count per user."""
    return sketches.activity_quantiles(read_table(spark, data_dir, "ratings"))


def unify_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each author name variant to its canonical name and total book and rating counts."""
    return authors.canonicalize_names(*read_tables(spark, data_dir, "books", "ratings"))
