"""Core rating reports, and joins of ratings to users and books.

Join keys are compared as exact strings and null keys never match. Duplicate rows are counted, and
a key that appears twice in a dimension table has its ratings counted twice. Reports exclude null
ratings and include implicit (zero) ratings.

Reports pre-aggregate ratings to one row per user or book before joining, so hot keys such as
bestsellers or bulk accounts do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct, try_divide

from shelfsight.functions.attributes import is_explicit, rating_kind
from shelfsight.functions.numbers import sum_columns, total
from shelfsight.operators.joins import Salting, lookup_join, salted_join


def filter_rated(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null rating."""
    return ratings.filter(col("book_rating").isNotNull())


def filter_explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``user_id`` and ``isbn`` and a rating above 0."""
    return ratings.filter(
        col("user_id").isNotNull() & col("isbn").isNotNull() & (col("book_rating") > 0)
    )


def aggregate_totals(ratings: DataFrame, key: str) -> DataFrame:
    """Compute ``n_ratings``, ``n_explicit`` and ``rating_sum`` per key, including the null key."""
    return (
        filter_rated(ratings)
        .groupBy(key)
        .agg(
            count("*").alias("n_ratings"),
            count_if(is_explicit(col("book_rating"))).alias("n_explicit"),
            F.sum("book_rating").alias("rating_sum"),
        )
    )


def with_totals(dimension: DataFrame, ratings: DataFrame, key: str) -> DataFrame:
    """Inner-join a user or book dimension table to its rating totals."""
    return salted_join(dimension, aggregate_totals(ratings, key), key)


def avg_rating() -> Column:
    """Aggregate rating totals into the mean rating, including zeros."""
    return try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("avg_rating")


def avg_explicit() -> Column:
    """Aggregate rating totals into the mean non-zero rating, or null if there are none."""
    return try_divide(F.sum("rating_sum"), F.sum("n_explicit")).alias("avg_explicit")


def count_ratings(ratings: DataFrame) -> DataFrame:
    """Return a single row with the number of non-null ratings."""
    return ratings.agg(count("book_rating").alias("n_ratings"))


def histogram(ratings: DataFrame) -> DataFrame:
    """Count the ratings for each distinct rating value."""
    return aggregate_totals(ratings, "book_rating").select("book_rating", "n_ratings")


def counts_by_kind(rating_histogram: DataFrame) -> DataFrame:
    """Sum a histogram into the three rows ``implicit``, ``explicit`` and ``total``."""
    explicit = is_explicit(col("book_rating"))
    return rating_histogram.agg(
        total("n_ratings", ~explicit).alias("implicit"),
        total("n_ratings", explicit).alias("explicit"),
        total("n_ratings").alias("total"),
    ).unpivot([], None, "kind", "n_ratings")


def count_by_user(ratings: DataFrame) -> DataFrame:
    """Count ratings per user, including users missing from the users table."""
    return aggregate_totals(ratings, "user_id").select("user_id", "n_ratings")


def count_by_author(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Count ratings per author. Authors with no ratings are omitted."""
    return (
        with_totals(books.select("isbn", "book_author"), ratings, "isbn")
        .groupBy("book_author")
        .agg(*sum_columns("n_ratings"))
    )


def aggregate_by_location(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the sum, count and mean of ratings, grouped by the user's full location string."""
    return aggregate_totals_by_location(aggregate_totals(ratings, "user_id"), users)


def aggregate_totals_by_location(
    user_totals: DataFrame, users: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Like :func:`aggregate_by_location`, reusing per-user totals and, optionally, a salting."""
    return (
        (salting or Salting.measure(users, "user_id"))
        .join(users.select("user_id", "location"), user_totals)
        .groupBy("location")
        .agg(*sum_columns("rating_sum", "n_ratings"), avg_rating())
    )


def get_top_locations(locations: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` non-null locations with the most ratings, breaking ties by name.

    Expects the output of :func:`aggregate_by_location`.
    """
    return (
        locations.filter(col("location").isNotNull())
        .select("location", "n_ratings")
        .orderBy(desc("n_ratings"), "location")
        .limit(k)
    )


def latest_per_pair(events: DataFrame) -> DataFrame:
    """Return the latest rating event per user and book, by ``rated_at`` and then ``event_id``."""
    return (
        events.groupBy("user_id", "isbn")
        .agg(F.max(struct("rated_at", "event_id", "book_rating")).alias("latest"))
        .select(
            "user_id",
            "isbn",
            "latest.event_id",
            "latest.book_rating",
            "latest.rated_at",
        )
    )


def with_location(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Inner-join ratings to users, returning ``user_id``, ``location`` and ``book_rating``."""
    user_ratings = ratings.select("user_id", "book_rating")
    locations = users.select("user_id", "location")
    return lookup_join(user_ratings, locations, "user_id").select(
        *locations.columns, "book_rating"
    )


def with_author(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Inner-join ratings to books, returning ``isbn``, ``book_author`` and ``book_rating``."""
    book_ratings = ratings.select("isbn", "book_rating")
    authors = books.select("isbn", "book_author")
    return lookup_join(book_ratings, authors, "isbn").select(
        *authors.columns, "book_rating"
    )


def enrich(ratings: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Add the rating kind and the user and book attributes (null if unmatched) to each rating."""
    match_flag = lit(True)
    user_lookup = users.select(
        "user_id", "location", "age", match_flag.alias("user_found")
    )
    book_lookup = books.select(
        "isbn", "book_title", "book_author", match_flag.alias("book_found")
    )
    with_users = lookup_join(filter_rated(ratings), user_lookup, "user_id", "left")
    return lookup_join(
        with_users, book_lookup, "isbn", "left", keys_like=ratings
    ).select(
        "user_id",
        "isbn",
        "book_rating",
        rating_kind(col("book_rating")).alias("kind"),
        "location",
        "age",
        "book_title",
        "book_author",
        col("user_found").isNotNull().alias("user_found"),
        col("book_found").isNotNull().alias("book_found"),
    )
