"""Referential integrity checks between the ratings and the user and book tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shelfsight.functions.attributes import normalize_isbn
from shelfsight.functions.numbers import total
from shelfsight.sources.scratch import materialize


def build_key_report(
    ratings: DataFrame, users: DataFrame, books: DataFrame
) -> DataFrame:
    """Return one row of join key statistics per dimension table.

    Reports the ratings an inner join would drop or duplicate, and the keys with no ratings.
    """
    user_report = _summarize_join_side(
        "users", _count_key_occurrences(ratings, users, "user_id")
    )
    return user_report.unionByName(
        _summarize_join_side("books", _count_key_occurrences(ratings, books, "isbn"))
    )


def find_repairable_isbns(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Find orphaned rating ISBNs that match exactly one catalogue ISBN after normalization.

    ``n_ratings`` is the number of rows a join would recover by using ``listed_isbn`` instead.
    """
    key_counts = materialize(
        _count_key_occurrences(ratings, books, "isbn").withColumn(
            "tidy", normalize_isbn(col("key"))
        )
    )
    unambiguous_isbns = (
        key_counts.filter(col("n_listed") > 0)
        .groupBy("tidy")
        .agg(F.min("key").alias("listed_isbn"), count("*").alias("n_spellings"))
        .filter(col("n_spellings") == 1)
    )
    return (
        key_counts.filter(col("n_listed") == 0)
        .join(unambiguous_isbns, "tidy")
        .select(col("key").alias("isbn"), "listed_isbn", "n_ratings")
    )


def _count_key_occurrences(
    ratings: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Count the occurrences of each key in both tables without joining them."""
    rating_keys = ratings.select(col(key).alias("key"), lit(True).alias("is_rating"))
    dimension_keys = dimension.select(
        col(key).alias("key"), lit(False).alias("is_rating")
    )
    return (
        rating_keys.unionByName(dimension_keys)
        .groupBy("key")
        .agg(
            count_if("is_rating").alias("n_ratings"),
            count_if(~col("is_rating")).alias("n_listed"),
        )
    )


def _summarize_join_side(side: str, key_counts: DataFrame) -> DataFrame:
    has_key = col("key").isNotNull()
    n_ratings = col("n_ratings")
    n_listed = col("n_listed")
    return key_counts.agg(
        lit(side).alias("side"),
        total(n_ratings, ~has_key).alias("n_null_key"),
        total(n_ratings, has_key & (n_listed == 0)).alias("n_orphans"),
        total(n_ratings, has_key & (n_listed > 0)).alias("n_matched"),
        total(n_ratings * n_listed, has_key).alias("n_joined"),
        count_if(has_key & (n_listed > 1)).alias("n_repeated_keys"),
        count_if(has_key & (n_ratings == 0)).alias("n_unrated_keys"),
    )
