"""Rating aggregations by user and book attributes.

Join semantics follow :mod:`shelfsight.operators.ratings`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shelfsight import settings
from shelfsight.functions.attributes import (
    age_band,
    decade,
    is_explicit,
    parse_location,
)
from shelfsight.functions.numbers import sum_columns
from shelfsight.operators.joins import fits_broadcast, lookup_join, salted_join
from shelfsight.operators.ranking import (
    running_totals,
    running_totals_per_group,
    top,
    top_k_per_group,
    with_ordered_ids,
)
from shelfsight.operators.ratings import (
    avg_explicit,
    avg_rating,
    filter_rated,
    with_totals,
)
from shelfsight.sources.scratch import materialize


def summarize_by_location(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Roll up rating count, distinct users and mean rating by city, region, country and overall."""
    location_cols = ("country", "region", "city")

    def build_rollup_key(depth: int, level: str) -> Column:
        null_cols = (
            lit(None).cast("string").alias(name) for name in location_cols[depth:]
        )
        return struct(lit(level).alias("level"), *location_cols[:depth], *null_cols)

    # Unlike rollup(), a generator preserves the partitioning by user, so the distinct user count
    # needs no extra shuffle.
    levels = inline(
        array(
            *(build_rollup_key(*level) for level in enumerate(("all", *location_cols)))
        )
    )
    return (
        with_totals(users.select("user_id", "location"), ratings, "user_id")
        .withColumns(parse_location(col("location")))
        .select(levels, "user_id", "n_ratings", "rating_sum")
        .groupBy("level", *location_cols)
        .agg(
            *sum_columns("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            avg_rating(),
        )
    )


def summarize_by_age_band(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate ratings by ten-year age band. Unknown ages are grouped under a null band."""
    n_implicit = F.sum("n_ratings") - F.sum("n_explicit")
    user_bands = users.select("user_id", age_band(col("age")).alias("age_band"))
    return (
        with_totals(user_bands, ratings, "user_id")
        .groupBy("age_band")
        .agg(
            *sum_columns("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            (n_implicit / F.sum("n_ratings")).alias("implicit_share"),
            avg_explicit(),
        )
    )


def summarize_by_publisher_and_decade(
    ratings: DataFrame, books: DataFrame
) -> DataFrame:
    """Return rated book count, rating count and mean explicit rating per publisher and decade."""
    editions = books.select(
        "isbn", "publisher", decade(col("year_publication")).alias("decade")
    )
    return (
        with_totals(editions, ratings, "isbn")
        .groupBy("publisher", "decade")
        .agg(
            count_distinct("isbn").alias("n_books"),
            *sum_columns("n_ratings"),
            avg_explicit(),
        )
    )


def summarize_by_book(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Return rating count, reader count, and mean and median explicit rating per book.

    Includes every book in the catalogue, even those with no ratings.
    """
    catalogue = books.select("isbn").filter(col("isbn").isNotNull()).distinct()
    rating_counts = (
        filter_rated(ratings)
        .groupBy("isbn")
        .agg(
            count("*").alias("n_ratings"), count_distinct("user_id").alias("n_readers")
        )
    )
    return (
        catalogue.join(rating_counts, "isbn", "left")
        .join(_explicit_statistics(ratings), "isbn", "left")
        .fillna(0, ["n_ratings", "n_readers", "n_explicit"])
    )


def _explicit_statistics(ratings: DataFrame) -> DataFrame:
    """Return the count, mean and exact median of each book's explicit ratings.

    The median is computed from a histogram to avoid sorting individual ratings.
    """
    rating = col("book_rating")
    histograms = (
        ratings.filter(is_explicit(rating)).groupBy("isbn", "book_rating").count()
    )
    cumulative_counts = running_totals_per_group(histograms, "isbn", [rating], "count")
    midpoint_offset = 2 * col("running_count") - col("total_count")
    lower_median = F.min(when(midpoint_offset >= 0, rating))
    upper_median = F.min(when(midpoint_offset > 0, rating))
    return cumulative_counts.groupBy("isbn").agg(
        F.sum("count").alias("n_explicit"),
        (F.sum(rating * col("count")) / F.sum("count")).alias("avg_explicit"),
        ((lower_median + upper_median) / 2).alias("median_explicit"),
    )


def best_rated_authors(
    ratings: DataFrame, books: DataFrame, k: int = 100, min_explicit: int = 10
) -> DataFrame:
    """Return the top ``k`` authors by mean explicit rating.

    Authors with fewer than ``min_explicit`` explicit ratings are excluded.
    """
    authors = (
        with_totals(_known(books, "isbn", "book_author"), ratings, "isbn")
        .groupBy("book_author")
        .agg(*sum_columns("n_explicit"), avg_explicit())
        .filter(col("n_explicit") >= min_explicit)
    )
    return top(authors, [desc("avg_explicit"), desc("n_explicit"), "book_author"], k)


def favourite_authors_by_location(
    ratings: DataFrame, users: DataFrame, books: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` most-rated authors for each non-null location.

    Authors and locations are dictionary-encoded for the shuffle and decoded only in the top rows.
    """
    books = _known(books, "isbn", "book_author")
    users = _known(users, "user_id", "location")
    author_ids, authors = _dictionary_encode(books, "book_author", "author_id")
    location_ids, locations = _dictionary_encode(users, "location", "location_id")
    pairs = filter_rated(ratings).select("user_id", "isbn")
    # Sizing the encoded tables would rerun their joins, so use the originals as an upper bound.
    with_author = lookup_join(
        pairs, author_ids, "isbn", fits=fits_broadcast(books)
    ).drop("isbn")
    counts = (
        lookup_join(
            with_author,
            location_ids,
            "user_id",
            keys_like=pairs,
            fits=fits_broadcast(users),
        )
        .groupBy("location_id", "author_id")
        .agg(count("*").alias("n_ratings"))
    )
    order = [desc("n_ratings"), "author_id"]
    with settings.limit_partition_coalescing(ratings.sparkSession):
        top_authors = materialize(top_k_per_group(counts, "location_id", order, k))
    decoded = salted_join(top_authors, authors, "author_id").join(
        locations, "location_id"
    )
    return decoded.select("location", "place", "book_author", "n_ratings")


def _dictionary_encode(
    df: DataFrame, value_col: str, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Replace ``value_col`` with order-preserving IDs and return the result and its dictionary."""
    dictionary = with_ordered_ids(df.select(value_col).distinct(), [value_col], id_col)
    return salted_join(df, dictionary, value_col).drop(value_col), dictionary


def _known(df: DataFrame, key: str, attribute: str) -> DataFrame:
    return df.select(key, attribute).filter(col(attribute).isNotNull())


def activity_distribution(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distribution of ratings per user.

    For each rating count, reports the number of users with exactly that many ratings, the number
    with at least that many, and the latter group's share of ratings.
    """
    user_ratings = ratings.select("user_id", "book_rating")
    histogram = (
        user_ratings.unionByName(users.select("user_id"), allowMissingColumns=True)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(count("book_rating").alias("n_ratings"))
        .groupBy("n_ratings")
        .agg(count("*").alias("n_users"), F.sum("n_ratings").alias("made"))
    )
    return running_totals(histogram, [desc("n_ratings")], "n_users", "made").select(
        "n_ratings",
        "n_users",
        col("running_n_users").alias("n_users_at_least"),
        try_divide("running_made", "total_made").alias("rating_share_at_least"),
    )
