"""Entity resolution for author names in the catalogue.

Spellings share a normalized ``form`` if they differ only in case, Unicode composition or
whitespace. An abbreviated form such as ``a. reed`` also resolves to ``ann reed``, unless the initial
is ambiguous.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    left,
    lit,
    lower,
    pandas_udf,
    size,
    split,
    struct,
    when,
)

from shelfsight.functions.numbers import total
from shelfsight.functions.text import WHITESPACE
from shelfsight.operators.joins import salted_join
from shelfsight.operators.ratings import aggregate_totals
from shelfsight.sources.scratch import materialize


def canonicalize_names(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Map each non-blank spelling to a canonical ``author_name`` and its book and rating counts.

    The canonical name is the unabbreviated spelling with the most catalogue rows, with ties broken
    in ascending lexicographic order. Books are deduplicated by ISBN within each author.
    """
    spellings = materialize(_resolve_authors(_normalize_spellings(books)))
    sort_key = struct("is_abbreviated", -col("count"), "book_author")
    names = spellings.groupBy("author").agg(
        F.min(sort_key)["book_author"].alias("author_name")
    )

    book_authors = books.select("book_author", "isbn")
    resolved = salted_join(
        book_authors, spellings.select("book_author", "author"), "book_author"
    )
    author_isbns = materialize(resolved.select("author", "isbn").distinct())
    author_stats = (
        salted_join(author_isbns, aggregate_totals(ratings, "isbn"), "isbn", "left")
        .groupBy("author")
        .agg(count("isbn").alias("n_books"), total("n_ratings").alias("n_ratings"))
    )
    authors = names.join(author_stats, "author")
    return salted_join(
        spellings.select("author", "book_author"), authors, "author"
    ).drop("author")


def _normalize_spellings(books: DataFrame) -> DataFrame:
    """Return the row ``count``, normalized ``form`` and ``short`` form of each ``book_author``."""
    words = array_remove(split(_normalize_nfc(lower("book_author")), WHITESPACE), "")
    first = get("words", 0)
    rest = F.slice("words", 2, size("words"))
    abbreviated = concat_ws(" ", concat(left(first, lit(1)), lit(".")), rest)
    normalized = concat_ws(" ", "words")
    return materialize(
        books.groupBy("book_author")
        .count()
        .withColumn("words", explode(array(words)))
        .where(size("words") > 0)
        .withColumns({"form": normalized, "short": abbreviated})
        .withColumn("is_abbreviated", (normalized == abbreviated) & (size("words") > 1))
        .drop("words")
    )


def _normalize_nfc(text: Column) -> Column:
    """Apply Unicode NFC normalization in a pandas UDF, since Spark has no built-in for it."""

    def normalize(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize("NFC")

    return pandas_udf(normalize, "string")(text)


def _resolve_authors(spellings: DataFrame) -> DataFrame:
    """Set ``author`` to the unique full form matching ``short``, falling back to ``form``."""
    full_forms = (
        spellings.where(~col("is_abbreviated"))
        .groupBy("short")
        .agg(when(F.min("form") == F.max("form"), F.min("form")).alias("full_form"))
    )
    joined = salted_join(spellings, full_forms, "short", "left")
    return joined.withColumn("author", coalesce("full_form", "form"))
