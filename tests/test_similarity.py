import math
import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, floor, lit, lpad

from shelfsight import settings
from shelfsight.operators.joins import Salting
from shelfsight.operators.similarity import similar_books
from shelfsight.sources.tables import RATINGS_SCHEMA
from tests.support import (
    assert_rows,
    track_rows_moved,
    track_rows_read,
    make_df,
    overridden,
)


def find_similar_books_brute_force(ratings, k, min_common):
    ratings_by_isbn = defaultdict(lambda: defaultdict(list))
    for user, isbn, rating in ratings:
        if None not in (user, isbn, rating) and rating > 0:
            ratings_by_isbn[isbn][user].append(rating)
    vectors = {
        isbn: {user: fmean(rs) for user, rs in users.items()}
        for isbn, users in ratings_by_isbn.items()
    }
    for isbn, a in vectors.items():
        neighbours = []
        for other_isbn, b in vectors.items():
            common = a.keys() & b.keys()
            if other_isbn != isbn and len(common) >= min_common:
                norms = math.hypot(*a.values()) * math.hypot(*b.values())
                neighbours.append(
                    (other_isbn, len(common), sum(a[u] * b[u] for u in common) / norms)
                )
        neighbours.sort(key=lambda row: (-round(row[2], 9), row[0]))
        yield from ((isbn, rank, *row) for rank, row in enumerate(neighbours[:k], 1))


@pytest.mark.parametrize(
    "min_common, k, max_shelf", [(1, 3, 35), (2, 100, 99), (3, 2, 14), (5, 99, 4)]
)
def test_matches_brute_force_with_multiple_bulk_accounts(
    spark, min_common, k, max_shelf
):
    rng = random.Random(min_common)
    ratings_per_user = [150, 120, 90, 60, 60, *(rng.randint(1, 14) for _ in range(70))]
    ratings = [
        (
            f"u{user}",
            f"b{int(60 * rng.random() ** 2)}",
            rng.choice([0.0, 2.0, 7.5, 9.0, 9.0, None]),
        )
        for user, n_ratings in enumerate(ratings_per_user)
        for _ in range(n_ratings)
    ] + [(None, "b1", 5.0), ("u1", None, 5.0)]
    result = similar_books(
        make_df(spark, ratings, RATINGS_SCHEMA), k, min_common, max_shelf, tile_size=4
    )
    assert_rows(result, list(find_similar_books_brute_force(ratings, k, min_common)))


def test_bulk_account_is_counted_without_generating_its_book_pairs(spark):
    """Self-joining the bulk account's books would produce five billion pairs."""
    isbn = col("id").cast("string")
    pair_id = floor(col("id") / 2)
    readers = array(lit("bulk"), concat(lit("a"), pair_id), concat(lit("b"), pair_id))
    ratings = spark.range(100_000).select(
        explode(readers).alias("user_id"),
        isbn.alias("isbn"),
        lit(5.0).alias("book_rating"),
    )
    assert_rows(
        similar_books(ratings).groupBy("place", "n_common").count(), [(1, 3, 100_000)]
    )


def test_bulk_accounts_with_identical_ratings_shuffle_few_pairs(spark):
    """All 200 million pairs meet min_common and have the same similarity."""
    isbn = lpad(col("id").cast("string"), 5, "0").alias("isbn")
    readers = explode(lit(list("abcd"))).alias("user_id")
    ratings = spark.range(20_000).select(readers, isbn, lit(5.0).alias("book_rating"))
    with track_rows_moved(spark) as shuffle_rows:
        neighbour_counts = (
            similar_books(ratings).groupBy("other_isbn", "n_common").count()
        )
        assert_rows(
            neighbour_counts,
            [*((f"{n:05d}", 4, 19_999) for n in range(10)), ("00010", 4, 10)],
        )
    assert 200_000 < sum(shuffle_rows) < 4_000_000


def test_bestseller_pairs_are_salted_across_tasks(spark, as_if_large, monkeypatch):
    max_group_sizes, add_salt = {}, Salting.deal

    def add_salt_and_measure(salting, df):
        salted = add_salt(salting, df)
        size = (
            salted.groupBy(*salting.join_columns).count().agg(F.max("count")).first()[0]
        )
        max_group_sizes[salting.key] = max(size, max_group_sizes.get(salting.key, 0))
        return salted

    monkeypatch.setattr(Salting, "deal", add_salt_and_measure)
    ratings = [
        (f"u{n}", isbn, 5.0) for n in range(3000) for isbn in ("hit", f"b{n // 3}")
    ]
    with overridden(spark, {settings.ROWS_PER_KEY: "100"}):
        assert similar_books(make_df(spark, ratings, RATINGS_SCHEMA)).count() == 1010
    assert {"a", "b", "entry"} <= max_group_sizes.keys() and max(
        max_group_sizes.values()
    ) < 200


def test_skewed_rating_lookups_are_salted_across_tasks(spark, as_if_large, monkeypatch):
    """Each pair looks up both bulk accounts' ratings of the bestseller."""
    max_group_sizes, add_salt = [], Salting.deal

    def add_salt_and_measure(salting, df):
        salted = add_salt(salting, df)
        if salting.key == "entry":
            sizes = salted.groupBy(*salting.join_columns).count()
            max_group_sizes.append(sizes.agg(F.max("count")).first()[0])
        return salted

    monkeypatch.setattr(Salting, "deal", add_salt_and_measure)
    books = [f"b{n}" for n in range(1000)]
    ratings = [
        (f"fan of {book}", isbn, 5.0) for book in books for isbn in (book, "hit")
    ]
    ratings += [
        (user, isbn, 5.0) for user in ("shop", "library") for isbn in [*books, "hit"]
    ]
    with overridden(spark, {settings.ROWS_PER_KEY: "100"}):
        assert similar_books(make_df(spark, ratings, RATINGS_SCHEMA)).count() == 1010
    assert len(max_group_sizes) == 2 and max(max_group_sizes) < 200


@pytest.mark.parametrize("broadcast_bytes, n_scans", [("100000000", 2), ("0", 5)])
def test_each_step_scans_pairs_once(spark, broadcast_bytes, n_scans):
    """Scoring and ISBN lookup each scan once. Without broadcasts, they add one and two sampling scans."""
    books_by_user_group = {"abc": range(60), "wxyz": range(100, 170)}
    ratings = [
        (user, f"b{book}", 1.0 + ord(user) * book % 9)
        for users, books in books_by_user_group.items()
        for user in users
        for book in books
    ]
    ratings += [(None, "b1", 5.0), ("a", None, 5.0), ("a", "b1", None), ("", "", 3.0)]
    ratings += [("a", "b2", 7.5)] * 2
    with overridden(spark, {settings.BROADCAST_BYTES: broadcast_bytes}):
        with track_rows_read(spark) as rows_read:
            result = similar_books(
                make_df(spark, ratings, RATINGS_SCHEMA), max_shelf=64
            )
    assert_rows(result, list(find_similar_books_brute_force(ratings, 10, 3)))
    assert sum(n_rows >= math.comb(60, 2) for n_rows in rows_read) == n_scans
