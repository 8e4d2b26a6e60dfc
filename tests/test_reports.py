"""Test rating reports against hand-computed results."""

import pytest
from pyspark.sql.functions import col, lit, pmod, sha2, xxhash64

from shelfsight import settings
from shelfsight.operators import breakdowns, integrity
from shelfsight.sources.tables import RATINGS_SCHEMA, USERS_SCHEMA
from tests.support import (
    assert_rows,
    track_bytes_moved,
    track_task_counts,
    make_df,
    overridden,
    get_physical_plan,
)


@pytest.mark.parametrize("rows_per_key", ["1", "100"])
def test_medians_of_odd_even_and_empty_groups(spark, rows_per_key):
    ratings_by_isbn = {
        "odd": [1, 2, 9, 0],
        "even": [1, 2, 9, 9],
        "flat": [7, 7],
        "implicit": [0],
        "none": [],
    }
    ratings = [
        ("u", isbn, float(value))
        for isbn, values in ratings_by_isbn.items()
        for value in values
    ]
    books = make_df(
        spark, [(isbn,) for isbn in [*ratings_by_isbn, "odd", None]], "isbn STRING"
    )
    with overridden(spark, {settings.ROWS_PER_KEY: rows_per_key}):
        summary = breakdowns.summarize_by_book(
            make_df(spark, ratings, RATINGS_SCHEMA), books
        )
    expected = [
        ("odd", 4, 1, 3, 4.0, 2.0),
        ("even", 4, 1, 4, 5.25, 5.5),
        ("flat", 2, 1, 2, 7.0, 7.0),
        ("implicit", 1, 1, 0, None, None),
        ("none", 0, 0, 0, None, None),
    ]
    assert_rows(summary, expected)


def test_user_in_two_cities_counts_as_one_rater_per_region(spark, as_if_large):
    users = make_df(
        spark, [("u", "Porto , Norte,PT", 1), ("u", "braga,norte,pt", 1)], USERS_SCHEMA
    )
    summary = breakdowns.summarize_by_location(
        make_df(spark, [("u", "b", 4.0)], RATINGS_SCHEMA), users
    )
    assert get_physical_plan(summary).count("Exchange") == 3
    expected = [
        ("city", "pt", "norte", "porto", 1, 1, 4.0),
        ("city", "pt", "norte", "braga", 1, 1, 4.0),
        ("region", "pt", "norte", None, 2, 1, 4.0),
        ("country", "pt", None, None, 2, 1, 4.0),
        ("all", None, None, None, 2, 1, 4.0),
    ]
    assert_rows(summary, expected)


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000"])
def test_favourite_authors_with_ties_nulls_and_duplicate_keys(
    spark, as_if_large, broadcast_bytes
):
    user_rows = [
        ("u", "porto"),
        ("v", "Porto"),
        ("v", "Porto"),
        ("v", ""),
        ("w", None),
        (None, "faro"),
    ]
    book_rows = [
        ("1", "😀"),
        ("2", "\uff5e"),
        ("3", "a"),
        ("3", "Z"),
        ("4", ""),
        ("5", None),
    ]
    ratings = [("u", isbn, 0.0) for isbn in ("1", "2", "3", "5", "unlisted", None)]
    ratings += [("u", "4", None), ("w", "1", 1.0), (None, "1", 1.0), ("v", "4", 1.0)]
    ratings += [("v", "1", 1.0)] * 30
    users = make_df(spark, user_rows, "user_id STRING, location STRING")
    books = make_df(spark, [*book_rows, (None, "B")], "isbn STRING, book_author STRING")
    with overridden(spark, {settings.BROADCAST_BYTES: broadcast_bytes}):
        top_authors = breakdowns.favourite_authors_by_location(
            make_df(spark, ratings, RATINGS_SCHEMA), users, books
        )
    expected = [
        ("porto", 1, "Z", 1),
        ("porto", 2, "a", 1),
        ("porto", 3, "\uff5e", 1),
        ("Porto", 1, "😀", 60),
        ("Porto", 2, "", 2),
        ("", 1, "😀", 30),
        ("", 2, "", 1),
    ]
    assert_rows(top_authors, expected)


def rank_authors_of_200_locations(spark, name_length):
    keys = (pmod(xxhash64("id", lit(seed)), lit(200)).cast("string") for seed in (1, 2))
    ratings = (
        spark.range(100_000)
        .select(*keys, lit(5.0))
        .toDF("user_id", "isbn", "book_rating")
    )
    key = col("id").cast("string")
    lookup = spark.range(200).select(key, sha2(key, 512).substr(1, name_length))
    users = lookup.toDF("user_id", "location")
    books = lookup.toDF("isbn", "book_author")
    with overridden(spark, {settings.BROADCAST_BYTES: "0"}):
        assert (
            len(
                breakdowns.favourite_authors_by_location(
                    ratings, users, books
                ).collect()
            )
            == 600
        )


def test_long_names_are_not_shuffled_with_every_rating(spark):
    with track_bytes_moved(spark) as short_name_bytes:
        rank_authors_of_200_locations(spark, name_length=8)
    with track_bytes_moved(spark) as long_name_bytes:
        rank_authors_of_200_locations(spark, name_length=128)
    assert sum(long_name_bytes) < 1.1 * sum(short_name_bytes)


def test_ratings_with_ids_are_not_coalesced_into_fewer_tasks(spark):
    n_partitions = 6 * spark.sparkContext.defaultParallelism
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with overridden(spark, conf_overrides), track_task_counts(spark) as task_counts:
        rank_authors_of_200_locations(spark, name_length=8)
    assert max(task_counts) > n_partitions / 2


def test_mistyped_isbns_are_repaired_only_when_unambiguous(spark):
    catalogue_isbns = ["012345678X", "012345678X", "111111111X", "111111111x", None]
    repairable = ["0-123-45678-X", " 012345678x", "12345678X", "ISBN012345678X"]
    unrepairable = ["1-111-11111-X", "012345678X;9", "9999999999", "", None]
    ratings = [
        ("u", isbn, 1.0) for isbn in (catalogue_isbns + repairable + unrepairable) * 2
    ]
    books = make_df(spark, [(isbn,) for isbn in catalogue_isbns], "isbn STRING")
    repairs = integrity.find_repairable_isbns(
        make_df(spark, ratings, RATINGS_SCHEMA), books
    )
    assert_rows(repairs, [(isbn, "012345678X", 2) for isbn in repairable])
