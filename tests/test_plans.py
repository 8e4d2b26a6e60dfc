"""Test the physical plan properties that queries need to scale to large, skewed tables."""

import re

import pytest

from shelfsight.plans.catalogue import QUERIES
from tests.support import overridden, get_physical_plan


@pytest.mark.parametrize(
    "name, columns",
    [
        ("rating_histogram", {"book_rating"}),
        ("avg_rating_by_location", {"user_id", "book_rating", "location"}),
        ("ratings_per_author", {"isbn", "book_rating", "book_author"}),
        ("join_books_ratings", {"isbn", "book_rating", "book_author"}),
        ("key_integrity_report", {"user_id", "isbn"}),
        ("hashing_tf", {"doc_id", "text"}),
    ],
)
def test_unused_columns_are_pruned(spark, odd_dir, as_if_large, name, columns):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        schemas = re.findall(
            "ReadSchema: struct<(.*)>", get_physical_plan(QUERIES[name](spark, odd_dir))
        )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    "name, key",
    [
        ("avg_rating_by_location", "user_id"),
        ("location_rollup", "user_id"),
        ("ratings_per_author", "isbn"),
        ("approx_readers_per_author", "isbn"),
    ],
)
def test_ratings_are_aggregated_before_join(spark, odd_dir, as_if_large, name, key):
    plan_below_join = get_physical_plan(QUERIES[name](spark, odd_dir)).partition(
        "SortMergeJoin"
    )[2]
    assert re.search(
        rf"Aggregate\(keys=\[{key}#\d+\], functions=\[partial_", plan_below_join
    )


def test_review_split_filter_is_pushed_down(spark, odd_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(split,test)" in get_physical_plan(
            QUERIES["nb_predict"](spark, odd_dir)
        )


@pytest.mark.parametrize("name", ["top_locations", "top_rated_authors"])
def test_top_k_queries_avoid_global_sort(spark, odd_dir, name):
    assert "TakeOrderedAndProject" in get_physical_plan(QUERIES[name](spark, odd_dir))
