import pytest
from pyspark.sql.functions import (
    array,
    col,
    length,
    lit,
    repeat,
    reverse,
    spark_partition_id,
    struct,
    udf,
    when,
)

from shelfsight import settings
from shelfsight.models.links import Links
from shelfsight.operators import joins
from tests.support import assert_rows, make_df, overridden, get_physical_plan


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the rows are identical and a sixth have a null join key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 997).cast("string")
    )
    value = when(key == "hot", 0).otherwise(row_id)
    return spark.range(0, 6000, numPartitions=24).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def dictionary(spark):
    entries = [
        ("hot", -1),
        (None, -2),
        ("unused", -3),
        *((str(n), n) for n in range(0, 997, 2)),
    ]
    return make_df(spark, entries, "key STRING, meaning INT")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(rows, dictionary, as_if_large, how):
    lookup_df = dictionary.union(dictionary.filter("meaning < 10"))
    salted = joins.lookup_join(rows, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted)
    assert_rows(salted, rows.join(lookup_df, "key", how).collect())


def test_lookup_join_rejects_full_outer_join(rows, dictionary):
    with pytest.raises(ValueError, match="full join"):
        joins.lookup_join(rows, dictionary, "key", "full")


def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, rows, dictionary, as_if_large
):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.lookup_join(rows, dictionary, "key", "left")
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_table_is_broadcast_only_within_size_threshold(spark, rows, dictionary):
    oversized_df = dictionary.withColumn("notes", array(struct(repeat(lit("x"), 1000))))
    with overridden(spark, {settings.BROADCAST_BYTES: "100000"}):
        assert "hashpartitioning" not in get_physical_plan(
            joins.lookup_join(rows, dictionary, "key")
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            joins.lookup_join(rows, oversized_df, "key")
        )


@pytest.mark.parametrize("condition", ["true", "key <> 'hot'", "false"])
def test_split_dictionary_join_matches_left_join(spark, rows, dictionary, condition):
    lookup_df = dictionary.filter(condition)
    with overridden(
        spark, {settings.BROADCAST_BYTES: "0", settings.ROWS_PER_KEY: "500"}
    ):
        joined = joins.dictionary_join(rows, lookup_df, "key")
    assert_rows(joined, rows.join(lookup_df, "key", "left").collect())


def test_tokens_are_computed_once_and_long_hot_key_spans_partitions(
    spark, rows, dictionary, as_if_large
):
    n_udf_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def lengthen_hot_key(key):
        n_udf_calls.add(1)
        return "h" * 100 if key == "hot" else key

    tokens = rows.dropna().withColumn("key", lengthen_hot_key("key"))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.dictionary_join(tokens, dictionary, "key").filter(
            length("key") == 100
        )
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert n_udf_calls.value == 5000
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 600


def test_joins_do_not_reshuffle_cached_links(rows, dictionary, as_if_large):
    rows = rows.select(col("key").alias("user_id"), reverse("key").alias("isbn"))
    with Links(rows) as links:
        for key, join in (("user_id", links.with_users), ("isbn", links.with_books)):
            lookup_df = dictionary.withColumnRenamed("key", key)
            assert_rows(join(lookup_df), rows.join(lookup_df, key).collect())
            plan_above_cache = get_physical_plan(join(lookup_df)).partition(
                "InMemoryTableScan"
            )[0]
            assert (
                "Exchange" not in plan_above_cache and "Sort [" not in plan_above_cache
            )
