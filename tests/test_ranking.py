import random
from itertools import accumulate

from pyspark.sql.functions import col, desc, xxhash64

from shelfsight.operators import ranking
from tests.support import assert_rows, make_df, overridden, get_physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_totals_accumulate_across_range_partitions(spark):
    amounts = random.Random(2).choices([0, 1, 5, 2**33], k=500)
    df = make_df(spark, [(-i, n) for i, n in enumerate(amounts)], "key INT, n BIGINT")
    with overridden(spark, NO_COALESCE_CONF):
        totals = ranking.running_totals(df, [desc("key")], "n")
    expected = zip(amounts, accumulate(amounts))
    assert_rows(
        totals,
        [(-i, n, cumsum, sum(amounts)) for i, (n, cumsum) in enumerate(expected)],
    )
    assert "SinglePartition" not in get_physical_plan(totals)


def test_running_totals_for_groups_spanning_range_partitions(spark):
    sizes = {None: 150, "a": 1, "b": 3, "hot": 400, "y": 60, "z": 2}
    rows = [(group, -n, n) for group, size in sizes.items() for n in range(1, size + 1)]
    with overridden(spark, NO_COALESCE_CONF):
        df = make_df(spark, rows, "name STRING, key INT, n BIGINT")
        totals = ranking.running_totals_per_group(df, "name", [desc("key")], "n")
    expected = [
        (g, key, n, sum(range(n + 1)), sum(range(sizes[g] + 1))) for g, key, n in rows
    ]
    assert_rows(totals, expected)


def test_top_k_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(1000).select((col("id") > 1).alias("big"), "id")
    top_k = ranking.top_k_per_group(df, "big", [desc("id")], 3)
    assert "Partial" in get_physical_plan(top_k).partition("Exchange")[2]
    expected = [
        (True, 1, 999),
        (True, 2, 998),
        (True, 3, 997),
        (False, 1, 1),
        (False, 2, 0),
    ]
    assert_rows(top_k, expected)


def test_ids_strictly_increase_in_sort_order(spark):
    df = spark.range(1000).select(xxhash64("id").alias("key"))
    with overridden(spark, NO_COALESCE_CONF):
        numbered = ranking.with_ordered_ids(df, ["key"], "number")
    ids = [row.number for row in sorted(numbered.collect())]
    assert ids == sorted(set(ids)) and len(ids) == 1000
