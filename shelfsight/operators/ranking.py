"""Top-k rankings and running totals that avoid sorting a whole table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from shelfsight.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 in ``place``. Each task emits at most ``k`` rows."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, group_col: str, order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``place``.

    Spark also applies the limit before the shuffle (for ``k`` up to 1,000), so even a skewed group
    shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank.alias("place"), *other_cols).filter(
        col("place") <= k
    )


def running_totals(df: DataFrame, order: SortOrder, *value_cols: str) -> DataFrame:
    """Add ``running_X`` (inclusive cumulative sum) and ``total_X`` for integer columns ``X``.

    Rows are range-partitioned by the sort order. One subtotal per partition is collected to compute
    the partition offsets, and the cumulative sums are then computed in parallel.
    """
    partitioned = _partition_by_range(df, order)
    sums = [F.sum(value_col).alias(value_col) for value_col in value_cols]
    subtotals = {
        row["_range"]: row for row in partitioned.groupBy("_range").agg(*sums).collect()
    }
    partition_ids = range(max(subtotals, default=0) + 1)
    running_window = _cumulative_window(Window.partitionBy("_range").orderBy(*order))
    columns = {}
    for value_col in value_cols:
        partition_sums = (
            subtotals[i][value_col] if i in subtotals else 0 for i in partition_ids
        )
        offsets = list(accumulate(partition_sums, initial=0))
        columns[f"running_{value_col}"] = get(lit(offsets), "_range") + F.sum(
            value_col
        ).over(running_window)
        columns[f"total_{value_col}"] = lit(offsets[-1]).cast("long")
    return partitioned.withColumns(columns).drop("_range")


def running_totals_per_group(
    df: DataFrame, group_col: str, order: SortOrder, value_col: str
) -> DataFrame:
    """Compute :func:`running_totals` within each group.

    Groups are range-partitioned too. Only a group that spans a partition boundary needs an offset,
    so at most two rows per partition are broadcast.
    """
    partitioned = _partition_by_range(df, [group_col, *order])
    group_window = Window.partitionBy("_group")
    subtotal = col("_subtotal")
    offsets = (
        partitioned.groupBy(
            col(group_col).alias("_group"), col("_range").alias("_part")
        )
        .agg(F.sum(value_col).alias("_subtotal"))
        .withColumn(
            "_before", F.sum(subtotal).over(group_window.orderBy("_part")) - subtotal
        )
        .withColumn("_elsewhere", F.sum(subtotal).over(group_window) - subtotal)
        .filter((col("_before") != 0) | (col("_elsewhere") != 0))
    )
    join_condition = col(group_col).eqNullSafe(col("_group")) & (
        col("_range") == col("_part")
    )
    partition_window = Window.partitionBy(group_col, "_range")
    running_total = F.sum(value_col).over(
        _cumulative_window(partition_window.orderBy(*order))
    ) + zeroifnull("_before")
    group_total = F.sum(value_col).over(partition_window) + zeroifnull("_elsewhere")
    return partitioned.join(broadcast(offsets), join_condition, "left").select(
        *df.columns,
        running_total.alias(f"running_{value_col}"),
        group_total.alias(f"total_{value_col}"),
    )


def _partition_by_range(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add the range partition ID as ``_range``, materialized because the bounds are sampled."""
    return materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_ordered_ids(df: DataFrame, order: SortOrder, id_col: str) -> DataFrame:
    """Add unique IDs that increase in sort order, possibly with gaps, and materialize the rows."""
    return materialize(
        df.orderBy(*order).withColumn(id_col, monotonically_increasing_id())
    )
