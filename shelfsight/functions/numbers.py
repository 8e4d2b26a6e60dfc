"""Numeric and aggregate column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    rint,
    when,
    xxhash64,
)


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum a column over rows matching an optional condition, returning 0 instead of null."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(
        F.sum(column if condition is None else when(condition, column)), lit(0)
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def rounded_sort_key(value: Column | str, decimals: int) -> Column:
    """Return a sort key that compares values rounded to ``decimals`` decimal places.

    This keeps floating-point summation error from affecting the sort order, and avoids the
    BigDecimal that ``F.round`` allocates for every row.
    """
    value = col(value) if isinstance(value, str) else value
    return rint(value * 10.0**decimals)


def content_digest(*columns: str) -> Column:
    """Aggregate rows, including duplicates, into an order-independent checksum string."""
    return concat_ws(":", count("*"), F.sum(xxhash64(*columns).cast("decimal(28, 0)")))
