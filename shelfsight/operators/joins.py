"""Equi-joins that handle skewed join keys.

Sampling only determines the join strategy for each key. Every row is joined, and the result always
equals that of a regular join.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from shelfsight import settings
from shelfsight.functions.numbers import total
from shelfsight.sources.scratch import materialize, materialize_as_table

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key at the salting threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 50
# Limits on the broadcast portion of a large dictionary.
_MAX_FREQUENT_KEYS = 250_000
_MAX_FREQUENT_KEY_BYTES = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold.

    Scans the data once, because file sizes would greatly underestimate the in-memory size.
    """
    limit = settings.broadcast_bytes(df.sparkSession)
    row_bytes = _estimate_size_bytes(struct(*df.columns), df.schema)
    return limit > 0 and df.agg(total(row_bytes)).first()[0] <= limit


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        n_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        n_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StringType):
        n_bytes = octet_length(value)
    else:
        return lit(8)
    return coalesce(n_bytes, lit(0)) + 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits the threshold, and a sort-merge join otherwise."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


@dataclass(frozen=True)
class Salting:
    """Salts hot keys to spread them across tasks, and replicates the lookup rows for each salt.

    Salts for hot keys start at 1. All other keys get salt 0.
    """

    key: str
    hot_keys: DataFrame | None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: str,
        expand: Callable[[DataFrame], DataFrame] | None = None,
        max_rows: float = math.inf,
    ) -> "Salting":
        """Detect hot keys from a sample of ``df``, applying ``expand`` to the sample if given.

        Pass ``max_rows`` to lower the session's per-key limit when rows are expensive to process.
        """
        spark = df.sparkSession
        max_rows = min(max_rows, settings.rows_per_key(spark))
        fraction = _sampled_fraction(max_rows)
        required_salts = ceil(col("count") / fraction / max_rows)
        # Allow more salts than partitions to balance the load when salts hash to the same one.
        n_salts = least(
            required_salts, lit(8 * settings.get_fixed_partition_count(spark))
        ).cast("int")
        sample = (df if expand else df.select(key)).sample(fraction, seed=0)
        hot_keys = (
            (expand(sample) if expand else sample)
            .groupBy(xxhash64(key).alias("_hash"))
            .count()
            .filter(required_salts > 1)
            .orderBy(desc("count"))
            .limit(_MAX_HOT_KEYS)
            .select("_hash", n_salts.alias("_n_salts"))
            .toArrow()
        )
        return cls(key, spark.createDataFrame(hot_keys) if hot_keys.num_rows else None)

    @classmethod
    def from_sample(cls, sample: DataFrame, key: str) -> "Salting":
        """Like :meth:`measure`, but reuse an existing sample from :func:`sample_keys`."""
        return cls.measure(sample, key, max_rows=_SAMPLED_ROWS_PER_HOT_KEY)

    @property
    def join_columns(self) -> list[str]:
        return [self.key] if self.hot_keys is None else [self.key, "_salt"]

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt is independent of row order, so it is stable across task retries. The hash includes
        the partition ID so that exact duplicates are also spread across salts.
        """
        hashable_cols = (
            name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
        )
        row_hash = xxhash64(spark_partition_id(), *hashable_cols)
        return self._with_salt(
            df, lambda n: when(n > 0, pmod(row_hash, n).cast("int") + 1).otherwise(0)
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        return self._with_salt(lookup, lambda n: explode(sequence(least(n, lit(1)), n)))

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, the side sampled for hot keys, to ``lookup`` on the salted key."""
        _validate_join_type(how)
        return (
            self.deal(df).join(self.copy(lookup), self.join_columns, how).drop("_salt")
        )

    def _with_salt(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.hot_keys is None:
            return df
        is_hot = xxhash64(self.key) == col("_hash")
        return df.join(broadcast(self.hot_keys), is_hot, "left").select(
            *df.columns, salt_fn(coalesce("_n_salts", lit(0))).alias("_salt")
        )


def sample_keys(df: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys. Materialize them to share one scan across joins."""
    return df.sample(_sampled_fraction(settings.rows_per_key(df.sparkSession)), seed=0)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Salt the hot keys of ``df`` and join it to ``lookup``, letting Spark choose the strategy.

    ``how`` must be ``inner``, ``left``, ``semi`` or ``anti``. If ``df`` is expensive to compute,
    pass a cheaper DataFrame as ``keys_like`` to sample for hot keys instead.
    """
    return Salting.measure(df if keys_like is None else keys_like, key).join(
        df, lookup, how
    )


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a {how} join would return the copies made of unmatched lookup rows"
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
    *,
    fits: bool | None = None,
    salting: Salting | None = None,
) -> DataFrame:
    """Like :func:`salted_join`, but broadcast the materialized ``lookup`` if it is small enough.

    The size check and hot key detection each cost a scan. Pass ``fits`` to skip the scan of
    ``lookup``, or a precomputed ``salting`` to skip the scan of ``df``.
    """
    _validate_join_type(how)
    if fits is None:
        fits = fits_broadcast(lookup)
    if fits:
        return df.join(broadcast(lookup), key, how)
    if salting:
        return salting.join(df, lookup.hint("merge"), how)
    return salted_join(df, lookup.hint("merge"), key, how, keys_like)


def dictionary_join(tokens: DataFrame, dictionary: DataFrame, key: str) -> DataFrame:
    """Left-join ``tokens``, evaluated only once, to a materialized dictionary with unique keys.

    A dictionary too large to broadcast is split in two. Entries for the most frequent short keys
    in a sample, which cover most of any text, are broadcast. Only the remaining tokens are
    shuffled, and any hot keys among them are salted.
    """
    if fits_broadcast(dictionary):
        return tokens.join(broadcast(dictionary), key, "left")
    tokens = materialize_as_table(tokens)
    fraction = _sampled_fraction(settings.rows_per_key(tokens.sparkSession))
    sample = tokens.select(key).sample(fraction, seed=0)
    frequent_keys = _find_frequent_keys(sample, key).withColumn("_is_common", lit(True))
    matched_entries = dictionary.join(broadcast(frequent_keys), key, "semi")
    frequent_entries = materialize(frequent_keys.join(matched_entries, key, "left"))
    has_key = col(key).isNotNull()
    broadcast_joined = tokens.join(broadcast(frequent_entries), key, "left")
    remaining_tokens = tokens.filter(has_key).join(
        broadcast(frequent_keys), key, "anti"
    )
    return (
        broadcast_joined.filter(col("_is_common") | ~has_key)
        .drop("_is_common")
        .unionByName(
            salted_join(remaining_tokens, dictionary.hint("merge"), key, "left")
        )
    )


def _find_frequent_keys(tokens: DataFrame, key: str) -> DataFrame:
    """Return the short keys that each cover at least ``1 / _MAX_FREQUENT_KEYS`` of short tokens.

    This threshold limits the result to ``_MAX_FREQUENT_KEYS`` rows.
    """
    is_short = octet_length(col(key).cast("string")) <= _MAX_FREQUENT_KEY_BYTES
    counts = materialize(tokens.filter(is_short).groupBy(key).count())
    threshold = counts.agg(total("count")).first()[0] / _MAX_FREQUENT_KEYS
    return counts.filter(col("count") >= threshold).select(key)


def _sampled_fraction(rows_per_key: int) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / rows_per_key)
