"""Tuning settings, read from the Spark session so that ``--conf`` can set them."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.shelfsight.broadcastBytes"
ROWS_PER_KEY = "spark.shelfsight.rowsPerKey"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which applies to a table's measured size.

    Defaults to 128 MiB, capped at 1/16 of the driver heap, where broadcasts are built. The
    default is 0 if automatic broadcast joins are disabled for the session.
    """
    auto_broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    default_threshold = min(
        128 << 20, spark._jvm.Runtime.getRuntime().maxMemory() // 16
    )
    return int(
        spark.conf.get(
            BROADCAST_BYTES, str(0 if auto_broadcast_disabled else default_threshold)
        )
    )


def rows_per_key(spark: SparkSession) -> int:
    """Return the maximum rows per key a task may receive before the skewed key is split."""
    return int(spark.conf.get(ROWS_PER_KEY, "50000"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for small but compute-heavy shuffles that must not be coalesced.

    Uses ``spark.sql.shuffle.partitions``, capped at the default parallelism in local mode.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(n_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else n_partitions
    )


@contextmanager
def by_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a session config if it is unset. These contexts may overlap."""
    is_missing = spark.conf.get(key, None) is None
    if is_missing:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_missing:
            spark.conf.unset(key)


def limit_partition_coalescing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily restrict AQE coalescing to very small shuffle partitions.

    AQE coalesces by compressed size, so highly compressible data can give a task too many rows.
    """
    n_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return by_default(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionNum", n_partitions
    )
