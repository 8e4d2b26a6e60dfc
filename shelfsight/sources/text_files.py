"""Read and write text files as DataFrames with one row per line.

A location contains either plain files or one ``file_name=NAME`` partition directory per file. Spark
writes text in the partitioned layout, which lets many tasks write a file of any size in parallel.

A leading byte-order mark (BOM) is stripped when a file is read. Any line may end up first in a part
file, so in the partitioned layout a line that starts with a literal U+FEFF is escaped with a U+FFFE
prefix, a noncharacter that Unicode reserves for internal use.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    decode,
    lag,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    spark_partition_id,
    substr,
    url_decode,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from shelfsight.concurrency import run_concurrently
from shelfsight.operators.joins import broadcast_if_small
from shelfsight.operators.ranking import running_totals
from shelfsight.sources import filesystem
from shelfsight.sources.scratch import Workspace, materialize
from shelfsight.sources.tables import FILES_PER_BATCH, read_table

_BYTE_ORDER_MARK, _SHIELD = "\ufeff", "\ufffe"


def read_lines(
    spark: SparkSession, location: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read a file, directory or glob into ``file_name`` and ``line`` columns.

    Supported encodings are ``UTF-8`` (invalid bytes are replaced with U+FFFD) and ``ISO-8859-1``.
    """
    return _scan(spark, spark.read, location, encoding).select("file_name", "line")


def read_lines_with_paths(spark: SparkSession, location: str) -> DataFrame:
    """Like :func:`read_lines`, but include the full ``file_path`` of each line's source file."""
    return _scan(spark, spark.read, location, "UTF-8").select(
        "file_path", "file_name", "line"
    )


def stream_lines(
    spark: SparkSession,
    location: str,
    encoding: str = "UTF-8",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Like :func:`read_lines`, but stream existing and newly arriving files from a directory."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _scan(spark, reader, location, encoding).select("file_name", "line")


def read_numbered_lines(
    spark: SparkSession,
    location: str,
    encoding: str = "UTF-8",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Like :func:`read_lines`, but add a sequential, 1-based ``line_id`` across the sorted files.

    Each task numbers the lines in its own file splits. A running total of the line counts,
    computed by range partition, then gives each split's global offset.
    """
    raw_df = _scan(spark, spark.read, location, encoding)
    indexed_df = raw_df.withColumn("position", monotonically_increasing_id())
    lines = (workspace or Workspace(spark)).store(indexed_df)
    split_keys = ["file_path", "file_block_start"]
    split_counts = lines.groupBy(*split_keys).agg(
        count("*").alias("n"), F.max("position").alias("last")
    )
    segment_id = regexp_extract("file_path", r"/stretch=(-?\d+)/[^/]*$", 1).try_cast(
        "long"
    )
    cumulative_counts = running_totals(
        split_counts.withColumn("stretch", segment_id), ["stretch", *split_keys], "n"
    )
    offsets = cumulative_counts.select(
        *split_keys, (col("running_n") - col("last")).alias("shift")
    )
    return lines.join(broadcast_if_small(materialize(offsets)), split_keys).select(
        (col("position") + col("shift")).alias("line_id"), "file_name", "line"
    )


def write_lines(lines: DataFrame, folder: str, in_order: bool = False) -> None:
    """Write lines as text, partitioned by ``file_name``.

    ``in_order`` preserves the global ``line_id`` order for :func:`read_numbered_lines`. Each part
    file then holds one contiguous segment, in a ``stretch`` partition keyed by its first line's ID.
    """
    line = col("line")
    needs_escaping = line.startswith(_BYTE_ORDER_MARK) | line.startswith(_SHIELD)
    escaped_line = (
        when(needs_escaping, concat(lit(_SHIELD), line)).otherwise(line).alias("line")
    )
    partition_cols = ["file_name", "stretch"] if in_order else ["file_name"]
    if in_order:
        range_partitioned_df = lines.repartitionByRange("line_id").withColumn(
            "range", spark_partition_id()
        )
        window = Window.partitionBy("range").orderBy("line_id")
        is_same_file = lag("file_name").over(window).eqNullSafe(col("file_name"))
        lines = (
            materialize(range_partitioned_df)
            .withColumn("stretch", when(~is_same_file, col("line_id")))
            .withColumn("stretch", F.max("stretch").over(window))
            .sortWithinPartitions(*partition_cols, "line_id")
        )
    lines.select(*partition_cols, escaped_line).write.partitionBy(*partition_cols).text(
        folder
    )


@contextmanager
def unpacked(
    spark: SparkSession, data_dir: str, *names: str, in_order: bool = False
) -> Iterator[list[str]]:
    """Export tables of lines as text files and yield one temporary directory per table."""
    with Workspace(spark) as workspace:
        paths = [workspace.new_folder(name) for name in names]
        write_tasks = (
            partial(write_lines, read_table(spark, data_dir, name), path, in_order)
            for name, path in zip(names, paths)
        )
        run_concurrently(spark, *write_tasks)
        yield paths


def _scan(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    location: str,
    encoding: str,
) -> DataFrame:
    value = col("value")
    if filesystem.has_match(spark, f"{location}/file_name=*"):
        raw_df = reader.schema("value STRING, file_name STRING").text(location)
        file_name = coalesce("file_name", lit(""))
        value = when(value.startswith(_SHIELD), substr(value, lit(2))).otherwise(value)
    else:
        raw_df = reader.schema("value STRING").text(location)
        # The file name is URI-encoded. Escape "+" so url_decode does not turn it into a space.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    if encoding.upper() == "UTF-8":
        line = make_valid_utf8(value)
    else:
        line = decode(value.cast("binary"), encoding)
    return raw_df.select(
        file_name.alias("file_name"),
        line.alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
