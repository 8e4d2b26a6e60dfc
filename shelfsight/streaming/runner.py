"""Shared helpers for streaming jobs: checkpoints, triggers and batch handlers."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfsight.sources.filesystem import has_match


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query triggered at interval ``every``. If unset, process available data and stop."""
    checkpoint = f"{output}/checkpoint"
    if has_match(spark, f"{output}/table") and not has_match(spark, checkpoint):
        raise FileNotFoundError(
            f"{output} has a table but no checkpoint, so new batches would be taken for old ones; "
            "restore the checkpoint or choose a new output"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, which is stable across replays."""
    return start(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        output,
        every,
    )


def append_to_table(
    stream: DataFrame,
    output: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to the output table through Spark's exactly-once Parquet sink."""
    writer = stream.writeStream.format("parquet").option("path", f"{output}/table")
    return start(stream.sparkSession, writer.partitionBy(*partition_by), output, every)


def read_committed_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the rows committed by :func:`append_to_table`."""
    return spark.read.schema(schema).parquet(f"{output}/table")
