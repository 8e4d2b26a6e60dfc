"""Streaming ingestion of dump files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from shelfsight.functions.numbers import total
from shelfsight.sources import dumps
from shelfsight.streaming import runner


def start_ingest(
    lines: DataFrame, layout: dumps.DumpLayout, output: str, every: str | None = None
) -> StreamingQuery:
    """Append typed rows to ``table/status=loaded`` and bad lines to ``table/status=rejected``.

    Both are parts of one file sink, whose log commits each batch to them together and once.
    """
    parsed_df = dumps.parse_with_status(lines.select("file_name", "line"), layout)
    return runner.append_to_table(parsed_df, output, every, partition_by=["status"])


def read_ingested(
    spark: SparkSession, layout: dumps.DumpLayout, output: str
) -> dumps.LoadedDump:
    """Read the loaded and quarantined rows from all files ingested so far."""
    schema = (
        f"file_name STRING, line STRING, {layout.ddl}, reason STRING, status STRING"
    )
    return dumps.LoadedDump(runner.read_committed_rows(spark, output, schema), layout)


def summarize_rating_files(ingested: dumps.LoadedDump) -> DataFrame:
    """Count each rating file's lines by status and sum its ratings as a control total."""
    status = col("status")
    return ingested.lines.groupBy("file_name").agg(
        count_if(status == "header").alias("n_headers"),
        count_if(status == "loaded").alias("n_loaded"),
        count_if(status == "rejected").alias("n_rejected"),
        total("book_rating").alias("rating_sum"),
    )
