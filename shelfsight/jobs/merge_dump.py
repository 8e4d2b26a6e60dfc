"""Upsert new dumps into the stored user and book tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfsight.operators.upsert import upsert
from shelfsight.sources import dumps, versions
from shelfsight.sources.tables import write_table


def create_target(df: DataFrame, target_path: str) -> None:
    """Publish a user or book table as the merge target."""
    with versions.publish(df.sparkSession, target_path) as version_dir:
        df.withColumn("action", lit("kept")).write.parquet(f"{version_dir}/table")


def read_target(
    spark: SparkSession, layout: dumps.DumpLayout, target_path: str
) -> DataFrame:
    """Read the current target table. ``action`` records how the last merge affected each row."""
    reader = spark.read.schema(f"{layout.ddl}, action STRING")
    return reader.parquet(f"{versions.latest(spark, target_path)}/table")


def merge_dump(
    lines: DataFrame, layout: dumps.DumpLayout, target_path: str
) -> DataFrame:
    """Upsert numbered dump lines into the target by key and return the merged table.

    For duplicate keys, the last line wins. The new ``table`` is published atomically with the
    parsed ``dump``, whose ``status=rejected`` partition holds the quarantined lines. Readers see
    the previous version until both are written. Merging the same dump again changes no values.
    """
    if layout.key is None:
        raise ValueError(f"{layout.kind} have no key to be merged by")
    spark = lines.sparkSession
    target_df = read_target(spark, layout, target_path).drop("action")
    with versions.publish(spark, target_path) as version_dir:
        updates_df = dumps.store(lines, layout, f"{version_dir}/dump").rows("line_id")
        merged_df = upsert(target_df, updates_df, layout.key, sequence="line_id")
        return write_table(merged_df, f"{version_dir}/table")
