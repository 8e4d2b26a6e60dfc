"""Load raw text files into typed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfsight.sources import dumps, versions
from shelfsight.sources.corpus import write_corpus
from shelfsight.sources.text_files import read_lines


def load_dump(
    spark: SparkSession,
    layout: dumps.DumpLayout,
    source_path: str,
    output: str,
    compat: bool = False,
    encoding: str = "UTF-8",
) -> dumps.LoadedDump:
    """Publish a dump's typed rows to ``status=loaded`` and invalid lines to ``status=rejected``."""
    with versions.publish(spark, output) as version_dir:
        return dumps.store(
            read_lines(spark, source_path, encoding), layout, version_dir, compat
        )


def load_corpus(spark: SparkSession, source_path: str, output: str) -> DataFrame:
    """Publish the four per-class files as one corpus, partitioned by split and label."""
    with versions.publish(spark, output) as version_dir:
        return write_corpus(read_lines(spark, source_path), version_dir)
