"""Incrementally train a stored count model on new batches without rereading old documents.

Each version contains the full ``counts`` and a ``deliveries`` table of processed batch ids. Both
are published atomically, so a restarted job knows exactly which batches have been applied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from shelfsight.functions.numbers import content_digest
from shelfsight.models.count_model import (
    COUNT_COLUMNS,
    COUNTS_SCHEMA,
    CountModel,
    add_counts,
    count_terms,
)
from shelfsight.operators.joins import lookup_join
from shelfsight.sources import versions
from shelfsight.sources.corpus import TRAINING_FILES, label_training_lines
from shelfsight.sources.scratch import materialize
from shelfsight.sources.text_files import read_lines_with_paths

# The portion of each class's count that came from incremental batches.
_ADDED_COLUMNS = ("added_0", "added_1")
_SCHEMAS = {
    "counts": ", ".join(
        [COUNTS_SCHEMA, *(f"{name} BIGINT" for name in _ADDED_COLUMNS)]
    ),
    "deliveries": "delivery STRING",
}


def initialize(documents: DataFrame, model_path: str) -> bool:
    """Train the stored model on the base corpus. Return False if it was already initialized."""
    zero_added_counts = dict.fromkeys(_ADDED_COLUMNS, lit(0).cast("long"))
    return _merge_counts_if_new(
        count_terms(documents).withColumns(zero_added_counts),
        "standing corpus",
        model_path,
    )


def learn(documents: DataFrame, batch_id: str, model_path: str) -> bool:
    """Add a batch's term counts to the model. Return False if ``batch_id`` was already applied."""
    return _merge_counts_if_new(
        _count_delivered_terms(documents), f"delivery {batch_id}", model_path
    )


def learn_files(spark: SparkSession, source_path: str, model_path: str) -> DataFrame:
    """Train on unprocessed training files and return each ``file_path`` with its ``outcome``.

    Files are identified by name and content digest. A processed file is skipped even if copied or
    read through a different path, while changed content at an existing path is a new batch.
    """
    lines = read_lines_with_paths(spark, source_path).filter(
        col("file_name").isin(*TRAINING_FILES)
    )
    batch_id = concat_ws(" ", "file_name", content_digest("line")).alias("delivery")
    version = versions.find_latest_version(spark, model_path)
    processed = _read_table(spark, version, "deliveries").withColumn(
        "outcome", lit("skipped as known")
    )
    files = materialize(
        lines.groupBy("file_path", "file_name")
        .agg(batch_id)
        .join(processed, "delivery", "left")
        .fillna("learned", "outcome")
    )
    new_files = files.filter(col("outcome") == "learned")
    if not new_files.isEmpty():
        documents = label_training_lines(
            lookup_join(lines, new_files.select("file_path"), "file_path", "semi")
        )
        _merge_counts(
            _count_delivered_terms(documents),
            new_files.select("delivery").distinct(),
            version,
            model_path,
        )
    return files.select("file_path", "outcome")


def read_model(spark: SparkSession, model_path: str) -> CountModel:
    """Load the stored model, which is equivalent to a full retrain on all its documents."""
    return CountModel.from_counts(
        _read_table(spark, versions.find_latest_version(spark, model_path), "counts")
    )


def read_growth(spark: SparkSession, model_path: str) -> DataFrame:
    """Return the model's term table, with ``n_added`` as the count from incremental batches."""
    terms = read_model(spark, model_path).term_table(
        n_added=list(map(col, _ADDED_COLUMNS))
    )
    return terms.select("label", "term", "n", "n_added", "prob")


def _count_delivered_terms(documents: DataFrame) -> DataFrame:
    return count_terms(documents).withColumns(
        dict(zip(_ADDED_COLUMNS, map(col, COUNT_COLUMNS)))
    )


def _merge_counts_if_new(counts: DataFrame, batch_id: str, model_path: str) -> bool:
    spark = counts.sparkSession
    version = versions.find_latest_version(spark, model_path)
    is_new = (
        _read_table(spark, version, "deliveries")
        .filter(col("delivery") == batch_id)
        .isEmpty()
    )
    if is_new:
        _merge_counts(
            counts,
            spark.range(1, numPartitions=1).select(lit(batch_id)),
            version,
            model_path,
        )
    return is_new


def _merge_counts(
    counts: DataFrame,
    batch_ids: DataFrame,
    version: versions.Version | None,
    model_path: str,
) -> None:
    spark = counts.sparkSession
    with versions.publish_after(version, spark, model_path) as version_dir:
        combined_counts = _read_table(spark, version, "counts").unionByName(counts)
        add_counts(combined_counts).write.parquet(f"{version_dir}/counts")
        _read_table(spark, version, "deliveries").union(batch_ids).write.parquet(
            f"{version_dir}/deliveries"
        )


def _read_table(
    spark: SparkSession, version: versions.Version | None, table: str
) -> DataFrame:
    paths = [f"{version.folder}/{table}"] if version else []
    return spark.read.schema(_SCHEMAS[table]).parquet(*paths)
