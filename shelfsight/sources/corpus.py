"""Labeled review corpora with ``doc_id``, ``split``, ``label`` and ``text`` columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from shelfsight.sources.tables import write_table

NEGATIVE, POSITIVE = 0, 1
CLASSES = (NEGATIVE, POSITIVE)

# Each file holds one review per line; the file name determines the split and label.
CLASS_FILES = {
    "train_pos.txt": ("train", POSITIVE),
    "train_neg.txt": ("train", NEGATIVE),
    "test_pos.txt": ("test", POSITIVE),
    "test_neg.txt": ("test", NEGATIVE),
}
TRAINING_FILES = [name for name, (split, _) in CLASS_FILES.items() if split == "train"]


def label_lines(
    lines: DataFrame, class_files: Mapping[str, tuple[str, int]] = CLASS_FILES
) -> DataFrame:
    """Return one labeled document per class file line, including blank and duplicate lines."""
    split_label_exprs = [
        when(
            col("file_name") == name,
            struct(lit(split).alias("split"), lit(float(label)).alias("label")),
        )
        for name, (split, label) in class_files.items()
    ]
    return (
        lines.filter(col("file_name").isin(*class_files))
        .select(coalesce(*split_label_exprs).alias("origin"), col("line").alias("text"))
        .select("origin.split", "origin.label", "text")
    )


def label_training_lines(lines: DataFrame) -> DataFrame:
    """Return labeled documents from the two training files."""
    return label_lines(lines).filter(col("split") == "train")


def write_corpus(lines: DataFrame, path: str) -> DataFrame:
    """Write the labeled documents partitioned by split and label, and read them back.

    Document IDs are generated once at write time, so they are stable across reads.
    """
    documents = label_lines(lines).select(
        monotonically_increasing_id().alias("doc_id"), "*"
    )
    return write_table(documents, path, "split", "label")


def filter_labeled(corpus: DataFrame) -> DataFrame:
    """Keep only documents labeled negative or positive."""
    return corpus.filter(col("label").isin(*map(float, CLASSES)))


def get_labeled_split(corpus: DataFrame, split: str) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for the labeled documents in a split."""
    return (
        filter_labeled(corpus)
        .filter(col("split") == split)
        .select("doc_id", "label", "text")
    )


def get_train_test_splits(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the labeled training and test sets."""
    return get_labeled_split(corpus, "train"), get_labeled_split(corpus, "test")


def deduplicate_reviews(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``review_id``, ``extra_cols`` and ``text`` from a review feed and drop duplicates."""
    return feed.select("review_id", *extra_cols, "text").distinct()
