"""Loading, auditing and merging raw dumps, and maintaining the tables derived from them."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfsight.jobs import apply_dump, enriched_ratings, load, merge_dump, user_totals
from shelfsight.jobs import ratings_report as report_job
from shelfsight.sources import dumps
from shelfsight.sources.scratch import new_scratch_path
from shelfsight.sources.tables import read_table, read_tables
from shelfsight.sources.text_files import unpacked

_LINE_TABLES = {"ratings": "rating_lines", "users": "user_lines", "books": "book_lines"}


def _run_report(spark: SparkSession, data_dir: str, compat: bool) -> DataFrame:
    with unpacked(spark, data_dir, *_LINE_TABLES.values()) as sources:
        reports = report_job.run(
            spark, *sources, new_scratch_path(spark, "ratings-report"), compat
        )
    return report_job.union_reports(reports)


def ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full ratings report from the raw rating, user and book dumps."""
    return _run_report(spark, data_dir, compat=False)


def ratings_report_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full ratings report with legacy parsing to match earlier reports."""
    return _run_report(spark, data_dir, compat=True)


def _run_load(
    spark: SparkSession, data_dir: str, layout: dumps.DumpLayout, compat: bool = False
) -> DataFrame:
    output_path = new_scratch_path(spark, layout.kind)
    with unpacked(spark, data_dir, _LINE_TABLES[layout.kind]) as (source,):
        return load.load_dump(spark, layout, source, output_path, compat).rows()


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rating files as typed rows."""
    return _run_load(spark, data_dir, dumps.RATINGS)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw user files as typed rows."""
    return _run_load(spark, data_dir, dumps.USERS)


def load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw book files as typed rows."""
    return _run_load(spark, data_dir, dumps.BOOKS)


def load_ratings_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rating files with legacy parsing to match earlier reports."""
    return _run_load(spark, data_dir, dumps.RATINGS, compat=True)


def load_users_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw user files with legacy parsing to match earlier reports."""
    return _run_load(spark, data_dir, dumps.USERS, compat=True)


def load_books_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw book files with legacy parsing to match earlier reports."""
    return _run_load(spark, data_dir, dumps.BOOKS, compat=True)


def load_labeled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four labeled review files into one corpus with document IDs."""
    with unpacked(spark, data_dir, "review_lines") as (source,):
        return load.load_corpus(spark, source, new_scratch_path(spark, "corpus"))


def _union_dump_reports(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[DataFrame, dumps.DumpLayout], DataFrame],
) -> DataFrame:
    reports = (
        report(read_table(spark, data_dir, table), dumps.LAYOUTS[kind])
        for kind, table in _LINE_TABLES.items()
    )
    return reduce(DataFrame.unionByName, reports)


def validate_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by file and validation status, and those legacy parsing drops or misaligns."""
    return _union_dump_reports(spark, data_dir, dumps.audit)


def rejected_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines from all three dumps with their rejection reasons."""
    return _union_dump_reports(spark, data_dir, dumps.rejections)


def _upsert(spark: SparkSession, data_dir: str, layout: dumps.DumpLayout) -> DataFrame:
    existing, lines = read_tables(
        spark, data_dir, layout.kind, _LINE_TABLES[layout.kind]
    )
    target_path = new_scratch_path(spark, layout.kind)
    merge_dump.create_target(existing, target_path)
    return merge_dump.merge_dump(lines, layout, target_path)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new user dump into a copy of the users table."""
    return _upsert(spark, data_dir, dumps.USERS)


def upsert_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new book dump into a copy of the books table."""
    return _upsert(spark, data_dir, dumps.BOOKS)


def apply_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings per location and per author before and after merging the new dump."""
    output_path = new_scratch_path(spark, "applied-dump")
    tables = {kind: read_table(spark, data_dir, kind) for kind in _LINE_TABLES}
    apply_dump.create_target(tables, f"{output_path}/tables")
    with unpacked(spark, data_dir, *_LINE_TABLES.values(), in_order=True) as files:
        sources = dict(zip(_LINE_TABLES, files))
        return apply_dump.run(
            spark, sources, f"{output_path}/tables", f"{output_path}/report"
        )


def refresh_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh per-user rating totals by merging the feed in monthly batches."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    return user_totals.refresh(ratings, feed, new_scratch_path(spark, "user-totals"))


def write_enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ratings enriched with user and book attributes."""
    tables = read_tables(spark, data_dir, "ratings", "users", "books")
    return enriched_ratings.publish(
        *tables, new_scratch_path(spark, "enriched-ratings")
    )
