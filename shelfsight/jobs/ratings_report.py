"""Build the full ratings report from three raw dumps, with one directory per result table."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfsight.concurrency import run_concurrently
from shelfsight.operators import ratings as reports
from shelfsight.sources import dumps, versions
from shelfsight.sources.tables import write_table
from shelfsight.sources.text_files import read_lines


def run(
    spark: SparkSession,
    rating_files: str,
    user_files: str,
    book_files: str,
    output: str,
    compat: bool = False,
    encoding: str = "UTF-8",
) -> dict[str, DataFrame]:
    """Publish the report and return its result tables keyed by directory name.

    Each dump is parsed once into ``inputs/KIND``, whose ``status=rejected`` partition holds the
    quarantined lines and their rejection reasons. ``compat`` splits lines without honoring quotes
    (see :mod:`shelfsight.sources.dumps`).
    """
    with versions.publish(spark, output) as folder:

        def load_dump(layout: dumps.DumpLayout, source_path: str) -> DataFrame:
            lines = read_lines(spark, source_path, encoding)
            return dumps.store(
                lines, layout, f"{folder}/inputs/{layout.kind}", compat
            ).rows()

        ratings, users, books = run_concurrently(
            spark,
            partial(load_dump, dumps.RATINGS, rating_files),
            partial(load_dump, dumps.USERS, user_files),
            partial(load_dump, dumps.BOOKS, book_files),
        )
        rating_reports, user_reports, book_reports = run_concurrently(
            spark,
            partial(_write_rating_reports, ratings, folder),
            partial(_write_user_reports, ratings, users, folder),
            partial(_write_book_reports, ratings, books, folder),
        )
        return rating_reports | user_reports | book_reports


# Ratings are aggregated once per grouping column. Other results reuse the written aggregates.
def _write_rating_reports(ratings: DataFrame, folder: str) -> dict[str, DataFrame]:
    histogram = write_table(reports.histogram(ratings), f"{folder}/histogram")
    counts = write_table(reports.counts_by_kind(histogram), f"{folder}/counts")
    return {"counts": counts, "histogram": histogram}


def _write_user_reports(
    ratings: DataFrame, users: DataFrame, folder: str
) -> dict[str, DataFrame]:
    totals = write_table(reports.aggregate_totals(ratings, "user_id"), f"{folder}/user")
    locations = write_table(
        reports.aggregate_totals_by_location(totals, users), f"{folder}/location"
    )
    top_locations = write_table(
        reports.get_top_locations(locations), f"{folder}/top_location"
    )
    counts = totals.select("user_id", "n_ratings")
    return {"user": counts, "location": locations, "top_location": top_locations}


def _write_book_reports(
    ratings: DataFrame, books: DataFrame, folder: str
) -> dict[str, DataFrame]:
    return {
        "author": write_table(
            reports.count_by_author(ratings, books), f"{folder}/author"
        )
    }


def union_reports(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the result tables, tagged by ``section``. ``item`` is the location, user or author."""
    renames = {
        "kind": "section",
        "location": "item",
        "user_id": "item",
        "book_author": "item",
    }
    sections = (
        (df if name == "counts" else df.withColumn("section", lit(name)))
        for name, df in results.items()
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.withColumnsRenamed(renames) for df in sections),
    )
    return combined_df.select(
        "section", "item", "book_rating", "n_ratings", "avg_rating"
    )
