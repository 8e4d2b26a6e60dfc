"""Build a denormalized ratings table so analysts do not have to repeat the joins."""

from pyspark.sql import DataFrame

from shelfsight.operators.ratings import enrich
from shelfsight.sources import versions
from shelfsight.sources.tables import write_table


def publish(
    ratings: DataFrame, users: DataFrame, books: DataFrame, output: str
) -> DataFrame:
    """Publish all ratings enriched with user and book attributes, partitioned by ``kind``."""
    with versions.publish(ratings.sparkSession, output) as version_dir:
        return write_table(enrich(ratings, users, books), version_dir, "kind")
