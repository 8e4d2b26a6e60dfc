"""Upsert change records into a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, max_by, struct

from shelfsight.operators.joins import lookup_join
from shelfsight.sources.scratch import materialize


def upsert(target: DataFrame, changes: DataFrame, key: str, sequence: str) -> DataFrame:
    """Return ``target`` with the latest change per key applied, ordered by the ``sequence`` column.

    A change replaces all target rows with its key. ``action`` marks each row as ``updated``,
    ``inserted`` or ``kept``. Unchanged rows are kept even if their keys are null or duplicated.
    """
    # Deduplicate on the key alone, so Spark prunes this join and its scan if ``action`` is unused.
    existing_keys = target.select(key).distinct().withColumn("action", lit("updated"))
    latest_changes = (
        changes.groupBy(key)
        .agg(max_by(struct(*target.columns), sequence).alias("row"))
        .join(existing_keys, key, "left")
        .select("row.*", coalesce("action", lit("inserted")).alias("action"))
    )
    unchanged = lookup_join(
        target, materialize(changes.select(key).distinct()), key, "anti"
    )
    return latest_changes.unionByName(unchanged.withColumn("action", lit("kept")))
