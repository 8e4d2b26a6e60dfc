"""Per-user rating totals, updated incrementally without reprocessing old ratings.

Each output version contains a full ``totals`` snapshot and the ``events`` added in that version.
Both are published atomically, so a restarted job knows exactly which events have been processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, trunc

from shelfsight.functions.numbers import sum_columns, content_digest
from shelfsight.operators.ratings import avg_rating, filter_rated, aggregate_totals
from shelfsight.sources import versions
from shelfsight.sources.scratch import Workspace
from shelfsight.sources.tables import write_table

_SCHEMA = "user_id STRING, n_ratings BIGINT, n_new BIGINT, rating_sum DOUBLE, avg_rating DOUBLE"


def initialize(ratings: DataFrame, output_path: str) -> None:
    """Publish initial totals from the existing ratings, unless a version already exists."""
    if not versions.find_latest_version(ratings.sparkSession, output_path):
        with versions.publish(ratings.sparkSession, output_path) as version_dir:
            _write_totals(
                aggregate_totals(ratings, "user_id").withColumn("n_new", lit(0)),
                version_dir,
            )


def apply_delivery(
    events: DataFrame, month: str, output_path: str, digest: str = ""
) -> None:
    """Add the rating events received in one month to the totals, deduplicated by ``event_id``.

    Duplicates of an event share the same received timestamp, so when a month is redelivered, with
    or without new events, only that month's ids need to be checked. The delivery's ``digest`` is
    recorded in the new version's tag.
    """
    spark = events.sparkSession
    new_events = (
        filter_rated(events).select("event_id", "user_id", "book_rating").distinct()
    )
    history = versions.history(spark, output_path)
    processed_paths = [
        f"{v.folder}/events" for v in history if v.tag.partition(" ")[0] == month
    ]
    if processed_paths:
        processed_ids = spark.read.schema("event_id BIGINT").parquet(*processed_paths)
        new_events = new_events.join(processed_ids, "event_id", "anti")
    with versions.publish(spark, output_path, f"{month} {digest}") as version_dir:
        increments = aggregate_totals(
            write_table(new_events, f"{version_dir}/events"), "user_id"
        )
        increments = increments.withColumn("n_new", col("n_ratings"))
        current_totals = read_totals(spark, output_path)
        _write_totals(
            current_totals.unionByName(increments, allowMissingColumns=True),
            version_dir,
        )


def _write_totals(subtotals: DataFrame, version_dir: str) -> None:
    totals = subtotals.groupBy("user_id").agg(
        *sum_columns("n_ratings", "n_new", "rating_sum"), avg_rating()
    )
    totals.write.parquet(f"{version_dir}/totals")


def read_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest totals. ``n_new`` counts the ratings added by incremental deliveries."""
    return spark.read.schema(_SCHEMA).parquet(
        f"{versions.latest(spark, output_path)}/totals"
    )


def refresh(ratings: DataFrame, feed: DataFrame, output_path: str) -> DataFrame:
    """Update the totals from an event feed, resuming from the latest published version.

    One scan of the feed's ids detects which ``received_at`` months changed, and a second scan
    stages their events, regardless of the number of months.
    """
    spark = ratings.sparkSession
    initialize(ratings, output_path)
    feed = feed.withColumn("month", trunc(to_date("received_at"), "month"))
    applied_tags = {version.tag for version in versions.history(spark, output_path)}
    digests = sorted(feed.groupBy("month").agg(content_digest("event_id")).collect())
    changed_months = dict(
        row for row in digests if "{:%Y-%m} {}".format(*row) not in applied_tags
    )
    if changed_months:
        with Workspace(spark) as workspace:
            pending = feed.filter(col("month").isin(*changed_months))
            projected = pending.select("month", "event_id", "user_id", "book_rating")
            staged_events = write_table(
                projected, workspace.new_folder("deliveries"), "month"
            )
            for month, digest in changed_months.items():
                month_events = staged_events.filter(col("month") == month)
                apply_delivery(month_events, f"{month:%Y-%m}", output_path, digest)
    return read_totals(spark, output_path)
