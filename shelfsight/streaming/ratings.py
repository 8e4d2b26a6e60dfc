"""Tables maintained incrementally from the stream of rating events.

Events may be delivered more than once. Jobs that would double-count a duplicate deduplicate the
stream and keep the first occurrence (see :mod:`shelfsight.streaming.copies`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    make_dt_interval,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from shelfsight.functions.numbers import sum_columns
from shelfsight.operators.joins import Salting
from shelfsight.operators.ranking import top_k_per_group
from shelfsight.operators.ratings import (
    avg_rating,
    latest_per_pair,
    aggregate_totals_by_location,
    aggregate_totals,
)
from shelfsight.operators.sessions import SESSIONS_SCHEMA, merge_sessions, sessionize
from shelfsight.streaming.copies import BatchHandler, start_deduplicated_feed
from shelfsight.streaming.runner import start_foreach_batch
from shelfsight.streaming.stored_table import IncrementalTable

LATE_AFTER_HOURS = 24
TREND_DAYS = 7


def _start_event_stream(
    events: DataFrame,
    required_cols: list[str],
    process_batch: BatchHandler,
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start a deduplicated stream of events whose rating and required columns are not null."""
    columns = ["book_rating", *required_cols]
    valid_events = events.dropna(subset=columns).select(
        "event_id", "received_at", *columns
    )
    return start_deduplicated_feed(
        valid_events, "event_id", process_batch, output, every
    )


def start_daily_histogram(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Count events by event date and rating value. Late events update their original date."""
    late_cutoff = col("rated_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    table = _histogram_table(events.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(
            to_date("rated_at").alias("rated_day"), "book_rating"
        ).agg(
            count("*").alias("n_ratings"),
            count_if(col("received_at") > late_cutoff).alias("n_late"),
        )
        table.upsert(counts, batch_id)

    return _start_event_stream(events, ["rated_at"], process_batch, output, every)


def read_daily_histogram(spark: SparkSession, output: str) -> DataFrame:
    """Return rating counts per day and value, including how many arrived over a day late."""
    return _histogram_table(spark, output).read()


def _histogram_table(spark: SparkSession, output: str) -> IncrementalTable:
    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("rated_day", "book_rating").agg(
            *sum_columns("n_ratings", "n_late")
        )

    schema = "rated_day DATE, book_rating DOUBLE, n_ratings BIGINT, n_late BIGINT"
    return IncrementalTable(spark, f"{output}/table", schema, merge_counts)


def start_location_averages(
    events: DataFrame, users: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Add each batch's ratings to the running totals of the affected locations."""
    table = _location_table(events.sparkSession, output)
    salting = Salting.measure(users, "user_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            aggregate_totals_by_location(
                aggregate_totals(batch_df, "user_id"), users, salting
            ),
            batch_id,
        )

    return _start_event_stream(events, ["user_id"], process_batch, output, every)


def read_location_averages(spark: SparkSession, output: str) -> DataFrame:
    """Return the sum, count and mean of the streamed ratings per location."""
    return _location_table(spark, output).read()


def _location_table(spark: SparkSession, output: str) -> IncrementalTable:
    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("location").agg(
            *sum_columns("rating_sum", "n_ratings"), avg_rating()
        )

    schema = "location STRING, rating_sum DOUBLE, n_ratings BIGINT, avg_rating DOUBLE"
    return IncrementalTable(spark, f"{output}/table", schema, merge_totals)


def start_author_trends(
    events: DataFrame, books: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Count each known author's ratings in seven-day sliding windows that start every midnight."""
    table = _trend_table(events.sparkSession, output)
    authors = books.select("isbn", "book_author").dropna()
    salting = Salting.measure(authors, "isbn")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_book_counts = batch_df.groupBy(
            "isbn", to_date("rated_at").alias("day")
        ).count()
        # Pre-aggregate to one row per author and day before exploding into windows.
        counts = (
            salting.join(authors, daily_book_counts)
            .groupBy("book_author", "day")
            .agg(F.sum("count").alias("n_ratings"))
            .withColumn("days_back", explode(lit(list(range(TREND_DAYS)))))
            .groupBy(date_sub("day", "days_back").alias("window_start"), "book_author")
            .agg(*sum_columns("n_ratings"))
        )
        table.upsert(counts, batch_id)

    return _start_event_stream(
        events, ["isbn", "rated_at"], process_batch, output, every
    )


def read_trending_authors(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most-rated authors in each seven-day window."""
    counts = _trend_table(spark, output).read()
    return top_k_per_group(
        counts, "window_start", [desc("n_ratings"), "book_author"], k
    )


def _trend_table(spark: SparkSession, output: str) -> IncrementalTable:
    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "book_author").agg(*sum_columns("n_ratings"))

    schema = "window_start DATE, book_author STRING, n_ratings BIGINT"
    return IncrementalTable(spark, f"{output}/table", schema, merge_counts)


def start_latest_ratings(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest rating per user and book. Idempotent, so no dedup state is needed."""
    table = _latest_table(events.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(latest_per_pair(batch_df), batch_id)

    valid_events = events.select(
        "user_id", "isbn", "event_id", "book_rating", "rated_at"
    ).dropna()
    return start_foreach_batch(valid_events, process_batch, output, every)


def read_latest_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest rating per user and book, breaking ties by highest ``event_id``."""
    return _latest_table(spark, output).read()


def _latest_table(spark: SparkSession, output: str) -> IncrementalTable:
    schema = "user_id STRING, isbn STRING, event_id BIGINT, book_rating DOUBLE, rated_at TIMESTAMP_NTZ"
    return IncrementalTable(spark, f"{output}/table", schema, latest_per_pair)


def start_sessions(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Group each user's events into sessions. A late event may merge two existing sessions."""
    table = _session_table(events.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(sessionize(batch_df), batch_id)

    return _start_event_stream(
        events, ["user_id", "rated_at"], process_batch, output, every
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return all sessions so far, including open ones."""
    return _session_table(spark, output).read()


def _session_table(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{output}/table", SESSIONS_SCHEMA, merge_sessions)
