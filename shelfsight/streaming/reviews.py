"""Streaming jobs that train on reviews, classify them and join them to ratings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from shelfsight.functions.attributes import is_explicit
from shelfsight.jobs.classify import load_classifier
from shelfsight.models.count_model import (
    COUNTS_SCHEMA,
    CountModel,
    add_counts,
    count_terms,
)
from shelfsight.operators.joins import lookup_join, salted_join
from shelfsight.sources.corpus import label_training_lines
from shelfsight.sources.scratch import Workspace
from shelfsight.streaming import copies, runner
from shelfsight.streaming.stored_table import IncrementalTable

# Maximum event-time difference between a review and a matching rating.
MATCH_WITHIN_SECONDS = 3600

_PREDICTIONS_SCHEMA = (
    "review_id BIGINT, isbn STRING, score_0 DOUBLE, score_1 DOUBLE, prediction DOUBLE"
)
_MATCHES_SCHEMA = (
    "review_id BIGINT, event_id BIGINT, user_id STRING, isbn STRING, book_rating DOUBLE, "
    "posted_at TIMESTAMP_NTZ, rated_at TIMESTAMP_NTZ"
)


def start_training(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Update the stored term counts with incoming lines from the two training files.

    After each batch the model is saved at ``output``, where it can be loaded while the job runs.
    """
    table = _get_count_table(lines.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(count_terms(batch_df), batch_id)
        CountModel.from_counts(table.read()).save(output)

    return runner.start_foreach_batch(
        label_training_lines(lines), process_batch, output, every
    )


def read_trained_model(spark: SparkSession, output: str) -> CountModel:
    """Return the count model trained on all lines processed so far."""
    return CountModel.from_counts(_get_count_table(spark, output).read())


def _get_count_table(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{output}/table", COUNTS_SCHEMA, add_counts)


def start_scoring(
    reviews: DataFrame, model_location: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and classify reviews, using the model loaded at job startup."""
    model = load_classifier(reviews.sparkSession, model_location)
    table = _get_prediction_table(reviews.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(model.predict(batch_df.drop("received_at")), batch_id)

    scoring_input = reviews.select("review_id", "received_at", "isbn", "text")
    return copies.start_deduplicated_feed(
        scoring_input, "review_id", process_batch, output, every
    )


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Return the scores and prediction for every review processed so far."""
    return _get_prediction_table(spark, output).read()


def _get_prediction_table(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{output}/table", _PREDICTIONS_SCHEMA)


def start_matching(
    reviews: DataFrame, events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Join each review to the same user's explicit ratings of that book within one hour.

    Both streams are stored partitioned by event date. Each batch is joined with itself and with
    stored rows from the same and adjacent dates, so either side may arrive arbitrarily late.
    """
    join_keys = ["user_id", "isbn"]
    review_events = reviews.select(
        lit(True), "review_id", *join_keys, lit(0.0), "posted_at"
    )
    explicit_ratings = events.filter(is_explicit(col("book_rating")))
    rating_events = explicit_ratings.select(
        lit(False), "event_id", *join_keys, "book_rating", "rated_at"
    )
    all_events = (
        review_events.union(rating_events)
        .toDF("is_review", "id", *join_keys, "book_rating", "made_at")
        .dropna()
    )
    state_table = copies.build_dedup_state_table(all_events, "made_at", output)
    table = _get_match_table(all_events.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = {
            day + timedelta(offset)
            for day in copies.get_partition_dates(batch_df, state_table)
            for offset in (-1, 0, 1)
        }
        new_df, state_df = (
            df.withColumn("pair", struct(*join_keys))
            for df in (batch_df, state_table.read(days))
        )
        with Workspace(batch_df.sparkSession) as workspace:
            matches = _join_reviews_to_ratings(new_df, new_df)
            if state_df.inputFiles():
                batch_keys = new_df.select("pair").distinct()
                state_df = workspace.store(
                    lookup_join(state_df, batch_keys, "pair", "semi")
                )
                matches = matches.union(
                    _join_reviews_to_ratings(new_df, state_df)
                ).union(_join_reviews_to_ratings(state_df, new_df))
            table.upsert(matches, batch_id)

    return copies.start_deduplicated_stream(
        all_events, ["is_review", "id"], state_table, process_batch, output, every
    )


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """Return all review-rating pairs matched so far."""
    return _get_match_table(spark, output).read()


def _get_match_table(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{output}/table", _MATCHES_SCHEMA)


def _join_reviews_to_ratings(
    review_source: DataFrame, rating_source: DataFrame
) -> DataFrame:
    """Range-join the reviews in ``review_source`` to the ratings in ``rating_source``.

    The rating's hour bucket is part of the join key, and each review is exploded into the three
    buckets it can match, so only rows that are close in time are compared.
    """
    join_key = struct("pair", "hour").alias("key")
    event_time = col("made_at")
    reviews = (
        review_source.filter("is_review")
        .withColumn("hour", explode(sequence(_hour_bucket() - 1, _hour_bucket() + 1)))
        .select(join_key, col("id").alias("review_id"), event_time.alias("posted_at"))
    )
    ratings = (
        rating_source.filter(~col("is_review"))
        .withColumn("hour", _hour_bucket())
        .select(
            join_key,
            col("id").alias("event_id"),
            "book_rating",
            event_time.alias("rated_at"),
        )
    )
    max_gap = make_dt_interval(secs=lit(MATCH_WITHIN_SECONDS))
    return (
        salted_join(ratings, reviews, "key")
        .filter(F.abs(col("rated_at") - col("posted_at")) <= max_gap)
        .select(
            "review_id",
            "event_id",
            "key.pair.*",
            "book_rating",
            "posted_at",
            "rated_at",
        )
    )


def _hour_bucket() -> Column:
    epoch_seconds = (col("made_at") - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "long"
    )
    return floor(epoch_seconds / MATCH_WITHIN_SECONDS)
