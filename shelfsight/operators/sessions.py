"""Sessionization of rating events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, window

from shelfsight.functions.attributes import is_explicit
from shelfsight.functions.numbers import sum_columns

SESSIONS_SCHEMA = (
    "user_id STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, "
    "n_ratings BIGINT, n_explicit BIGINT"
)
# An inactivity gap longer than this starts a new session.
GAP_MINUTES = 30


def sessionize(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Group each user's events into sessions by ``rated_at``.

    Events in the same tumbling window of ``gap_minutes`` always share a session, so they are
    pre-aggregated. This leaves one row per window to sort, however active the user is.
    """
    window_totals = events.groupBy(
        "user_id", window("rated_at", f"{gap_minutes} minutes")
    ).agg(
        *_time_bounds("rated_at", "rated_at"),
        count("*").alias("n_ratings"),
        count_if(is_explicit(col("book_rating"))).alias("n_explicit"),
    )
    return merge_sessions(window_totals, gap_minutes)


def merge_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap_minutes`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("first_at") > previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        sessions.withColumn("after_pause", exceeds_gap)
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            *_time_bounds("first_at", "last_at"),
            *sum_columns("n_ratings", "n_explicit"),
        )
        .drop("session")
    )


def _time_bounds(start_col: str, end_col: str) -> tuple[Column, Column]:
    return F.min(start_col).alias("first_at"), F.max(end_col).alias("last_at")
