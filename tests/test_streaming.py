"""Test that streaming results match batch results despite out-of-order data, restarts and crashes."""

import random
import tempfile
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfsight.jobs.classify import load_classifier
from shelfsight.models.count_model import CountModel
from shelfsight.plans import streams_sql
from shelfsight.sources import dumps, text_files
from shelfsight.sources.corpus import get_labeled_split
from shelfsight.sources.tables import (
    RATING_FEED_SCHEMA,
    REVIEW_FEED_SCHEMA,
    SCHEMAS,
    read_table,
    stream_parquet,
)
from shelfsight.streaming import ingest, ratings, reviews
from tests import samples
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_df,
    overridden,
    stopping_before_commit,
    write_files,
)

NUM_CHUNKS = 3


class StreamSimulator:
    """Simulate file streams by writing the edge-case tables in randomly ordered chunks."""

    def __init__(self, spark, odd_dir, folder):
        self.spark = spark
        self.odd_dir = odd_dir
        self.folder = folder

    def land(self, chunk_index):
        for name in ("rating_feed", "review_feed", "review_lines", "rating_lines"):
            rows = pq.read_table(f"{self.odd_dir}/{name}.parquet")
            permutation = random.Random(5).sample(range(len(rows)), len(rows))
            (self.folder / name).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(permutation[chunk_index::NUM_CHUNKS]),
                self.folder / name / f"part-{chunk_index}",
            )

    def stream(self, name):
        return stream_parquet(
            self.spark, str(self.folder / name), SCHEMAS[name], files_per_batch=1
        )

    def table(self, name):
        return read_table(self.spark, self.odd_dir, name)

    def saved_model(self):
        model_dir = tempfile.mkdtemp(dir=self.folder)
        CountModel.fit(get_labeled_split(self.table("reviews"), "train")).save(
            model_dir
        )
        return model_dir


# Job name -> (start function, result reader, SQL for the expected final result).
JOBS = {
    "ingest": (
        lambda sim, out: ingest.start_ingest(
            sim.stream("rating_lines"), dumps.RATINGS, out
        ),
        lambda spark, out: ingest.summarize_rating_files(
            ingest.read_ingested(spark, dumps.RATINGS, out)
        ),
        streams_sql.STREAM_LOAD_RATINGS,
    ),
    "histogram": (
        lambda sim, out: ratings.start_daily_histogram(sim.stream("rating_feed"), out),
        ratings.read_daily_histogram,
        streams_sql.STREAM_DAILY_RATING_HISTOGRAM,
    ),
    "locations": (
        lambda sim, out: ratings.start_location_averages(
            sim.stream("rating_feed"), sim.table("users"), out
        ),
        ratings.read_location_averages,
        streams_sql.STREAM_LOCATION_AVERAGES,
    ),
    "trends": (
        lambda sim, out: ratings.start_author_trends(
            sim.stream("rating_feed"), sim.table("books"), out
        ),
        ratings.read_trending_authors,
        streams_sql.STREAM_TRENDING_AUTHORS,
    ),
    "latest": (
        lambda sim, out: ratings.start_latest_ratings(sim.stream("rating_feed"), out),
        ratings.read_latest_ratings,
        streams_sql.STREAM_LATEST_RATINGS,
    ),
    "sessions": (
        lambda sim, out: ratings.start_sessions(sim.stream("rating_feed"), out),
        ratings.read_sessions,
        streams_sql.STREAM_RATING_SESSIONS,
    ),
    "matching": (
        lambda sim, out: reviews.start_matching(
            sim.stream("review_feed"), sim.stream("rating_feed"), out
        ),
        reviews.read_matches,
        streams_sql.STREAM_RATED_REVIEWS,
    ),
    "training": (
        lambda sim, out: reviews.start_training(sim.stream("review_lines"), out),
        lambda spark, out: reviews.read_trained_model(spark, out).term_table(),
        f"SELECT * EXCLUDE (prior) FROM ({streams_sql.STREAM_NB_TRAINING})",
    ),
    "scoring": (
        lambda sim, out: reviews.start_scoring(
            sim.stream("review_feed"), sim.saved_model(), out
        ),
        reviews.read_predictions,
        streams_sql.STREAM_NB_SCORING,
    ),
}


@pytest.fixture
def arrivals(spark, odd_dir, tmp_path):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamSimulator(spark, odd_dir, tmp_path)


def delete_first_commit(output):
    """Simulate a crash after the first batch is written but before its checkpoint commit."""
    for name in ("0", ".0.crc"):
        Path(output, "checkpoint", "commits", name).unlink()


@pytest.mark.parametrize("job", JOBS)
def test_replayed_batch_and_late_data_are_counted_exactly_once(
    spark, odd_dir, arrivals, output, job
):
    start_job, read_result, expected_sql = JOBS[job]
    arrivals.land(0)
    start_job(arrivals, output).awaitTermination()
    delete_first_commit(output)
    for chunk_index in range(1, NUM_CHUNKS):
        arrivals.land(chunk_index)
    resumed = start_job(arrivals, output)
    resumed.awaitTermination()
    assert [progress.batchId for progress in resumed.recentProgress] == list(
        range(NUM_CHUNKS)
    )
    assert_matches_sql(read_result(spark, output), expected_sql, odd_dir)


@pytest.mark.parametrize(
    "job, n_commits", [("sessions", 2), ("sessions", 3), ("matching", 3)]
)
def test_interrupted_batch_is_counted_exactly_once(
    spark, odd_dir, arrivals, output, job, n_commits
):
    """Each batch commits twice: first its result, then its state of processed rows."""
    start_job, read_result, expected_sql = JOBS[job]
    for chunk_index in range(NUM_CHUNKS):
        arrivals.land(chunk_index)
    with pytest.raises(
        StreamingQueryException, match="Stopped"
    ), stopping_before_commit(n_commits):
        start_job(arrivals, output).awaitTermination()
    start_job(arrivals, output).awaitTermination()
    assert_matches_sql(read_result(spark, output), expected_sql, odd_dir)


def test_rejects_existing_table_without_checkpoint(arrivals, output):
    arrivals.land(0)
    Path(output, "table").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        ratings.start_sessions(arrivals.stream("rating_feed"), output)


def land(spark, source_dir, rows, schema):
    """Write rows to a new Parquet file and return a stream over the source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        source_dir / f"part-{len(list(source_dir.iterdir()))}",
    )
    return stream_parquet(spark, str(source_dir), schema)


def corrupt_state_partitions(output, day_pattern):
    """Overwrite state files in the matching day partitions so that reading them fails."""
    files = list(Path(output).glob(f"seen/*/day={day_pattern}/*.parquet"))
    for file in files:
        file.write_bytes(b"unreadable")
    assert files


def test_late_file_is_deduplicated_against_only_its_day_partition(
    spark, tmp_path, output
):
    def make_event(event_id, month):
        return (
            event_id,
            "u",
            "b",
            5.0,
            datetime(2024, month, 1),
            datetime(2024, month, 1),
        )

    def run_batch(events):
        feed = land(spark, tmp_path / "feed", events, RATING_FEED_SCHEMA)
        query = ratings.start_daily_histogram(feed, output)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators

    run_batch([make_event(month, month) for month in (1, 5, 9)])
    corrupt_state_partitions(output, "2024-0[59]-01")
    run_batch([make_event(1, 1), make_event(2, 1)] * 1000)
    expected = [
        (date(2024, month, 1), 5.0, n, 0) for month, n in ((1, 2), (5, 1), (9, 1))
    ]
    assert_rows(ratings.read_daily_histogram(spark, output), expected)


def test_matching_reads_only_day_partitions_near_batch(spark, tmp_path, output):
    def run_batch(review_events, rating_events):
        review_feed = land(
            spark, tmp_path / "reviews", review_events, REVIEW_FEED_SCHEMA
        )
        rating_feed = land(spark, tmp_path / "feed", rating_events, RATING_FEED_SCHEMA)
        reviews.start_matching(review_feed, rating_feed, output).awaitTermination()

    before_midnight = datetime(2024, 1, 1, 23, 30)
    midnight = datetime(2024, 1, 2)
    june = datetime(2024, 6, 1)
    run_batch([(1, "u", "b", "", midnight, midnight)], [(1, "u", "b", 5.0, june, june)])
    corrupt_state_partitions(output, "2024-06-01")
    run_batch([], [(2, "u", "b", 7.0, before_midnight, june)])
    assert_rows(
        reviews.read_matches(spark, output),
        [(1, 2, "u", "b", 7.0, midnight, before_midnight)],
    )


def test_model_can_be_loaded_during_training(spark, tmp_path, output):
    lines = text_files.stream_lines(
        spark, write_files(tmp_path / "landing", samples.CLASS_FILES)
    )
    query = reviews.start_training(lines, output, every="50 milliseconds")
    try:
        query.processAllAvailable()
        predictions = load_classifier(spark, output).predict(
            make_df(spark, [("bad",)], "text STRING")
        )
        assert query.isActive and predictions.first().prediction == 0
    finally:
        query.stop()


def test_running_query_ingests_new_text_files(spark, tmp_path, output):
    original_conf = spark.conf.getAll
    landing_dir = write_files(tmp_path / "landing", {})
    lines = text_files.stream_lines(spark, landing_dir)
    query = ingest.start_ingest(lines, dumps.RATINGS, output, every="50 milliseconds")
    try:
        for name in ("a.csv", "b.csv"):
            write_files(tmp_path, {name: samples.RATING_FILE})
            (tmp_path / name).rename(f"{landing_dir}/{name}")
            query.processAllAvailable()
    finally:
        query.stop()
    ingested = ingest.read_ingested(spark, dumps.RATINGS, output)
    expected = [
        (name, samples.RATING_FILE[-1], "bad_number") for name in ("a.csv", "b.csv")
    ]
    assert_rows(ingested.rejected(), expected)
    assert ingested.rows().count() == 20
    assert spark.conf.getAll == original_conf
