"""Test the batch jobs on plain files, including atomicity on interruption and idempotent reruns."""

from datetime import datetime
from pathlib import Path

import pytest

from shelfsight import settings
from shelfsight.jobs import (
    apply_dump,
    classify,
    load,
    merge_dump,
    model_update,
    ratings_report,
    user_totals,
)
from shelfsight.models.count_model import CountModel
from shelfsight.models.scoring import UntrainableError
from shelfsight.operators.joins import Salting
from shelfsight.plans.loading import load_labeled_corpus
from shelfsight.plans.loading_sql import LABELED_CORPUS_WITHOUT_IDS
from shelfsight.sources import dumps, tables, versions
from shelfsight.sources.text_files import read_numbered_lines
from tests import samples
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    track_rows_read,
    make_df,
    overridden,
    stopping_before_commit,
    write_files,
)


@pytest.fixture
def dump_files(tmp_path):
    files = {
        "r.csv": samples.RATING_FILE,
        "u.csv": samples.USER_FILE,
        "b.csv": samples.BOOK_FILE,
    }
    return [f"{write_files(tmp_path / 'dumps', files)}/{name}" for name in files]


@pytest.fixture
def class_files(tmp_path):
    return write_files(
        tmp_path / "reviews", {**samples.CLASS_FILES, "notes.txt": ["bad bad"]}
    )


def list_output_folders(spark, output):
    return {
        path.name
        for path in Path(versions.latest(spark, output)).iterdir()
        if path.is_dir()
    }


def test_ratings_report_recovers_after_interruption(spark, dump_files, output):
    with pytest.raises(Stopped), stopping_before_commit():
        ratings_report.run(spark, *dump_files, output)
    assert not versions.history(spark, output)

    results = ratings_report.run(spark, *dump_files, output)
    assert len(versions.history(spark, output)) == 1
    assert list_output_folders(spark, output) == {"inputs", *results}
    assert_rows(results["counts"], [("implicit", 3), ("explicit", 7), ("total", 10)])
    assert_rows(
        results["histogram"], [(0.0, 3), *((float(n), 1) for n in range(4, 11))]
    )
    assert_rows(
        results["location"],
        [
            ("porto", 24.0, 4, 6.0),
            ("austin", 12.0, 4, 3.0),
            ("a coru&ntilde;a", 9.0, 1, 9.0),
        ],
    )
    assert_rows(results["top_location"], [("austin", 4)])
    assert_rows(results["user"], [("1", 2), ("2", 2), ("3", 4), ("4", 1), ("9", 1)])
    assert_rows(results["author"], [("A. Reed", 7), ("B. Moss", 1), ("C. Vale", 1)])
    inputs_dir = f"{versions.latest(spark, output)}/inputs"
    rejected = spark.read.parquet(f"{inputs_dir}/ratings/status=rejected")
    assert_rows(
        rejected.select("line", "reason"), [(samples.RATING_FILE[-1], "bad_number")]
    )


def test_compat_report_keeps_quotes_and_shifts_fields(spark, dump_files, output):
    results = ratings_report.run(spark, *dump_files, output, compat=True)
    assert_rows(
        results["location"], [('"porto"', 24.0, 4, 6.0), ('"austin"', 12.0, 4, 3.0)]
    )
    assert_rows(results["author"], [('"A. Reed"', 7), (' Stone"', 1)])


def test_corpus_ids_are_unique_and_stable_across_reads(spark, class_files, output):
    corpus = load.load_corpus(spark, class_files, output)
    expected = [("train", *row[1:]) for row in samples.TRAINING_ROWS]
    assert_rows(
        corpus.drop("doc_id"),
        expected + [("test", *row[1:]) for row in samples.TEST_ROWS],
    )
    assert corpus.select("doc_id").dropna().distinct().count() == 10
    assert list_output_folders(spark, output) == {"split=train", "split=test"}
    reloaded = spark.read.parquet(versions.latest(spark, output)).select(
        *corpus.columns
    )
    assert_rows(reloaded, corpus.collect())


def test_archived_class_files_are_loaded_unchanged(spark, odd_dir):
    corpus = load_labeled_corpus(spark, odd_dir)
    assert_matches_sql(corpus.drop("doc_id"), LABELED_CORPUS_WITHOUT_IDS, odd_dir)


@pytest.mark.parametrize(
    "compat, summary", [(False, (5, 0, 1, 0.8)), (True, (5, 2, 1, 0.4))]
)
def test_count_classifier_job(spark, class_files, output, compat, summary):
    assert_rows(
        classify.run_count_classifier(spark, class_files, output, compat), [summary]
    )
    assert list_output_folders(spark, output) == {
        "corpus",
        "model",
        "predictions",
        "accuracy",
    }


def test_tfidf_classifier_job(spark, class_files, output):
    accuracy = classify.run_tfidf_classifier(spark, class_files, output)
    assert_rows(accuracy, [("train", 5, 3, 0.6), ("test", 5, 3, 0.6)])
    assert list_output_folders(spark, output) == {
        "corpus",
        "model",
        "predictions",
        "accuracy",
    }


@pytest.mark.parametrize(
    "job", [classify.run_count_classifier, classify.run_tfidf_classifier]
)
def test_missing_class_file_fails_job_without_publishing(spark, tmp_path, output, job):
    reviews_dir = write_files(
        tmp_path / "reviews", {"train_neg.txt": ["bad"], "test_pos.txt": ["fun"]}
    )
    with pytest.raises(UntrainableError, match="class 1"):
        job(spark, reviews_dir, output)
    assert not versions.history(spark, output)


def test_merge_dump_is_atomic_and_idempotent(spark, tmp_path, output):
    unchanged_rows = [(None, "a", 1), ("2", "b", 2), ("2", "b", 2)]
    initial_rows = [*unchanged_rows, ("1", "old", 30), ("1", "older", 31)]
    merge_dump.create_target(make_df(spark, initial_rows, tables.USERS_SCHEMA), output)
    files = {"a.csv": ["1;first;5", "3;new;6"], "b.csv": ["1;last;NULL", "1;broken;x"]}
    lines = read_numbered_lines(spark, write_files(tmp_path / "dump", files))

    with pytest.raises(Stopped), stopping_before_commit():
        merge_dump.merge_dump(lines, dumps.USERS, output)
    assert_rows(
        merge_dump.read_target(spark, dumps.USERS, output).drop("action"), initial_rows
    )

    expected = [
        *((*row, "kept") for row in unchanged_rows),
        ("1", "last", None, "updated"),
    ]
    for action in ("inserted", "updated"):
        merged = merge_dump.merge_dump(lines, dumps.USERS, output)
        assert_rows(merged, [*expected, ("3", "new", 6, action)])


def test_apply_dump_is_atomic_across_tables_and_idempotent(
    spark, dump_files, tmp_path, output
):
    initial_rows = {
        "ratings": [("1", "001X", 2.0)],
        "users": [("1", "braga", 33)],
        "books": [("001X", "Tides", "Old Name", *[None] * 5)],
    }
    target = str(tmp_path / "tables")
    sources = dict(zip(initial_rows, dump_files))
    initial_dfs = {
        kind: make_df(spark, rows, tables.SCHEMAS[kind])
        for kind, rows in initial_rows.items()
    }
    apply_dump.create_target(initial_dfs, target)
    with pytest.raises(Stopped), stopping_before_commit():
        apply_dump.run(spark, sources, target, output)
    for kind, table in apply_dump.read_target(spark, target).items():
        assert_rows(table, initial_rows[kind])

    expected = [
        ("location", "braga", 1, 0, 2.0, None),
        ("location", "porto", 0, 5, None, 5.2),
        ("location", "austin", 0, 4, None, 3.0),
        ("location", "a coru&ntilde;a", 0, 1, None, 9.0),
        ("author", "Old Name", 1, 0, 2.0, None),
        ("author", "A. Reed", 0, 8, None, 4.125),
        ("author", "B. Moss", 0, 1, None, 6.0),
        ("author", "C. Vale", 0, 1, None, 5.0),
    ]
    for _ in range(2):
        assert_rows(apply_dump.run(spark, sources, target, output), expected)
        assert [t.count() for t in apply_dump.read_target(spark, target).values()] == [
            11,
            5,
            5,
        ]
    rejected = spark.read.parquet(
        f"{versions.latest(spark, target)}/dump/ratings/status=rejected"
    )
    assert_rows(rejected.select("line_id", "reason"), [(12, "bad_number")])


def prepare_target(spark, target_dir, **initial_rows):
    initial_dfs = {
        kind: make_df(spark, rows, tables.SCHEMAS[kind])
        for kind, rows in initial_rows.items()
    }
    apply_dump.create_target(initial_dfs, str(target_dir))
    return str(target_dir)


@pytest.mark.parametrize("broadcast_bytes, n_scans", [("100000000", 4), ("0", 5)])
def test_apply_dump_avoids_redundant_scans_of_users(
    spark, dump_files, tmp_path, output, broadcast_bytes, n_scans
):
    """Users are scanned once to merge, once to sample and twice to report. A shuffled merge samples again."""
    inactive_users = [(f"idle {n}", "faro", None) for n in range(2000)]
    edge_cases = [
        (None, "nowhere", 1),
        ("8", None, 2),
        *[("9", "braga", 3)] * 2,
        *[("1", "old", 4)] * 2,
    ]
    ratings = [
        (None, "x", 1.0),
        ("8", None, 2.0),
        ("9", "x", None),
        *[("1", "x", 3.0)] * 2,
    ]
    target = prepare_target(
        spark,
        tmp_path / "tables",
        ratings=ratings,
        users=inactive_users + edge_cases,
        books=[],
    )
    with overridden(spark, {settings.BROADCAST_BYTES: broadcast_bytes}):
        with track_rows_read(spark) as rows_read:
            report = apply_dump.run(
                spark, dict(zip(dumps.LAYOUTS, dump_files)), target, output
            )
    assert sum(rows_read) // len(inactive_users) == n_scans
    expected = [
        (None, 1, 1, 2.0, 2.0),
        ("old", 4, 0, 3.0, None),
        ("braga", 0, 2, None, 4.0),
        ("porto", 0, 6, None, 5.0),
        ("austin", 0, 4, None, 3.0),
        ("a coru&ntilde;a", 0, 1, None, 9.0),
    ]
    assert_rows(report.filter("section = 'location'").drop("section"), expected)


def test_apply_dump_report_salts_skewed_user_key(
    spark, dump_files, tmp_path, output, monkeypatch
):
    max_group_sizes, original_deal = [], Salting.deal

    def salt_and_record_size(salting, df):
        salted = original_deal(salting, df)
        max_group_sizes.append(
            max(n for *_, n in salted.groupBy(*salting.join_columns).count().collect())
        )
        return salted

    monkeypatch.setattr(Salting, "deal", salt_and_record_size)
    users = [("9", f"town {n}", None) for n in range(1000)]
    target = prepare_target(
        spark, tmp_path / "tables", ratings=[], users=users, books=[]
    )
    with overridden(spark, {settings.ROWS_PER_KEY: "250"}):
        report = apply_dump.run(
            spark, dict(zip(dumps.LAYOUTS, dump_files)), target, output
        )
    assert report.filter("item LIKE 'town %' AND n_after = 1").count() == 1000
    assert max(max_group_sizes) < 375


def test_user_totals_resume_without_rereading_ratings(spark, output):
    ratings = make_df(
        spark,
        [("a", "x", 4.0), ("a", "x", 4.0), (None, "x", 0.0)],
        tables.RATINGS_SCHEMA,
    )
    february = datetime(2024, 2, 29, 23, 59, 59, 999999)
    march = datetime(2024, 3, 1)
    events = [(1, "a", "x", 1.0, None, february), (2, "b", "x", 2.0, None, march)] * 2
    feed = make_df(
        spark, [*events, (3, "c", "x", None, None, march)], tables.RATING_FEED_SCHEMA
    )
    with pytest.raises(Stopped), stopping_before_commit(after=2):
        user_totals.refresh(ratings, feed, output)

    unreadable_ratings = ratings.filter("assert_true(book_rating > 100) IS NULL")
    expected = [("a", 3, 1, 9.0, 3.0), ("b", 1, 1, 2.0, 2.0), (None, 1, 0, 0.0, 0.0)]
    for _ in range(2):
        assert_rows(user_totals.refresh(unreadable_ratings, feed, output), expected)
    assert len(versions.history(spark, output)) == 3

    extended_feed = feed.union(
        make_df(spark, [(4, "d", "x", 5.0, None, march)], tables.RATING_FEED_SCHEMA)
    )
    assert_rows(
        user_totals.refresh(unreadable_ratings, extended_feed, output),
        [*expected, ("d", 1, 1, 5.0, 5.0)],
    )


def test_incremental_model_update_matches_full_retrain(spark, output):
    old_docs, new_docs, all_docs = (
        make_df(spark, rows, samples.DOCUMENTS_SCHEMA)
        for rows in (
            samples.TRAINING_ROWS,
            samples.TEST_ROWS,
            samples.TRAINING_ROWS + samples.TEST_ROWS,
        )
    )
    model_update.initialize(old_docs, output)
    with pytest.raises(Stopped), stopping_before_commit():
        model_update.learn(new_docs, "monday", output)
    assert (
        model_update.read_model(spark, output).classes
        == CountModel.fit(old_docs).classes
    )

    assert [model_update.learn(new_docs, "monday", output) for _ in range(2)] == [
        True,
        False,
    ]
    updated = model_update.read_model(spark, output)
    retrained = CountModel.fit(all_docs)
    assert updated.classes == retrained.classes
    assert_rows(updated.term_table(), retrained.term_table().collect())
