import csv
from pathlib import Path

import pytest

from shelfsight.cli import main
from shelfsight.models.count_model import CountModel
from shelfsight.plans import loading_sql, ratings_sql
from shelfsight.plans.catalogue import QUERIES
from shelfsight.sources import versions
from shelfsight.sources.tables import SCHEMAS
from tests import samples
from tests.support import assert_matches_sql, assert_rows, run_sql, write_files


def run(command):
    return main(command.split())


def read_published_output(spark, output, subdir=""):
    return spark.read.parquet(f"{versions.latest(spark, output)}/{subdir}")


def test_list_describes_every_query(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: query.__doc__ for name, query in QUERIES.items()}


def test_query_result_is_published(spark, odd_dir, output, capsys):
    assert run(f"query top_locations --data-dir {odd_dir} --output {output}") == 0
    assert versions.latest(spark, output) in capsys.readouterr().out
    assert_matches_sql(
        read_published_output(spark, output), ratings_sql.TOP_LOCATIONS, odd_dir
    )


def test_csv_output_round_trips_through_standard_reader(spark, odd_dir, output):
    assert (
        run(f"query rejected_dump_lines --data-dir {odd_dir} --csv --output {output}")
        == 0
    )
    lines = {}
    for part_file in Path(versions.latest(spark, output)).glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            lines |= {
                (row["kind"], row["line_id"]): row["line"]
                for row in csv.DictReader(file)
            }
    rejected, _ = run_sql(loading_sql.REJECTED_DUMP_LINES, odd_dir)
    assert lines == {
        (kind, str(line_id)): line for kind, line_id, _, line, _ in rejected
    }


@pytest.mark.parametrize(
    "command, shown",
    [
        (
            "ratings-report --ratings {0}/r.csv --users {0}/u.csv --books {0}/b.csv",
            "explicit",
        ),
        ("load-corpus --input {0}", "train"),
        (
            "apply-dump --ratings {0}/r.csv --users {0}/u.csv --books {0}/b.csv "
            "--tables {0}/tables --start-from {1}",
            "avg_after",
        ),
        ("enrich --ratings {ratings} --users {users} --books {books}", "Tides"),
        ("query tokens_min_length --data-dir {1} --csv", '["'),
        ("stream-ingest ratings --input {0}/r*.csv", "bad_number"),
        ("stream-histogram --rating-feed {rating_feed}", "2024-"),
        ("stream-locations --rating-feed {rating_feed} --users {users}", "porto"),
        ("stream-trends --rating-feed {rating_feed} --books {books}", "Reed"),
        ("stream-latest --rating-feed {rating_feed}", "2024-"),
        ("stream-sessions --rating-feed {rating_feed}", "2024-"),
        (
            "stream-matches --review-feed {review_feed} --rating-feed {rating_feed}",
            "2024-",
        ),
    ],
)
def test_command_prints_result_preview(
    odd_dir, tmp_path, output, capsys, command, shown
):
    dumps = {
        "r.csv": samples.RATING_FILE,
        "u.csv": samples.USER_FILE,
        "b.csv": samples.BOOK_FILE,
    }
    input_dir = write_files(tmp_path / "files", dumps | samples.CLASS_FILES)
    table_paths = {name: f"{odd_dir}/{name}.parquet" for name in SCHEMAS}
    assert (
        run(f"{command.format(input_dir, odd_dir, **table_paths)} --output {output}")
        == 0
    )
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    "trainer", ["count-classifier", "update-model", "stream-train"]
)
def test_score_accepts_model_from_any_training_command(
    spark, tmp_path, output, trainer
):
    reviews_dir = write_files(tmp_path / "reviews", samples.CLASS_FILES)
    model_dir = tmp_path / "trained"
    assert run(f"{trainer} --input {reviews_dir} --output {model_dir}") == 0
    assert (
        run(
            f"score --model {model_dir} --input {reviews_dir}/test_neg.txt --output {output}"
        )
        == 0
    )
    assert_rows(
        read_published_output(spark, output).select("line_id", "prediction"),
        [(1, 0.0), (2, 1.0)],
    )


def test_training_files_are_deduplicated_by_content_not_path(
    spark, tmp_path, output, capsys
):
    def update_and_count_docs(source):
        assert run(f"update-model --input {source} --output {output}") == 0
        return [totals.n_docs for totals in CountModel.load(spark, output).classes]

    input_dir = write_files(tmp_path / "in", samples.CLASS_FILES)
    assert (
        update_and_count_docs(input_dir)
        == update_and_count_docs(f"file://{input_dir}/../in/")
        == [2, 3]
    )
    assert capsys.readouterr().out.count("skipped as known") == 2

    write_files(tmp_path / "in", {"train_neg.txt": ["sad sad"]})
    assert update_and_count_docs(input_dir) == [3, 3]
    assert f"learned: file:{input_dir}/train_neg.txt" in capsys.readouterr().out


def test_dump_is_audited_loaded_and_merged(spark, tmp_path, output):
    old_dir = write_files(tmp_path / "old", {"users.csv": samples.USER_FILE})
    new_dir = write_files(tmp_path / "new", {"users.csv": ["5;nice;20", "6;short"]})
    assert run(f"audit users --input {new_dir} --output {tmp_path}/audit") == 0
    verdicts = read_published_output(spark, f"{tmp_path}/audit").select(
        "verdict", "first_line_id"
    )
    assert_rows(verdicts, [("ok", 1), ("field_count", 2)])

    assert run(f"load users --input {old_dir} --output {tmp_path}/users") == 0
    users_path = f"{versions.latest(spark, f'{tmp_path}/users')}/status=loaded"
    assert (
        run(
            f"merge users --input {new_dir} --start-from {users_path} --output {output}"
        )
        == 0
    )
    action_counts = (
        read_published_output(spark, output, "table").groupBy("action").count()
    )
    assert_rows(action_counts, [("kept", 4), ("updated", 1)])


def test_totals_are_refreshed(spark, odd_dir, output):
    input_args = f"--ratings {odd_dir}/ratings.parquet --rating-feed {odd_dir}/rating_feed.parquet"
    assert run(f"refresh-totals {input_args} --output {output}") == 0
    assert_matches_sql(
        read_published_output(spark, output, "totals"),
        loading_sql.REFRESH_USER_TOTALS,
        odd_dir,
    )


def test_stream_is_scored_with_tfidf_model(odd_dir, tmp_path, output, capsys):
    reviews_dir = write_files(tmp_path / "reviews", samples.CLASS_FILES)
    assert (
        run(f"tfidf-classifier --input {reviews_dir} --output {tmp_path}/trained") == 0
    )
    input_args = (
        f"--model {tmp_path}/trained --review-feed {odd_dir}/review_feed.parquet"
    )
    assert run(f"stream-score {input_args} --output {output}") == 0
    assert "score_1" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, message",
    [
        ("count-classifier --input {}", "class 0 has no training tokens"),
        ("load users --input {}/missing.csv", "does not exist"),
        ("score --model {0}/missing --input {0}", "holds no complete output"),
    ],
)
def test_invalid_input_exits_with_error_message(
    spark, tmp_path, output, capsys, command, message
):
    reviews_dir = write_files(tmp_path / "reviews", {"train_pos.txt": ["fun"]})
    assert run(f"{command.format(reviews_dir)} --output {output}") == 1
    assert message in capsys.readouterr().err
