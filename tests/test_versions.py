from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelfsight.sources import filesystem, scratch, versions
from shelfsight.streaming.stored_table import IncrementalTable
from tests.support import Stopped, assert_rows, make_df, stopping_before_commit

SCHEMA = "key STRING, n BIGINT"


def added(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_version_is_visible_only_after_commit(spark, output):
    with pytest.raises(FileNotFoundError):
        versions.latest(spark, output)
    with versions.publish(spark, output) as committed_dir:
        spark.range(1).write.parquet(committed_dir)
    with pytest.raises(Stopped), versions.publish(spark, output) as uncommitted_dir:
        spark.range(1).write.parquet(uncommitted_dir)
        raise Stopped
    assert [version.folder for version in versions.history(spark, output)] == [
        committed_dir
    ]


def test_commit_fails_when_concurrent_writer_commits_first(spark, output):
    with pytest.raises(RuntimeError, match="another writer"), versions.publish(
        spark, output
    ):
        with versions.publish(spark, output) as committed_dir:
            pass
    assert versions.latest(spark, output) == committed_dir


def test_finds_latest_version_for_any_history_length(spark, output):
    for number in range(1, 20):
        with versions.publish(spark, output, "file:/ @%") as version_dir:
            pass
        assert versions.find_latest_version(spark, output) == versions.Version(
            number, version_dir, "file:/ @%"
        )


@pytest.mark.parametrize("combine", [added, None])
def test_upsert_is_idempotent_across_compactions(spark, output, combine):
    table = IncrementalTable(spark, output, SCHEMA, combine, fan_in=2)
    assert_rows(table.read(), [])
    for batch_id in [0, 1, 1, 2, 3, 3, 5, 6]:
        table.upsert(make_df(spark, [(str(batch_id), 1), (None, 10)], SCHEMA), batch_id)
    null_key_rows = [(None, 60)] if combine else [(None, 10)] * 6
    assert_rows(table.read(), [*null_key_rows, *((key, 1) for key in "012356")])
    active_dirs = {Path(path).parents[1].name for path in table.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded_folders()}
    assert (
        len(active_dirs),
        len(superseded_dirs),
        len(active_dirs | superseded_dirs),
    ) == (2, 4, 6)


def test_filesystem_calls_per_batch_do_not_grow_with_history(spark, tmp_path):
    batch_df = make_df(spark, [("a", 1)], SCHEMA)
    call_counts = []
    for n_batches in (10, 1000):
        table_dir = tmp_path / str(n_batches)
        for number in range(1, n_batches):
            (table_dir / "_commits" / f"{number:08d}").mkdir(parents=True)
            (table_dir / "_commits" / f"{number:08d}" / "empty").touch()
        (table_dir / "empty").mkdir()
        (table_dir / "empty" / "_parts.json").write_text('{"batch_id": 0, "parts": {}}')
        table = IncrementalTable(spark, str(table_dir), SCHEMA)
        table.upsert(batch_df, n_batches)
        with mock.patch.object(
            filesystem, "resolve", wraps=filesystem.resolve
        ) as resolve_spy:
            table.upsert(batch_df, n_batches + 1)
        call_counts.append(resolve_spy.call_count)
        assert not [
            call
            for call in resolve_spy.call_args_list
            if call.args[1].endswith("_commits")
        ]
    assert call_counts[0] == call_counts[1] < 12


def test_interrupted_batch_is_not_visible_and_can_be_retried(spark, output):
    table = IncrementalTable(spark, output, SCHEMA, added)
    batch_df = make_df(spark, [("a", 1)], SCHEMA)
    table.upsert(batch_df, 0)
    with pytest.raises(Stopped), stopping_before_commit():
        table.upsert(batch_df, 1)
    before_retry = table.read()
    table.upsert(batch_df, 1)
    assert_rows(before_retry, [("a", 1)])
    assert_rows(table.read(), [("a", 2)])


def test_workspace_deletes_only_its_own_tables(spark, tmp_path):
    def exists(table):
        return Path(urlparse(table.inputFiles()[0]).path).exists()

    external_table = scratch.materialize_as_table(spark.range(3))
    with scratch.Workspace(spark) as workspace:
        first = workspace.store(external_table)
        second = workspace.store(external_table)
        workspace.release(first)
        assert exists(second) and not exists(first)
        for unmanaged in (external_table, str(tmp_path)):
            with pytest.raises(KeyError):
                workspace.release(unmanaged)
    assert exists(external_table) and tmp_path.exists() and not exists(second)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize_as_table(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
