"""Helpers for building small tables and comparing results."""

import importlib
import itertools
import math
import uuid
from contextlib import contextmanager, suppress
from unittest import mock

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsight import settings
from shelfsight.sources import filesystem
from shelfsight.sources.tables import SCHEMAS

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    settings.ROWS_PER_KEY: "20",
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def overridden(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def track_rows_moved(spark):
    """Yield a list that is populated on exit with the number of rows shuffled or written per stage."""
    return _track_stage_metric(
        spark, lambda stage: stage.shuffleWriteRecords() + stage.outputRecords()
    )


def track_bytes_moved(spark):
    """Like :func:`track_rows_moved`, but measure bytes instead of rows."""
    return _track_stage_metric(
        spark, lambda stage: stage.shuffleWriteBytes() + stage.outputBytes()
    )


def track_rows_read(spark):
    """Yield a list that is populated on exit with the number of source rows read per stage."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


def track_task_counts(spark):
    """Yield a list that is populated on exit with the number of completed tasks per stage."""
    return _track_stage_metric(spark, lambda stage: stage.numCompleteTasks())


@contextmanager
def _track_stage_metric(spark, amount_of):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = []
    sc.setJobGroup(job_group, "counted")
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = list(map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In long sessions the status store evicts skipped stages early. Completed stages must all be present.
        with suppress(Py4JJavaError):
            stages.append(store.lastStageAttempt(stage_id))
    n_completed = sum(store.job(job.jobId).numCompletedStages() for job in jobs)
    assert sum(stage.status().name() == "COMPLETE" for stage in stages) >= n_completed
    metrics += map(amount_of, stages)


def get_reference_sql(query):
    """Return the DuckDB reference SQL for a built-in query, or None if it has none."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


def run_sql(statement, data_dir, tables=SCHEMAS):
    """Run a statement in DuckDB and return its rows and (column name, Spark type) pairs."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(statement)
        spark_types = [_SPARK_TYPES[str(sql_type)] for sql_type in result.types]
        return result.fetchall(), list(zip(result.columns, spark_types))


def assert_matches_sql(result_df, statement, data_dir, tables=SCHEMAS):
    expected_rows, expected_dtypes = run_sql(statement, data_dir, tables)
    assert result_df.dtypes == expected_dtypes
    assert_rows(result_df, expected_rows)


def assert_rows(result_df, expected, tolerance=1e-9):
    """Assert that the DataFrame has the expected rows in any order, comparing floats within a tolerance."""
    actual = sorted(map(tuple, result_df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def write_files(output_dir, lines_by_file):
    """Write each list of lines to a text file and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, lines in lines_by_file.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_before_commit(after=0):
    """Allow ``after`` commits, then simulate a crash once the next version is written but not committed."""
    original_create_file = filesystem.create_file
    commit_counter = itertools.count()

    def create_file_or_crash(spark, location, content=""):
        if "/_commits/" in location and next(commit_counter) >= after:
            raise Stopped(location)
        original_create_file(spark, location, content)

    with mock.patch.object(filesystem, "create_file", create_file_or_crash):
        yield
