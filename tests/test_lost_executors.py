"""Test that results stay exact when simulated executor loss drops shuffle outputs and cached blocks."""

import threading
from contextlib import contextmanager

import pytest

from shelfsight.plans.catalogue import QUERIES
from tests.support import assert_matches_sql, get_reference_sql


@contextmanager
def losing_executor_data(spark, every_seconds=0.2):
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    stop_event = threading.Event()

    def drop_executor_data_periodically():
        # Back off exponentially so that stages can finish even on a slow machine.
        delay = every_seconds
        while not stop_event.wait(delay):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in jsc.getPersistentRDDs().keySet():
                spark_env.blockManager().removeRdd(rdd_id)
            delay *= 1.1

    fault_injector = threading.Thread(target=drop_executor_data_periodically)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.filterwarnings("error::pytest.PytestUnhandledThreadExceptionWarning")
@pytest.mark.parametrize(
    "name", ["nb_roc_auc", "user_book_biases", "stream_rating_sessions"]
)
def test_query_recovers_from_executor_loss(spark, data_dir, as_if_large, name):
    query = QUERIES[name]
    with losing_executor_data(spark):
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
