"""Test every built-in query against its DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from shelfsight.models.scoring import UntrainableError
from shelfsight.plans.catalogue import QUERIES
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    overridden,
    get_physical_plan,
    get_reference_sql,
)

QUERIES_WITH_SQL = [query for query in QUERIES.values() if get_reference_sql(query)]

QUERIES_REQUIRING_BOTH_CLASSES = {
    "class_error_counts",
    "classifier_agreement",
    "count_classifier_job",
    "count_classifier_job_compat",
    "nb_accuracy",
    "nb_calibration",
    "nb_cross_validation",
    "nb_label_unlabeled",
    "nb_parameter_sweep",
    "nb_predict",
    "nb_predict_compat",
    "nb_roc_auc",
    "nb_self_training",
    "sentiment_by_author",
    "sentiment_by_rating",
    "stream_nb_scoring",
    "tfidf_classifier_job",
    "tfidf_linear_classifier",
    "tfidf_nb_accuracy",
    "tfidf_nb_predict",
    "tfidf_nb_train",
}

DST_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/New_York"}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def on_sample_tables(spark, query, folders):
    result = query(spark, folders["sample"])
    assert_matches_sql(result, get_reference_sql(query), folders["sample"])
    assert not [
        operator for operator in SLOW_OPERATORS if operator in get_physical_plan(result)
    ]


def on_odd_rows_as_if_large(spark, query, folders):
    with overridden(spark, LARGE_DATA_CONF | DST_TIMEZONE_CONF):
        assert_matches_sql(
            query(spark, folders["odd"]), get_reference_sql(query), folders["odd"]
        )


def on_empty_tables(spark, query, folders):
    if query.__name__ in QUERIES_REQUIRING_BOTH_CLASSES:
        with pytest.raises(UntrainableError, match="class 0 has no training"):
            query(spark, folders["empty"])
    elif get_reference_sql(query):
        assert_matches_sql(
            query(spark, folders["empty"]), get_reference_sql(query), folders["empty"]
        )
    else:
        rows = query(spark, folders["empty"]).collect()
        assert not [
            value
            for row in rows
            for value in row
            if value and not isinstance(value, str)
        ]


CASES = [
    *product([on_sample_tables, on_odd_rows_as_if_large], QUERIES_WITH_SQL),
    *product([on_empty_tables], QUERIES.values()),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since small queries leave most cores idle."""
    folders = {"sample": data_dir, "odd": odd_dir, "empty": empty_dir}
    selected_cases = [
        (item.callspec.params["check"], item.callspec.params["query"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (check, query): pool.submit(check, spark.newSession(), query, folders)
            for check, query in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("check, query", CASES)
def test_query(outcomes, check, query):
    outcomes[check, query].result()
