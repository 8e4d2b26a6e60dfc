"""Check the built-in queries against their DuckDB reference SQL."""

import pytest

from shelfsight.llm import queries
from tests.support import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize(
    "query", [queries.contamination, queries.quality_verdicts, queries.repeated_bytes]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    tables = ["documents", "benchmark"]
    assert_matches_sql(
        query(spark, data_dir), get_reference_sql(query), data_dir, tables
    )
