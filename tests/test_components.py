import random

from shelfsight.operators.components import book_components, connected_components
from shelfsight.sources.tables import RATINGS_SCHEMA
from tests.support import assert_rows, make_df


def test_long_chain_is_one_component_and_edge_cases_stay_disconnected(spark):
    chain = [(f"u{i}", f"b{i + step:04}", 5.0) for i in range(300) for step in (0, 1)]
    overlapping_ids = [("x", "y", 1.0), ("y", "x", 1.0), ("y", "x", 2.0)]
    ignored_rows = [
        ("x", "b0000", 0.0),
        ("y", "y", None),
        (None, "x", 3.0),
        (None, "y", 3.0),
    ]
    components = book_components(
        make_df(spark, chain + overlapping_ids + ignored_rows, RATINGS_SCHEMA)
    )
    expected = [(f"b{i:04}", "b0000", 301, 300) for i in range(301)]
    assert_rows(components, [*expected, ("x", "x", 1, 1), ("y", "y", 1, 1)])


def test_matches_brute_force_on_sparse_graph(spark):
    rng = random.Random(3)
    edges = [tuple(rng.sample(range(400), 2)) for _ in range(230)]
    expected = set()
    for edge in edges:
        to_merge = {component for component in expected if component.intersection(edge)}
        expected = expected - to_merge | {frozenset(edge).union(*to_merge)}
    rows = connected_components(make_df(spark, edges, "a BIGINT, b BIGINT")).collect()
    assert len(rows) == sum(map(len, expected))
    assert {frozenset(n for n, r in rows if r == root) for _, root in rows} == expected
