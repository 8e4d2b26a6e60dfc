"""Test sketch estimates against exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, rand

from shelfsight.operators import sketches
from shelfsight.plans import count_classifier, ratings
from shelfsight.plans.count_classifier_sql import EXACT_TERM_COUNTS
from shelfsight.plans.ratings_sql import EXACT_READERS_PER_AUTHOR, RATINGS_PER_USER
from tests.support import run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_readers_per_author(spark, tables):
    exact = {
        author: counts
        for author, *counts in run_sql(EXACT_READERS_PER_AUTHOR, tables)[0]
    }
    rows = ratings.approx_readers_per_author(spark, tables).collect()
    assert len(rows) == len(exact)
    for author, n_ratings, approx_readers in rows:
        assert n_ratings == exact[author][0]
        assert approx_readers == pytest.approx(exact[author][1], rel=0.03)


def test_activity_quantiles(spark, tables):
    counts = sorted(
        n for user, n in run_sql(RATINGS_PER_USER, tables)[0] if user is not None
    )
    rows = ratings.approx_user_activity_quantiles(spark, tables).collect()
    assert [row.quantile for row in rows] == [0.25, 0.5, 0.75, 0.9, 0.99, 0.999]
    for quantile, n_users, estimate in rows:
        min_rank = max(1, math.floor((quantile - 0.0005) * n_users))
        assert n_users == len(counts)
        assert (
            estimate in counts[min_rank - 1 : math.ceil((quantile + 0.0005) * n_users)]
        )


def test_vocabulary_sizes(spark, tables):
    counts = run_sql(EXACT_TERM_COUNTS, tables)[0]
    rows = count_classifier.approx_vocab_sizes(spark, tables).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 6
    for rule, corpus, n_tokens, approx_terms in rows:
        max_length = {"exactly_3": 3, "at_least_3": math.inf}[rule]
        labels = {"negative": [0], "positive": [1], "both": [0, 1]}[corpus]
        filtered_counts = [
            (t, n)
            for label, t, n in counts
            if label in labels and 3 <= len(t) <= max_length
        ]
        assert n_tokens == sum(n for _, n in filtered_counts)
        assert approx_terms == pytest.approx(len(dict(filtered_counts)), rel=0.03)


def assert_frequent_terms(rows, exact_counts):
    token_totals = Counter()
    for label, _, n in exact_counts:
        token_totals[label] += n
    reported = {(row.label, row.term): row for row in rows}
    assert len(reported) == len(rows) > 0
    for label, term, n in exact_counts:
        if row := reported.pop((label, term), None):
            assert row.n_class_tokens == token_totals[label]
            assert abs(row.approx_n - n) <= token_totals[label] / 2000 <= n
        else:
            assert n < token_totals[label] / 1000
    assert not reported


def test_frequent_terms(spark, tables):
    rows = count_classifier.approx_frequent_terms(spark, tables).collect()
    assert_frequent_terms(rows, run_sql(EXACT_TERM_COUNTS, tables)[0])


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    heavy_tailed = floor(F.pow(1e7, rand(seed=1))).cast("string")
    words = spark.range(0, 300_000, numPartitions=3).select(
        lit(1.0).alias("label"), heavy_tailed.alias("text")
    )
    exact = words.groupBy("label", "text").count().collect()
    assert len(exact) > 100_000
    assert_frequent_terms(sketches.estimate_frequent_terms(words).collect(), exact)
