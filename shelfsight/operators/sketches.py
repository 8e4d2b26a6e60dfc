"""Estimates from mergeable sketches, which shuffle fixed-size summaries instead of raw values."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfsight.functions.numbers import sum_columns, total
from shelfsight.functions.text import ALL_WORDS_TOKENIZER, LENGTH_RULES
from shelfsight.operators.joins import salted_join
from shelfsight.operators.ratings import count_by_user, filter_rated
from shelfsight.sources.corpus import CLASSES, NEGATIVE, POSITIVE

# HyperLogLog with 2^14 registers: a standard error of 0.8%, and nearly exact at low cardinality.
_HLL_LOG_REGISTERS = 14
# A large group's sketches are merged in two stages: first across this many tasks, then in one.
_MERGING_TASKS = 64

_CORPORA = {"positive": (POSITIVE,), "negative": (NEGATIVE,), "both": CLASSES}


def _distinct_sketch(value_col: str, condition: Column | None = None) -> Column:
    # Values are hashed first because the sketch would skip the empty string.
    hashed = xxhash64(value_col)
    return hll_sketch_agg(
        hashed if condition is None else when(condition, hashed), _HLL_LOG_REGISTERS
    )


def _merged_estimate(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))


def _tokens_by_shard(documents: DataFrame) -> DataFrame:
    shard = spark_partition_id() % _MERGING_TASKS
    return documents.select("label", "text", shard.alias("shard")).select(
        "label", "shard", explode(ALL_WORDS_TOKENIZER.tokens("text")).alias("term")
    )


def readers_per_author(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Compute the exact rating count and approximate distinct reader count per author."""
    per_book = (
        filter_rated(ratings)
        .filter(col("user_id").isNotNull())
        .groupBy("isbn")
        .agg(
            count("*").alias("n_ratings"), _distinct_sketch("user_id").alias("readers")
        )
    )
    return (
        salted_join(books.select("isbn", "book_author"), per_book, "isbn")
        .groupBy("book_author")
        .agg(
            *sum_columns("n_ratings"),
            _merged_estimate(col("readers")).alias("approx_readers"),
        )
    )


def vocabulary_sizes(
    documents: DataFrame, length_rules: Sequence[str] = ("exactly_3", "at_least_3")
) -> DataFrame:
    """Count tokens and estimate distinct terms for each length rule, per class and overall."""
    rule_aggs = []
    for rule in length_rules:
        matches_rule = LENGTH_RULES[rule].keeps("term")
        rule_aggs.append(count_if(matches_rule).alias(f"tokens_{rule}"))
        rule_aggs.append(_distinct_sketch("term", matches_rule).alias(f"terms_{rule}"))

    def build_metrics(rule: str, corpus: str) -> Column:
        in_corpus = col("label").isin(*_CORPORA[corpus])
        return struct(
            lit(rule).alias("length_rule"),
            lit(corpus).alias("corpus"),
            total(f"tokens_{rule}", in_corpus).alias("n_tokens"),
            _merged_estimate(when(in_corpus, col(f"terms_{rule}"))).alias(
                "approx_terms"
            ),
        )

    metric_structs = (
        build_metrics(rule, corpus) for rule, corpus in product(length_rules, _CORPORA)
    )
    shards = _tokens_by_shard(documents).groupBy("label", "shard").agg(*rule_aggs)
    return shards.agg(inline(array(*metric_structs)))


def activity_quantiles(
    ratings: DataFrame,
    quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99, 0.999),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate quantiles of the per-user rating count, within a relative ``rank_error``."""
    probabilities = lit(list(quantiles))
    estimates = percentile_approx("n_ratings", probabilities, int(1 / rank_error))
    return (
        count_by_user(ratings)
        .filter(col("user_id").isNotNull())
        .agg(count("*").alias("n_users"), estimates.alias("estimates"))
        .select("n_users", posexplode("estimates").alias("position", "approx_ratings"))
        .select(
            get(probabilities, "position").alias("quantile"),
            "n_users",
            "approx_ratings",
        )
    )


def estimate_frequent_terms(
    documents: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Estimate counts of terms that make up at least ``1 / inverse_support`` of a class's tokens.

    The frequent-items sketch never underestimates, and overestimates by less than a third of the
    threshold. No frequent term is missed, and none below two thirds of the threshold is reported.
    """
    max_items_tracked = lit(10 * inverse_support)
    merged = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    candidates = call_function(
        "approx_top_k_estimate", "sketch", lit(2 * inverse_support)
    )
    return (
        _tokens_by_shard(documents)
        .groupBy("label", "shard")
        .agg(
            count("*").alias("n_class_tokens"),
            call_function("approx_top_k_accumulate", "term", max_items_tracked).alias(
                "sketch"
            ),
        )
        .groupBy("label")
        .agg(*sum_columns("n_class_tokens"), merged.alias("sketch"))
        .select("label", inline(candidates).alias("term", "approx_n"), "n_class_tokens")
        .filter(col("approx_n") * inverse_support >= col("n_class_tokens"))
    )
