"""Measure vocabulary drift between new reviews and a classifier's training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log2,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from shelfsight.functions.numbers import rounded_sort_key, total
from shelfsight.functions.text import TFIDF_TOKENIZER, Tokenizer
from shelfsight.models.count_model import DOC_COUNT_TERM, explode_terms
from shelfsight.operators.joins import lookup_join
from shelfsight.sources.scratch import materialize


def weekly_drift(
    reviews: DataFrame, training: DataFrame, tokenizer: Tokenizer = TFIDF_TOKENIZER
) -> DataFrame:
    """Compare each week's term distribution with that of the training texts.

    Weeks are derived from ``posted_at`` and start on Monday. ``n_unseen`` counts out-of-vocabulary
    tokens. ``divergence`` is the Jensen-Shannon divergence in bits, from 0 for identical
    distributions to 1 for disjoint vocabularies. ``rising_term`` is the term whose relative
    frequency increased most. The last two are null if the week or the training set has no tokens.
    """
    terms = training.select(explode(tokenizer.tokens("text")).alias("term"))
    train_counts = materialize(terms.groupBy("term").agg(count("*").alias("n_trained")))
    n_train_tokens = train_counts.agg(total("n_trained")).first()[0]

    week = trunc(to_date("posted_at"), "week").alias("week_start")
    # Wrap the week in a struct to make the join key null-safe.
    tokens = reviews.select(struct(week).alias("week"), explode_terms(tokenizer))
    counts = materialize(tokens.groupBy("week", "term").count())
    is_term = col("term") != DOC_COUNT_TERM
    week_totals = materialize(
        counts.groupBy("week").agg(total("count", is_term).alias("n_tokens"))
    )

    p = try_divide("count", "n_tokens")
    q = try_divide(zeroifnull("n_trained"), lit(n_train_tokens))

    def kl_contribution(prob: Column) -> Column:
        return when(prob > 0, prob * log2(2 * prob / (p + q))).otherwise(0.0)

    # Terms absent from a week contribute only their training probability, so they need no rows.
    absent_mass = try_divide(n_train_tokens - total("n_trained"), lit(n_train_tokens))
    divergence = (
        total(kl_contribution(p) + kl_contribution(q), is_term) + absent_mass
    ) / 2
    rising_term = F.min(when(is_term, struct(-rounded_sort_key(p - q, 12), "term")))[
        "term"
    ]
    is_comparable = (col("n_tokens") > 0) & lit(n_train_tokens > 0)
    return (
        lookup_join(counts, week_totals, "week")
        .join(train_counts, "term", "left")
        .groupBy("week.week_start", "n_tokens")
        .agg(
            total("count", ~is_term).alias("n_reviews"),
            total("count", is_term & col("n_trained").isNull()).alias("n_unseen"),
            when(is_comparable, divergence).alias("divergence"),
            when(is_comparable, rising_term).alias("rising_term"),
        )
        .select(
            "week_start",
            "n_reviews",
            "n_tokens",
            "n_unseen",
            "divergence",
            "rising_term",
        )
    )
