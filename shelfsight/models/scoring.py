"""Document scoring for binary Naive Bayes models stored as tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfsight.operators.joins import dictionary_join
from shelfsight.operators.tokens import get_passthrough_columns
from shelfsight.sources.corpus import CLASSES

# Relative tolerance for ties. Smaller differences come from floating-point summation order.
_TIE_TOLERANCE = 1e-13


class UntrainableError(ValueError):
    """Raised when one of the classes has no usable training data."""


@dataclass(frozen=True)
class ClassScore:
    """A class's score: ``prior``, plus a contribution for each occurrence of a feature.

    Features in the model's table contribute ``known``, an expression over that table. All other
    features contribute ``unknown``. ``skipped`` is added for each token that yields no feature.
    """

    prior: float
    known: Column
    unknown: Column
    skipped: float = 0.0


def classify(
    documents: DataFrame,
    extract_features: Callable[[DataFrame], DataFrame],
    model_table: DataFrame,
    feature_col: str,
    variants: Sequence[Sequence[ClassScore]],
    variant_col: str | None = None,
) -> DataFrame:
    """Score documents under one or more variants of a model in a single pass.

    ``extract_features`` replaces a document's ``text`` with rows of ``feature_col`` and its count
    ``tf``, plus one row with a null feature that counts the skipped tokens. The result replaces
    ``text`` with the ``variant`` index, ``score_0``, ``score_1`` and ``prediction`` (the class with
    the higher score, or 0 on a tie). If ``variant_col`` is given, each document is scored only
    under the variant in that column.

    Every document gets its own output rows, even if its other columns duplicate another document's.
    """
    passthrough_cols = get_passthrough_columns(documents)
    variant_indices = range(len(variants))
    known_cols = (
        variants[i][c].known.alias(f"_known_{i}_{c}")
        for i in variant_indices
        for c in CLASSES
    )
    n_copies = count_if(col(feature_col).isNull())

    def get_contribution(index: int, label: int) -> Column:
        score = variants[index][label]
        base_score = score.prior + col("tf") * score.skipped
        feature_score = col("tf") * coalesce(f"_known_{index}_{label}", score.unknown)
        return when(col(feature_col).isNull(), base_score).otherwise(feature_score)

    def get_selected_contribution(label: int) -> Column:
        return coalesce(
            *(
                when(col(variant_col) == i, get_contribution(i, label))
                for i in variant_indices
            )
        )

    def aggregate_scores(
        variant: Column, contribution_fn: Callable[[int], Column]
    ) -> Column:
        class_scores = (
            (F.sum(contribution_fn(label)) / n_copies).alias(f"score_{label}")
            for label in CLASSES
        )
        return struct(variant.alias("variant"), *class_scores)

    if variant_col:
        results = [aggregate_scores(col(variant_col), get_selected_contribution)]
    else:
        results = [
            aggregate_scores(lit(index), partial(get_contribution, index))
            for index in variant_indices
        ]
    features = extract_features(documents.withColumn("_content", xxhash64("text")))
    is_positive = margin() > F.abs("score_0") * _TIE_TOLERANCE
    return (
        dictionary_join(
            features, model_table.select(feature_col, *known_cols), feature_col
        )
        .groupBy(*passthrough_cols, "_content")
        .agg(array(*results).alias("_results"), n_copies.cast("int").alias("_n_copies"))
        .withColumn("_copy", explode(array_repeat(lit(True), col("_n_copies"))))
        .select(*passthrough_cols, inline("_results"))
        .withColumn("prediction", is_positive.cast("double"))
    )


def margin() -> Column:
    """Return a scored document's positive class score minus its negative class score."""
    return col("score_1") - col("score_0")
