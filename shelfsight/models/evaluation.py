"""Classifier evaluation metrics, computed from predictions that include the true ``label``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from shelfsight.functions.numbers import rounded_sort_key, total
from shelfsight.models.scoring import margin
from shelfsight.operators.ranking import running_totals, top
from shelfsight.sources.corpus import CLASSES, NEGATIVE, POSITIVE

# Margins that are equal to this many decimal places are treated as ties.
_MARGIN_DECIMALS = 6


def is_correct() -> Column:
    """Return whether the prediction equals the label."""
    return col("prediction") == col("label")


def accuracy_metrics(condition: Column | None = None) -> list[Column]:
    """Return aggregates for ``n_docs``, ``n_correct`` and ``accuracy`` (null with no documents)."""
    condition = lit(True) if condition is None else condition
    n_docs = count_if(condition)
    n_correct = count_if(condition & is_correct())
    return [
        n_docs.alias("n_docs"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n_docs).alias("accuracy"),
    ]


def accuracy(predictions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the fraction of correct predictions, overall or per group."""
    return predictions.groupBy(*group_cols).agg(*accuracy_metrics())


def _count_class_errors(label: int) -> Column:
    return count_if((col("label") == label) & ~is_correct())


def error_summary(predictions: DataFrame) -> DataFrame:
    """Return one row with the document count, per-class error counts and accuracy."""
    n_docs, _, accuracy_col = accuracy_metrics()
    return predictions.agg(
        n_docs,
        _count_class_errors(POSITIVE).alias("n_wrong_pos"),
        _count_class_errors(NEGATIVE).alias("n_wrong_neg"),
        accuracy_col,
    )


def class_report(predictions: DataFrame) -> DataFrame:
    """Compute errors, precision, recall and F1 per class. Division by zero yields null."""

    def build_metrics(label: int) -> Column:
        n_docs = count_if(col("label") == label)
        n_predicted = count_if(col("prediction") == label)
        true_positives = n_docs - _count_class_errors(label)
        return struct(
            lit(float(label)).alias("label"),
            n_docs.alias("n_docs"),
            _count_class_errors(label).alias("n_wrong"),
            n_predicted.alias("n_predicted"),
            try_divide(true_positives, n_predicted).alias("class_precision"),
            try_divide(true_positives, n_docs).alias("class_recall"),
            try_divide(2 * true_positives, n_docs + n_predicted).alias("f1"),
        )

    return predictions.agg(inline(array(*map(build_metrics, CLASSES))))


def roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute exact ROC AUC: the fraction of positive-negative pairs ranked correctly by margin.

    Ties count as half. To avoid a cross join, the positive count at each margin is multiplied by
    the running total of negatives below it.
    """
    counts = predictions.groupBy(
        rounded_sort_key(margin(), _MARGIN_DECIMALS).alias("level")
    ).agg(
        count_if(col("label") == POSITIVE).alias("pos"),
        count_if(col("label") == NEGATIVE).alias("neg"),
    )
    concordant_pairs = F.sum(col("pos") * (col("running_neg") - col("neg") / 2))
    return running_totals(counts, ["level"], "neg").agg(
        total("pos").alias("n_pos"),
        total("neg").alias("n_neg"),
        try_divide(concordant_pairs, total("pos").cast("double") * total("neg")).alias(
            "auc"
        ),
    )


def calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return document count, positive count and mean predicted probability per equal-width bin."""
    probability = 1 / (1 + exp(-margin()))
    bin_index = least(floor(probability * n_bins), lit(n_bins - 1)).cast("int")
    return predictions.groupBy(bin_index.alias("bin")).agg(
        count("*").alias("n_docs"),
        count_if(col("label") == POSITIVE).alias("n_positive"),
        avg(probability).alias("mean_prob"),
    )


def worst_errors(predictions: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` misclassified documents with the largest absolute margin."""
    errors = predictions.filter(~is_correct()).select(
        "doc_id", "label", F.abs(margin()).alias("margin")
    )
    return top(
        errors, [rounded_sort_key("margin", _MARGIN_DECIMALS).desc(), "doc_id"], k
    )


def agreement(**predictions: DataFrame) -> DataFrame:
    """Count documents by true label and each named classifier's ``NAME_prediction``."""
    joined, *others = (
        df.select("doc_id", "label", col("prediction").alias(f"{name}_prediction"))
        for name, df in predictions.items()
    )
    for other in others:
        joined = joined.join(other, ["doc_id", "label"])
    group_cols = [name for name in joined.columns if name != "doc_id"]
    return joined.groupBy(*group_cols).agg(count("*").alias("n_docs"))
