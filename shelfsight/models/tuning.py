"""Cross-validation, hyperparameter sweeps and self-training.

Naive Bayes depends only on counts, so the models for all folds or parameter settings are derived
from one counts table and scored together. This avoids tokenizing or hashing the raw text again.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    struct,
)

from shelfsight.concurrency import run_concurrently
from shelfsight.functions.text import (
    ALL_WORDS_TOKENIZER,
    COUNT_TOKENIZER,
    LENGTH_RULES,
    TFIDF_TOKENIZER,
    Tokenizer,
)
from shelfsight.models import count_model, tfidf_model
from shelfsight.models.count_model import ClassTotals, CountModel
from shelfsight.models.evaluation import accuracy, accuracy_metrics, is_correct
from shelfsight.models.tfidf_model import TfidfModel, TfidfWeights
from shelfsight.operators.tokens import rebucket_bag, hash_tokens, token_lists
from shelfsight.sources.corpus import CLASSES, POSITIVE, filter_labeled
from shelfsight.sources.scratch import materialize


def _materialize_filtered_text(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Remove the tokens the model ignores and materialize the text so it is cheap to reread."""
    text = array_join(tokenizer.tokens("text"), " ").alias("text")
    return materialize(documents.select("doc_id", "label", text))


def cross_validate(
    documents: DataFrame, n_folds: int = 5, tokenizer: Tokenizer = COUNT_TOKENIZER
) -> DataFrame:
    """Run k-fold cross-validation on the count classifier and return the accuracy per fold.

    Each labelled document is assigned to fold ``doc_id`` modulo ``n_folds``.
    """
    fold = pmod("doc_id", lit(n_folds)).cast("int").alias("fold")
    docs_with_fold = _materialize_filtered_text(
        filter_labeled(documents), tokenizer
    ).select("*", fold)
    count_cols = [
        [f"n_{label}_without_{i}" for label in CLASSES] for i in range(n_folds)
    ]
    training_count_exprs = (
        count_if((col("label") == label) & (col("fold") != i)).alias(
            count_cols[i][label]
        )
        for i, label in product(range(n_folds), CLASSES)
    )
    counts = materialize(
        docs_with_fold.select("fold", "label", count_model.explode_terms(tokenizer))
        .groupBy("term")
        .agg(*training_count_exprs)
    )
    totals = counts.agg(
        *(count_model.class_totals(tokenizer, cols) for cols in count_cols)
    ).first()
    models = [
        CountModel(
            counts, [ClassTotals(*row) for row in rows], tokenizer, count_columns=cols
        )
        for cols, rows in zip(count_cols, totals)
    ]
    return accuracy(
        count_model.predict_with_each(models, docs_with_fold, chosen="fold"), "fold"
    )


def sweep_count_model(
    training: DataFrame,
    test: DataFrame,
    length_rules: Sequence[str] = tuple(LENGTH_RULES),
    smoothings: Sequence[float] = (0.25, 1.0, 4.0),
) -> DataFrame:
    """Return the count classifier's test accuracy for each length rule and smoothing value."""
    counts = materialize(count_model.count_terms(training, ALL_WORDS_TOKENIZER))
    total_exprs = (
        count_model.class_totals(LENGTH_RULES[rule]).alias(rule)
        for rule in length_rules
    )
    totals = counts.agg(*total_exprs).first()
    grid = list(product(length_rules, map(float, smoothings)))
    models = [
        CountModel(
            counts,
            [ClassTotals(*row) for row in totals[rule]],
            LENGTH_RULES[rule],
            alpha,
        )
        for rule, alpha in grid
    ]
    return _accuracy_per_variant(
        count_model.predict_with_each(models, test),
        [{"length_rule": rule, "smoothing": alpha} for rule, alpha in grid],
    )


def sweep_tfidf_model(
    training: DataFrame,
    test: DataFrame,
    sizes: Sequence[int] = (1 << 12, 1 << 16, 1 << 20),
    min_dfs: Sequence[int] = (1, 2, 5),
) -> DataFrame:
    """Return the TF-IDF classifier's test accuracy for each bucket count and ``min_df``."""
    if any(max(sizes) % size for size in sizes):
        raise ValueError(
            "every size must divide the largest, so that one hash serves them all"
        )
    training, test = (
        materialize(hash_tokens(token_lists(documents, TFIDF_TOKENIZER), max(sizes)))
        for documents in (filter_labeled(training).select("label", "text"), test)
    )
    n_docs = tfidf_model.count_documents_by_class(training)

    def evaluate_size(n_buckets: int) -> DataFrame:
        bag = rebucket_bag("bag", n_buckets) if n_buckets < max(sizes) else col("bag")
        bucket_counts = tfidf_model.count_buckets(training.withColumn("bag", bag))
        weights = TfidfWeights(bucket_counts, n_docs, n_buckets)
        models = [
            TfidfModel.from_weights(replace(weights, min_df=min_df))
            for min_df in min_dfs
        ]
        return _accuracy_per_variant(
            tfidf_model.predict_variants(
                models, test.withColumn("text", bag).drop("bag")
            ),
            [{"n_buckets": n_buckets, "min_df": min_df} for min_df in min_dfs],
        )

    results = run_concurrently(
        training.sparkSession, *(partial(evaluate_size, size) for size in sizes)
    )
    return reduce(DataFrame.unionByName, results)


def _accuracy_per_variant(
    predictions: DataFrame, param_grid: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Return one row of parameters and accuracy metrics per variant, even for empty input."""

    def build_metrics(index: int, params: Mapping[str, object]) -> Column:
        param_cols = (lit(value).alias(name) for name, value in params.items())
        return struct(*param_cols, *accuracy_metrics(col("variant") == index))

    metric_structs = (
        build_metrics(index, params) for index, params in enumerate(param_grid)
    )
    return predictions.agg(inline(array(*metric_structs)))


def self_train(
    training: DataFrame, unlabeled: DataFrame, test: DataFrame, iterations: int = 3
) -> DataFrame:
    """Iteratively retrain the count classifier on its own pseudo-labels.

    Model 0 is fitted on the training set only. Each later model also uses the unlabelled documents
    (``doc_id``, ``text``), pseudo-labelled by the previous model. Returns one row per model with
    the number of unlabelled documents predicted positive and of correct test predictions.
    """
    combined = filter_labeled(test).unionByName(
        unlabeled.select("doc_id", "text"), allowMissingColumns=True
    )
    documents = _materialize_filtered_text(combined, COUNT_TOKENIZER)
    is_unlabeled = col("label").isNull()
    unlabeled = documents.filter(is_unlabeled).drop("label")
    model = base_model = CountModel.fit(training)
    reports = []
    for iteration in range(iterations + 1):
        predictions = materialize(
            model.predict(documents).select("doc_id", "label", "prediction")
        )
        report = predictions.agg(
            lit(iteration).alias("iteration"),
            count_if(is_unlabeled & (col("prediction") == POSITIVE)).alias(
                "n_feed_positive"
            ),
            count("label").alias("n_docs"),
            count_if(is_correct()).alias("n_correct"),
        )
        reports.append(report)
        if iteration < iterations:
            pseudo_labels = predictions.filter(is_unlabeled).withColumn(
                "label", col("prediction")
            )
            new_counts = count_model.count_terms(
                unlabeled.join(pseudo_labels, "doc_id")
            )
            counts = count_model.add_counts(base_model.counts.unionByName(new_counts))
            model = CountModel.from_counts(materialize(counts))
    return reduce(DataFrame.unionByName, reports)
