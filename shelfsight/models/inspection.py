"""Diagnostic reports on the classifiers' learned features and vocabulary coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    ln,
    struct,
    when,
)

from shelfsight.functions.numbers import rounded_sort_key, total
from shelfsight.functions.text import TFIDF_TOKENIZER, Tokenizer
from shelfsight.models.count_model import CountModel
from shelfsight.models.tfidf_model import MIN_DF, inverse_document_frequency
from shelfsight.operators.joins import dictionary_join
from shelfsight.operators.ranking import top_k_per_group
from shelfsight.operators.tokens import bucket_frequencies, term_frequencies
from shelfsight.sources.corpus import CLASSES, NEGATIVE, POSITIVE
from shelfsight.sources.scratch import materialize

FEATURE_SIZES = (1 << 14, 1 << 16, 1 << 18, 1 << 20, 1 << 22)


def _join_document_terms(
    documents: DataFrame, tokenizer: Tokenizer, terms: DataFrame
) -> DataFrame:
    """Compute each document's term frequencies ``tf`` and left join them to ``terms``."""
    return dictionary_join(term_frequencies(documents, tokenizer), terms, "term")


def term_contributions(model: CountModel, documents: DataFrame) -> DataFrame:
    """Return each distinct term's contribution to a document's score per ``candidate`` class."""
    per_class = (
        struct(
            lit(float(label)).alias("candidate"),
            "term",
            "tf",
            (model.count(label) > 0).alias("seen"),
            model.likelihood(label).alias("prob"),
        )
        for label in CLASSES
    )
    return (
        _join_document_terms(
            documents.select("doc_id", "text"), model.tokenizer, model.vocabulary()
        )
        .select("doc_id", inline(array(*per_class)))
        .withColumn("loglik", col("tf") * ln("prob"))
    )


def indicative_terms(model: CountModel, k: int = 50) -> DataFrame:
    """Return the top ``k`` terms per class by likelihood ratio against the other class."""
    per_class = (
        struct(
            lit(float(label)).alias("label"),
            "term",
            model.count(label).alias("n_own"),
            model.count(other_label).alias("n_other"),
            (model.likelihood(label) / model.likelihood(other_label)).alias(
                "likelihood_ratio"
            ),
        )
        for label, other_label in ((NEGATIVE, POSITIVE), (POSITIVE, NEGATIVE))
    )
    terms = (
        model.vocabulary().select(inline(array(*per_class))).filter(col("n_own") > 0)
    )
    # Sorts in the same order as the likelihood ratio, but a single division preserves exact ties.
    odds = (col("n_own") + model.smoothing) / (col("n_other") + model.smoothing)
    return top_k_per_group(terms, "label", [odds.desc(), "term"], k)


def vocabulary_coverage(model: CountModel, documents: DataFrame) -> DataFrame:
    """Count tokens, terms and documents by true label and class vocabulary membership."""
    in_negative, in_positive = (
        model.count(label) > 0 for label in (NEGATIVE, POSITIVE)
    )
    status = (
        when(~model.tokenizer.keeps("term"), "other_length")
        .when(in_positive & in_negative, "both")
        .when(in_positive, "positive_only")
        .when(in_negative, "negative_only")
        .otherwise("unseen")
    )
    return (
        _join_document_terms(
            documents, model.tokenizer.any_length(), model.vocabulary()
        )
        .withColumn("status", status)
        .groupBy("label", "status")
        .agg(
            F.sum("tf").alias("n_tokens"),
            count_distinct("term").alias("n_terms"),
            count_distinct("doc_id").alias("n_docs"),
        )
    )


def hash_collisions(
    documents: DataFrame,
    sizes: Sequence[int] = FEATURE_SIZES,
    tokenizer: Tokenizer = TFIDF_TOKENIZER,
) -> DataFrame:
    """Count the terms and tokens affected by hash collisions for each number of buckets."""
    max_size = max(sizes)
    if any(max_size % size for size in sizes):
        raise ValueError(
            "every size must divide the largest, so that one hash serves them all"
        )
    term_counts = (
        documents.select(explode(tokenizer.tokens("text")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n"))
    )
    bucket_counts = (
        bucket_frequencies(
            term_counts.select("n", array("term").alias("tokens")), max_size
        )
        .withColumn("size", explode(lit(list(sizes))))
        .groupBy("size", col("bucket") % col("size"))
        .agg(count("*").alias("terms"), F.sum("n").alias("tokens"))
    )

    def build_collision_metrics(size: int) -> Column:
        matches_size = col("size") == size
        has_collision = matches_size & (col("terms") > 1)
        return struct(
            lit(size).alias("n_buckets"),
            total("terms", matches_size).alias("n_terms"),
            count_if(matches_size).alias("n_used"),
            total("terms", has_collision).alias("n_colliding_terms"),
            total("tokens", has_collision).alias("n_colliding_tokens"),
        )

    return bucket_counts.agg(inline(array(*map(build_collision_metrics, sizes))))


def keywords(
    documents: DataFrame,
    training_documents: DataFrame,
    k: int = 5,
    min_df: int = MIN_DF,
    tokenizer: Tokenizer = TFIDF_TOKENIZER,
) -> DataFrame:
    """Return each document's top ``k`` terms by TF-IDF, with IDF from the training documents."""
    idf = inverse_document_frequency(count("*"), training_documents.count(), min_df)
    idf_table = materialize(
        term_frequencies(training_documents.select("text"), tokenizer)
        .groupBy("term")
        .agg(idf.alias("idf"))
        .filter(col("idf") > 0)
    )
    term_weights = (
        _join_document_terms(documents.select("doc_id", "text"), tokenizer, idf_table)
        .filter(col("idf").isNotNull())
        .select("doc_id", "term", (col("tf") * col("idf")).alias("weight"))
    )
    return top_k_per_group(
        term_weights, "doc_id", [rounded_sort_key("weight", 9).desc(), "term"], k
    )
