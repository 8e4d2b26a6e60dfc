"""The TF-IDF classifier: multinomial Naive Bayes over hashed, IDF-weighted term counts.

Scores match those of a Spark ML pipeline of ``HashingTF``, ``IDF`` and ``NaiveBayes``. That
pipeline reads the corpus twice and merges a dense vector from every task into one task per class.
Because a bucket's IDF is the same in all documents, this implementation derives both the weights
and the classifier from a single aggregation of integer counts by bucket.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    ln,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from shelfsight.functions.numbers import total
from shelfsight.functions.text import TFIDF_TOKENIZER, Tokenizer
from shelfsight.models.files import load_model, save_model
from shelfsight.models.scoring import ClassScore, UntrainableError, classify
from shelfsight.operators.joins import dictionary_join
from shelfsight.operators.tokens import (
    get_passthrough_columns,
    bucket_frequencies,
    hash_tokens,
    token_lists,
    explode_bags,
)
from shelfsight.sources.corpus import CLASSES, filter_labeled
from shelfsight.sources.scratch import materialize

N_BUCKETS = 1 << 20
MIN_DF = 2


def inverse_document_frequency(doc_freq: Column, n_docs: int, min_df: int) -> Column:
    """Return ``ln((n_docs + 1) / (doc_freq + 1))``, or 0 if ``doc_freq`` is below ``min_df``."""
    return when(doc_freq >= min_df, ln((n_docs + 1) / (doc_freq + 1))).otherwise(0.0)


def count_documents_by_class(documents: DataFrame) -> list[int]:
    """Return the number of documents in each class."""
    return list(documents.agg(*(count_if(col("label") == c) for c in CLASSES)).first())


def require_both_classes(n_docs: Sequence[int]) -> None:
    """Refuse to go on if a class has no training documents."""
    for label in CLASSES:
        if n_docs[label] == 0:
            raise UntrainableError(f"class {label} has no training documents")


def count_buckets(bags: DataFrame) -> DataFrame:
    """Aggregate documents' ``label`` and ``bag`` into materialized :attr:`TfidfWeights.buckets`."""
    per_class = (total("tf", col("label") == c).alias(f"tf_{c}") for c in CLASSES)
    entries = explode_bags(bags)
    return materialize(
        entries.groupBy("bucket").agg(count("*").alias("df"), *per_class)
    )


@dataclass(frozen=True)
class TfidfWeights:
    """Frequency statistics for each hash bucket that occurs in the training documents.

    ``buckets`` has the ``bucket``, its document frequency ``df``, and its token counts ``tf_0``
    and ``tf_1`` in the two classes. ``n_docs`` holds the class sizes.
    """

    buckets: DataFrame
    n_docs: Sequence[int]
    n_buckets: int = N_BUCKETS
    min_df: int = MIN_DF
    tokenizer: Tokenizer = TFIDF_TOKENIZER

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_buckets: int = N_BUCKETS,
        min_df: int = MIN_DF,
        tokenizer: Tokenizer = TFIDF_TOKENIZER,
    ) -> "TfidfWeights":
        """Fit on the documents whose ``label`` is 0 or 1, reading their ``text`` once."""
        documents = filter_labeled(documents).select("label", "text")
        buckets = count_buckets(
            hash_tokens(token_lists(documents, tokenizer), n_buckets)
        )
        return cls(
            buckets, count_documents_by_class(documents), n_buckets, min_df, tokenizer
        )

    def idf(self, doc_freq: Column | None = None) -> Column:
        """Return the IDF for a bucket's document frequency (by default the ``df`` column)."""
        doc_freq = col("df") if doc_freq is None else doc_freq
        return inverse_document_frequency(doc_freq, sum(self.n_docs), self.min_df)

    def idf_table(self) -> DataFrame:
        """Return ``bucket``, ``df`` and ``idf`` for every bucket seen in training."""
        return self.buckets.select("bucket", "df", self.idf().alias("idf"))

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with one row per ``bucket`` and its ``weight``, keeping zero weights."""
        hashed = bucket_frequencies(
            token_lists(documents, self.tokenizer), self.n_buckets
        )
        with_idf = dictionary_join(hashed, self.idf_table().drop("df"), "bucket")
        weight = col("tf") * coalesce("idf", self.idf(lit(0)))
        return with_idf.select(
            *get_passthrough_columns(documents), "bucket", weight.alias("weight")
        )


@dataclass(frozen=True)
class TfidfModel:
    """A trained TF-IDF classifier. ``class_weights`` holds each class's total TF-IDF weight."""

    weights: TfidfWeights
    class_weights: Sequence[float]

    @classmethod
    def fit(
        cls, documents: DataFrame, n_buckets: int = N_BUCKETS, min_df: int = MIN_DF
    ) -> "TfidfModel":
        """Train on the documents whose ``label`` is 0 or 1."""
        return cls.from_weights(TfidfWeights.fit(documents, n_buckets, min_df))

    @classmethod
    def from_weights(cls, weights: TfidfWeights) -> "TfidfModel":
        """Build a classifier from fitted weights."""
        class_totals = (total(_class_weight_sum(weights, label)) for label in CLASSES)
        return cls(weights, list(weights.buckets.agg(*class_totals).first()))

    def save(self, path: str) -> None:
        """Save the bucket weights and the classifier settings together at ``path``."""
        settings = {
            "kind": "tfidf",
            "n_docs": self.weights.n_docs,
            "n_buckets": self.weights.n_buckets,
            "min_df": self.weights.min_df,
            "tokenizer": asdict(self.weights.tokenizer),
            "class_weights": self.class_weights,
        }
        save_model(self.weights.buckets, settings, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TfidfModel":
        """Load the latest model saved at ``path``."""
        buckets, settings = load_model(spark, path, "tfidf")
        tokenizer = Tokenizer(**settings["tokenizer"])
        weights = TfidfWeights(
            buckets,
            settings["n_docs"],
            settings["n_buckets"],
            settings["min_df"],
            tokenizer,
        )
        return cls(weights, settings["class_weights"])

    def require_documents(self) -> "TfidfModel":
        """Return this model, or raise :class:`UntrainableError` if a class had no documents."""
        require_both_classes(self.weights.n_docs)
        return self

    def log_prior(self, label: int) -> float:
        """Return the log of the class's smoothed share of the training documents."""
        n_docs = self.weights.n_docs
        return math.log((n_docs[label] + 1) / (sum(n_docs) + len(CLASSES)))

    def _theta(self, label: int, weight_sum: Column) -> Column:
        return ln(
            (weight_sum + 1) / (self.class_weights[label] + self.weights.n_buckets)
        )

    def parameter_table(self) -> DataFrame:
        """Return ``weight_sum`` and log-likelihood ``theta`` by class for buckets meeting ``min_df``."""
        per_class = (
            struct(
                lit(float(label)).alias("label"),
                "bucket",
                _class_weight_sum(self.weights, label).alias("weight_sum"),
                self._theta(label, _class_weight_sum(self.weights, label)).alias(
                    "theta"
                ),
                lit(self.log_prior(label)).alias("log_prior"),
            )
            for label in CLASSES
        )
        frequent_buckets = self.weights.buckets.filter(col("df") >= self.weights.min_df)
        return frequent_buckets.select(inline(array(*per_class)))

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``score_0``, ``score_1`` and ``prediction``."""
        return predict_variants([self], documents).drop("variant")

    def class_score(self, label: int) -> ClassScore:
        """Build the :class:`ClassScore` that :meth:`predict` uses for one class."""
        return ClassScore(
            self.log_prior(label),
            known=self.weights.idf()
            * self._theta(label, _class_weight_sum(self.weights, label)),
            unknown=self.weights.idf(lit(0)) * self._theta(label, lit(0.0)),
        )


def _class_weight_sum(weights: TfidfWeights, label: int) -> Column:
    return col(f"tf_{label}") * weights.idf()


def predict_variants(models: Sequence[TfidfModel], documents: DataFrame) -> DataFrame:
    """Score documents in a single pass with models that differ only in ``min_df``.

    ``variant`` is the model's index. ``text`` may also be a pre-hashed bag of the models' buckets.
    """
    weights = models[0].weights
    variants = [[model.class_score(label) for label in CLASSES] for model in models]
    zero_skipped_entry = array(struct(lit(None).alias("bucket"), lit(0).alias("tf")))

    def extract_features(texts: DataFrame) -> DataFrame:
        if isinstance(texts.schema["text"].dataType, ArrayType):
            bags = texts.withColumnRenamed("text", "bag")
        else:
            bags = hash_tokens(token_lists(texts, weights.tokenizer), weights.n_buckets)
        return bags.select(
            *get_passthrough_columns(texts), inline(concat("bag", zero_skipped_entry))
        )

    return classify(documents, extract_features, weights.buckets, "bucket", variants)
