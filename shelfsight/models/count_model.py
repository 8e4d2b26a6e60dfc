"""The count classifier: multinomial Naive Bayes over word counts.

A term's likelihood is ``(n + a) / (N + a * (V + 1))``, where ``n`` is its count in a class, ``N``
the class's token count, ``V`` its vocabulary size and ``a`` the smoothing parameter. Each class is
smoothed over its own vocabulary plus one out-of-vocabulary bucket, which Spark ML's ``NaiveBayes``
does not support.

All learned state is in one counts table (:data:`COUNTS_SCHEMA`). Counts are additive across
corpora, so a model can be updated incrementally or cross-validated without rereading any text.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    ln,
    size,
    struct,
    when,
)

from shelfsight.functions.numbers import sum_columns, total
from shelfsight.functions.text import (
    COUNT_TOKENIZER,
    Tokenizer,
    bag_of_words,
    evaluate_once,
)
from shelfsight.models.files import load_model, save_model
from shelfsight.models.scoring import ClassScore, UntrainableError, classify
from shelfsight.operators.tokens import get_passthrough_columns
from shelfsight.sources.corpus import CLASSES, filter_labeled
from shelfsight.sources.scratch import materialize

COUNTS_SCHEMA = "term STRING, n_0 BIGINT, n_1 BIGINT"
COUNT_COLUMNS = ("n_0", "n_1")

# Sentinel term emitted once per document. Tokens are never empty, so it cannot collide with one.
# Its row in the counts table holds the number of documents per class.
DOC_COUNT_TERM = ""


def explode_terms(tokenizer: Tokenizer) -> Column:
    """Explode ``text`` into one ``term`` row per token, plus one for :data:`DOC_COUNT_TERM`."""
    return explode(array_append(tokenizer.tokens("text"), DOC_COUNT_TERM)).alias("term")


def count_terms(
    documents: DataFrame, tokenizer: Tokenizer = COUNT_TOKENIZER
) -> DataFrame:
    """Build the counts table from documents with ``label`` and ``text``."""
    per_class = (count_if(col("label") == c).alias(COUNT_COLUMNS[c]) for c in CLASSES)
    terms = filter_labeled(documents).select("label", explode_terms(tokenizer))
    return terms.groupBy("term").agg(*per_class)


def add_counts(counts: DataFrame) -> DataFrame:
    """Merge a union of counts tables by summing the counts for each term."""
    return counts.groupBy("term").agg(*sum_columns(*counts.drop("term").columns))


@dataclass(frozen=True)
class ClassTotals:
    """The size of one class's training data."""

    n_docs: int
    n_tokens: int
    vocab_size: int


def class_totals(
    tokenizer: Tokenizer, columns: Sequence[str] = COUNT_COLUMNS
) -> Column:
    """Aggregate a counts table into :class:`ClassTotals` per class, filtering by token length."""
    is_valid_term = tokenizer.keeps("term")
    per_class = (
        struct(
            total(name, col("term") == DOC_COUNT_TERM),
            total(name, is_valid_term),
            count_if(is_valid_term & (col(name) > 0)),
        )
        for name in columns
    )
    return array(*per_class)


@dataclass(frozen=True)
class CountModel:
    """A trained count classifier. The vocabulary is kept as a DataFrame regardless of its size."""

    counts: DataFrame
    classes: Sequence[ClassTotals]
    tokenizer: Tokenizer = COUNT_TOKENIZER
    smoothing: float = 1.0
    count_columns: Sequence[str] = COUNT_COLUMNS

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        tokenizer: Tokenizer = COUNT_TOKENIZER,
        smoothing: float = 1.0,
    ) -> "CountModel":
        """Train on the documents whose ``label`` is 0 or 1, in a single pass over ``text``."""
        return cls.from_counts(
            materialize(count_terms(documents, tokenizer)), tokenizer, smoothing
        )

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        tokenizer: Tokenizer = COUNT_TOKENIZER,
        smoothing: float = 1.0,
    ) -> "CountModel":
        """Build a model from a materialized counts table."""
        totals = counts.agg(class_totals(tokenizer)).first()[0]
        return cls(counts, [ClassTotals(*row) for row in totals], tokenizer, smoothing)

    def save(self, location: str) -> None:
        """Publish the model along with the settings needed for inference."""
        settings = {
            "kind": "count",
            "classes": [asdict(totals) for totals in self.classes],
            "tokenizer": asdict(self.tokenizer),
            "smoothing": self.smoothing,
        }
        counts = (self.count(label).alias(COUNT_COLUMNS[label]) for label in CLASSES)
        save_model(self.counts.select("term", *counts), settings, location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "CountModel":
        """Load the latest model saved at ``location``."""
        counts, settings = load_model(spark, location, "count")
        classes = [ClassTotals(**totals) for totals in settings["classes"]]
        return cls(
            counts, classes, Tokenizer(**settings["tokenizer"]), settings["smoothing"]
        )

    def prior(self, label: int) -> float:
        """Return the fraction of training documents in the class."""
        return self.classes[label].n_docs / max(1, sum(c.n_docs for c in self.classes))

    def unseen_likelihood(self, label: int) -> float:
        """Return the likelihood of a term outside the class's vocabulary."""
        return self.smoothing / self._denominator(label)

    def count(self, label: int) -> Column:
        """Return a term's count in a class, over the counts table or an outer join to it."""
        return coalesce(self.count_columns[label], lit(0))

    def likelihood(self, label: int) -> Column:
        """Return a term's likelihood in a class, over the counts table or an outer join to it."""
        return (self.count(label) + self.smoothing) / self._denominator(label)

    def _denominator(self, label: int) -> float:
        totals = self.classes[label]
        return totals.n_tokens + self.smoothing * (totals.vocab_size + 1)

    def vocabulary(self) -> DataFrame:
        """Filter the counts table to the terms accepted by the tokenizer."""
        return self.counts.filter(self.tokenizer.keeps("term"))

    def class_table(self) -> DataFrame:
        """Return size, prior and unseen-term likelihood for each class with training documents."""
        per_class = (
            struct(
                lit(float(label)).alias("label"),
                self.count(label).alias("n_docs"),
                lit(self.prior(label)).alias("prior"),
                lit(self.classes[label].n_tokens).cast("long").alias("n_tokens"),
                lit(self.classes[label].vocab_size).cast("long").alias("vocab_size"),
                lit(self.unseen_likelihood(label)).alias("unseen_prob"),
            )
            for label in CLASSES
        )
        doc_counts = self.counts.filter(col("term") == DOC_COUNT_TERM)
        return doc_counts.select(inline(array(*per_class))).filter(col("n_docs") > 0)

    def term_table(self, **extra_columns: Sequence[Column]) -> DataFrame:
        """Return ``label``, ``term``, count ``n`` and likelihood ``prob`` per term seen in a class.

        Each extra column is given as one expression per class, evaluated over the counts table.
        """
        per_class = (
            struct(
                lit(float(label)).alias("label"),
                "term",
                self.count(label).alias("n"),
                self.likelihood(label).alias("prob"),
                *(
                    by_class[label].alias(name)
                    for name, by_class in extra_columns.items()
                ),
            )
            for label in CLASSES
        )
        return self.vocabulary().select(inline(array(*per_class))).filter(col("n") > 0)

    def require_tokens(self) -> "CountModel":
        """Raise if a class has no tokens, as it would give every term likelihood 1 and dominate."""
        for label in CLASSES:
            if self.classes[label].n_tokens == 0:
                raise UntrainableError(
                    f"class {label} has no training tokens in its "
                    f"{self.classes[label].n_docs} documents, so it cannot be scored"
                )
        return self

    def predict(self, documents: DataFrame, compat: bool = False) -> DataFrame:
        """Replace ``text`` with ``score_0``, ``score_1`` and ``prediction``.

        Each score is the log prior plus the log-likelihoods of tokens that pass the length filter.
        ``compat`` reproduces legacy scores instead: the raw prior is added rather than its log, and
        tokens that fail the length filter are treated as unseen.
        """
        return predict_with_each([self], documents, compat).drop("variant")

    def class_score(self, label: int, compat: bool = False) -> ClassScore:
        """Build the scoring rule that :meth:`predict` uses for one class."""
        log_prob = ln(self.likelihood(label))
        log_oov = math.log(self.unseen_likelihood(label))
        is_valid = self.tokenizer.keeps("term")
        if compat:
            return ClassScore(
                self.prior(label), when(is_valid, log_prob), lit(log_oov), log_oov
            )
        return ClassScore(
            math.log(self.prior(label)),
            when(is_valid, log_prob),
            when(is_valid, log_oov),
        )


def predict_with_each(
    models: Sequence[CountModel],
    documents: DataFrame,
    compat: bool = False,
    chosen: str | None = None,
) -> DataFrame:
    """Apply several models in one pass; ``variant`` is the index of the model.

    The models must share a counts table and split text the same way. They may differ in token
    length filter, smoothing and count columns. For ``chosen``, see
    :func:`shelfsight.models.scoring.classify`.
    """
    variants = [
        [model.require_tokens().class_score(label, compat) for label in CLASSES]
        for model in models
    ]
    tokenizer = models[0].tokenizer
    if any(model.tokenizer != tokenizer for model in models):
        tokenizer = tokenizer.any_length()

    def build_term_frequencies(tokens: Column) -> Column:
        def count_with_skipped(valid_tokens: Column) -> Column:
            n_skipped = (size(tokens) - size(valid_tokens)).cast("long")
            skipped = struct(
                lit(None).cast("string").alias("term"), n_skipped.alias("tf")
            )
            return concat(bag_of_words(valid_tokens), array(skipped))

        return evaluate_once(F.filter(tokens, tokenizer.keeps), count_with_skipped)

    def explode_documents(texts: DataFrame) -> DataFrame:
        entries = evaluate_once(
            tokenizer.any_length().tokens("text"), build_term_frequencies
        )
        return texts.select(*get_passthrough_columns(texts), inline(entries))

    return classify(
        documents, explode_documents, models[0].counts, "term", variants, chosen
    )
