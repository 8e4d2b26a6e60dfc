"""A logistic regression on TF-IDF vectors, used as a challenger model to Naive Bayes."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfsight.functions.text import TFIDF_TOKENIZER
from shelfsight.models.tfidf_model import (
    MIN_DF,
    count_documents_by_class,
    require_both_classes,
)
from shelfsight.operators.tokens import get_passthrough_columns, token_lists
from shelfsight.sources.corpus import POSITIVE, filter_labeled
from shelfsight.sources.scratch import materialize

_UNLIMITED_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class LinearModel:
    """A trained linear classifier: Spark ML stages from ``tokens`` to ``probability``."""

    stages: PipelineModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_buckets: int = 1 << 17,
        l2_penalty: float = 0.5,
        tolerance: float = 1e-5,
    ) -> "LinearModel":
        """Train on the documents whose ``label`` is 0 or 1, reading their ``text`` once.

        Vectors are normalized to unit length so that long reviews do not dominate. Features are not
        standardized, as that would cancel the IDF weighting. ``l2_penalty`` is relative to the
        summed loss, so regularization weakens as the corpus grows. Training runs until the loss or
        its gradient converges within ``tolerance``.
        """
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="counts", numFeatures=n_buckets
        )
        tokenized = token_lists(filter_labeled(documents), TFIDF_TOKENIZER)
        counts = materialize(hashing_tf.transform(tokenized).select("label", "counts"))
        n_docs = count_documents_by_class(counts)
        require_both_classes(n_docs)
        stages = [
            IDF(inputCol="counts", outputCol="weights", minDocFreq=MIN_DF),
            Normalizer(inputCol="weights", outputCol="features"),
            LogisticRegression(
                regParam=l2_penalty / sum(n_docs),
                standardization=False,
                tol=tolerance,
                maxIter=_UNLIMITED_ITERATIONS,
            ),
        ]
        return cls(
            PipelineModel([hashing_tf, *Pipeline(stages=stages).fit(counts).stages])
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``prob_positive`` and ``prediction`` (1 if above 0.5, else 0)."""
        probability = vector_to_array(col("probability"))[POSITIVE]
        return (
            self.stages.transform(token_lists(documents, TFIDF_TOKENIZER))
            .select(
                *get_passthrough_columns(documents), probability.alias("prob_positive")
            )
            .withColumn("prediction", (col("prob_positive") > 0.5).cast("double"))
        )
