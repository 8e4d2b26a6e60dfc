"""Topic modelling with latent semantic analysis (LSA).

The top eigenvectors of the term co-occurrence matrix are computed by block iteration (Knyazev,
"Toward the optimal preconditioned eigensolver", SIAM J. Sci. Comput. 2001), with one corpus scan
per iteration, until convergence. A varimax rotation then concentrates each vector on a few terms so
that it can be interpreted as a topic (Rohe and Zeng, "Vintage factor analysis with varimax performs
statistical inference", JRSS B 2023).

The vocabulary is not pruned. Terms are hashed into a fixed number of buckets, so the size of
collected and broadcast data does not grow with the corpus or its vocabulary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    ln,
    sort_array,
    struct,
    unwrap_udt,
    when,
)

from shelfsight.functions.text import ALL_WORDS_TOKENIZER
from shelfsight.operators.ranking import top_k_per_group
from shelfsight.operators.tokens import bucket_frequencies
from shelfsight.sources.corpus import CLASSES
from shelfsight.sources.scratch import Workspace, materialize

# Iterating on extra eigenvectors makes the requested ones converge in fewer passes.
_OVERSAMPLING_DIMS = 8
_EPSILON = 1e-9


def discover_topics(
    documents: DataFrame,
    n_topics: int = 16,
    n_terms: int = 10,
    n_buckets: int = 1 << 16,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return one row per ``topic`` with its ``top_terms``, document counts and label statistics.

    ``lean`` is the topic's share of positive labels minus the corpus-wide share. Each document is
    assigned to its highest-scoring topic; documents with no tokens get a null topic. Training stops
    once the relative gain in explained co-occurrence is at most ``tolerance``.
    """
    label = when(col("label").isin(*CLASSES), col("label")).alias("label")
    tokens = array_distinct(ALL_WORDS_TOKENIZER.tokens("text")).alias("tokens")
    with Workspace(documents.sparkSession) as workspace:
        tokenized = workspace.store(documents.select(label, tokens))
        n_docs, overall_share = tokenized.agg(count("*"), avg("label")).first()
        vectors = workspace.store(_build_unit_vectors(tokenized, n_buckets, n_docs))
        loadings = _varimax(
            _compute_top_eigenvectors(vectors, n_buckets, n_topics, tolerance)
        )
        assigned = materialize(_assign_topics(vectors, loadings))
    topic_stats = assigned.groupBy("topic").agg(
        count("*").alias("n_docs"),
        count("label").alias("n_labeled"),
        avg("label").alias("positive_share"),
        (avg("label") - lit(overall_share)).alias("lean"),
    )
    return _top_terms(assigned, n_terms).join(topic_stats, "topic", "right")


def _build_unit_vectors(tokenized: DataFrame, n_buckets: int, n_docs: int) -> DataFrame:
    """Add each document's L2-normalized IDF vector as sparse ``indices`` and ``values`` columns."""
    doc_freqs = (
        bucket_frequencies(tokenized, n_buckets).groupBy("bucket").count().toArrow()
    )
    idf = np.zeros(n_buckets)
    idf[doc_freqs["bucket"].to_numpy()] = np.log(
        (n_docs + 1) / doc_freqs["count"].to_numpy()
    )
    vectors = tokenized
    for stage in (
        HashingTF(
            numFeatures=n_buckets, binary=True, inputCol="tokens", outputCol="presence"
        ),
        ElementwiseProduct(
            scalingVec=Vectors.dense(idf), inputCol="presence", outputCol="idfs"
        ),
        Normalizer(inputCol="idfs", outputCol="unit"),
    ):
        vectors = stage.transform(vectors)
    sparse = vectors.withColumn("unit", unwrap_udt("unit"))
    return sparse.select(*tokenized.columns, "unit.indices", "unit.values")


def _compute_top_eigenvectors(
    vectors: DataFrame, n_buckets: int, n_topics: int, tolerance: float
) -> np.ndarray:
    """Return the top eigenvectors of the bucket co-occurrence matrix, one per column.

    Each iteration runs a Rayleigh-Ritz step on the subspace spanned by the current estimates, the
    previous estimates and the residuals.
    """
    block_size = n_topics + _OVERSAMPLING_DIMS
    block = np.random.default_rng(0).standard_normal((n_buckets, block_size))
    history, explained = [], -np.inf
    while True:
        block /= np.linalg.norm(block, axis=0) + _EPSILON
        basis, product = map(
            np.hstack, zip(*history, (block, _multiply_by_cooccurrence(vectors, block)))
        )
        gram_vals, gram_vecs = np.linalg.eigh(basis.T @ basis)
        to_orthonormal = gram_vecs[:, gram_vals > _EPSILON] / np.sqrt(
            gram_vals[gram_vals > _EPSILON]
        )
        eigvals, coeffs = np.linalg.eigh(
            to_orthonormal.T @ (basis.T @ product) @ to_orthonormal
        )
        eigvals = eigvals[::-1][:block_size]
        coeffs = to_orthonormal @ coeffs[:, ::-1][:, :block_size]
        eigvecs = basis @ coeffs
        matvecs = product @ coeffs
        prev_explained = explained
        explained = eigvals[:n_topics].sum()
        if explained - prev_explained <= tolerance * abs(explained):
            return eigvecs[:, :n_topics]
        history = [*history[-1:], (eigvecs, matvecs)]
        block = matvecs - eigvecs * eigvals


def _multiply_by_cooccurrence(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Multiply the co-occurrence matrix by ``basis`` without generating term pairs.

    The matrix is ``X.T @ X`` with a zeroed diagonal, where ``X`` holds the document vectors.
    """
    n_buckets, block_size = basis.shape
    axis_cols = [f"axis_{i}" for i in range(block_size)]
    basis_bc = vectors.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(basis.T)
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros((block_size, n_buckets))
        for batch in batches:
            doc_idx = batch["indices"].value_parent_indices().to_numpy()
            buckets, values = (column.flatten().to_numpy() for column in batch.columns)
            for axis, basis_vector in enumerate(basis_bc.value):
                contributions = values * basis_vector[buckets]
                other_terms_sum = (
                    np.bincount(doc_idx, contributions)[doc_idx] - contributions
                )
                product[axis] += np.bincount(
                    buckets, values * other_terms_sum, n_buckets
                )
        nonzero_buckets = np.flatnonzero(product.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *product[:, nonzero_buckets]], ["bucket", *axis_cols]
        )

    schema = ", ".join(["bucket BIGINT", *(f"{axis} DOUBLE" for axis in axis_cols)])
    partial_products = vectors.select("indices", "values").mapInArrow(
        multiply_partition, schema
    )
    nonzero_buckets, *sums = (
        partial_products.groupBy("bucket").sum(*axis_cols).toArrow().columns
    )
    basis_bc.destroy()
    product = np.zeros_like(basis)
    product[nonzero_buckets.to_numpy()] = np.column_stack(sums)
    return product


def _varimax(loadings: np.ndarray) -> np.ndarray:
    """Apply a varimax rotation, flipping signs so each column's dominant loadings are positive."""
    rotated, criterion = loadings, 0.0
    while True:
        squares = np.square(rotated)
        gradient = loadings.T @ (rotated * (squares - squares.mean(axis=0)))
        u, singular_values, vt = np.linalg.svd(gradient)
        rotated = loadings @ (u @ vt)
        if singular_values.sum() <= criterion * (1 + 1e-5):
            return rotated * np.copysign(
                1, np.sum(rotated * np.square(rotated), axis=0)
            )
        criterion = singular_values.sum()


def _assign_topics(vectors: DataFrame, loadings: np.ndarray) -> DataFrame:
    """Replace each document's vector with its highest-scoring ``topic``."""
    loadings_bc = vectors.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(loadings.T)
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_idx = batch["indices"].value_parent_indices().to_numpy()
            buckets, values = (
                batch[name].flatten().to_numpy() for name in ("indices", "values")
            )
            scores = [
                np.bincount(doc_idx, values * topic[buckets], len(batch))
                for topic in loadings_bc.value
            ]
            is_empty = batch["indices"].value_lengths().to_numpy() == 0
            best_topics = pa.array(np.argmax(scores, axis=0), pa.int32(), mask=is_empty)
            yield batch.select(["label", "tokens"]).append_column("topic", best_topics)

    return vectors.mapInArrow(assign, "label DOUBLE, tokens ARRAY<STRING>, topic INT")


def _top_terms(assigned: DataFrame, n_terms: int) -> DataFrame:
    """Return the terms (not hash buckets) that are frequent in each topic and rare outside it."""
    term_counts = (
        assigned.select("topic", explode("tokens").alias("term"))
        .groupBy("topic", "term")
        .count()
        .withColumn("df", F.sum("count").over(Window.partitionBy("term")))
    )
    idf = ln((assigned.count() + 1) / col("df"))
    relevance = col("count") * (col("count") / col("df")) * idf
    ranked = sort_array(collect_list(struct("place", "term")))
    return (
        top_k_per_group(term_counts, "topic", [relevance.desc(), "term"], n_terms)
        .groupBy("topic")
        .agg(ranked["term"].alias("top_terms"))
    )
