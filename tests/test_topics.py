import random

import numpy as np
import pytest

from shelfsight.models import topics
from shelfsight.models.topics import discover_topics
from tests.samples import DOCUMENTS_SCHEMA
from tests.support import make_df


def test_discovers_synthetic_topics_and_their_sentiment(spark):
    rng = random.Random(4)
    labels_by_topic = {"sea": [1.0], "war": [0.0], "food": [0.0, 1.0, None, 0.5]}

    def generate_text(topic):
        return " ".join(
            ["the", "and", *(f"{topic}_{rng.randrange(40)}" for _ in range(6))]
        )

    reviews = [
        (labels[i % len(labels)], generate_text(topic))
        for topic, labels in labels_by_topic.items()
        for i in range(200)
    ] + [(None, None), (None, ""), (None, " ,.")]
    documents = make_df(
        spark, [(i, *review) for i, review in enumerate(reviews)], DOCUMENTS_SCHEMA
    )

    topic_stats = {
        frozenset(term.partition("_")[0] for term in row.top_terms or []): row[2:]
        for row in discover_topics(documents, n_topics=3).collect()
    }
    assert topic_stats == {
        frozenset({"sea"}): pytest.approx((200, 200, 1.0, 0.5)),
        frozenset({"war"}): pytest.approx((200, 200, 0.0, -0.5)),
        frozenset({"food"}): pytest.approx((200, 100, 0.5, 0.0)),
        frozenset(): (3, 0, None, None),
    }


def get_topic_sizes(spark, texts, n_topics):
    documents = make_df(
        spark, [(i, None, text) for i, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    return {
        " ".join(sorted({term.partition("_")[0] for term in row.top_terms})): row.n_docs
        for row in discover_topics(documents, n_topics).collect()
    }


def generate_topic_texts(topic, n_texts, n_words, vocab_size):
    rng = random.Random(topic)
    samples = (rng.sample(range(vocab_size), n_words) for _ in range(n_texts))
    return [" ".join(f"{topic}_{term}" for term in sample) for sample in samples]


def test_discovers_topic_with_all_terms_outside_top_5000(spark):
    texts = generate_topic_texts("common", 1000, 200, 6000) + generate_topic_texts(
        "rare", 20, 10, 20
    )
    assert get_topic_sizes(spark, texts, 2) == {"common": 1000, "rare": 20}


def test_discovers_topic_covering_most_reviews(spark):
    texts = generate_topic_texts("most", 850, 8, 12) + generate_topic_texts(
        "few", 150, 8, 30
    )
    assert get_topic_sizes(spark, texts, 2) == {"most": 850, "few": 150}


def test_iteration_converges_to_top_eigenvectors(spark):
    """Random documents give closely spaced eigenvalues, so convergence takes more than a few iterations."""
    rng = np.random.default_rng(1)
    matrix = rng.random((300, 400)) * (rng.random((300, 400)) < 0.03)
    rows = [(row.nonzero()[0].tolist(), row[row > 0].tolist()) for row in matrix]
    doc_vectors = make_df(
        spark, rows, "indices ARRAY<INT>, values ARRAY<DOUBLE>"
    ).coalesce(2)
    eigenvectors = topics._compute_top_eigenvectors(doc_vectors, 400, 4, tolerance=1e-3)
    cooccurrence = matrix.T @ matrix - np.diag(np.square(matrix).sum(axis=0))
    optimal_trace = np.linalg.eigvalsh(cooccurrence)[-4:].sum()
    assert (
        np.trace(eigenvectors.T @ cooccurrence @ eigenvectors) > 0.998 * optimal_trace
    )
