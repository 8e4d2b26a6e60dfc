"""Tests for toxicity scoring. All toxic terms are made-up words."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import array_max, avg, exp, transform

from shelfsight.llm import queries
from shelfsight.llm.segments import SEGMENTS_SCHEMA, find_maximal_segments
from shelfsight.llm.toxicity import ExtremeValueLaw, ToxicityModel
from tests.llm.corpus import (
    TOXIC_WORDS,
    LABELS_SCHEMA,
    TEXTS_SCHEMA,
    generate_toxic_text,
    generate_text,
    read_texts,
)
from tests.support import make_df


def find_segments_brute_force(scores, offset=0):
    """Select the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = (offset + start, offset + end - 1, sum(scores[start:end]))
    return [
        *find_segments_brute_force(scores[:start], offset),
        best_segment,
        *find_segments_brute_force(scores[end:], offset + end),
    ]


def test_maximal_segments_match_brute_force_including_ties():
    rng = random.Random(0)
    for length in [*range(25)] * 20:
        scores = rng.choices(range(-4, 4), k=length)
        assert find_maximal_segments(scores) == find_segments_brute_force(scores)


def test_p_values_are_calibrated_on_random_scores(spark):
    rng = random.Random(1)

    def generate_segments_row(n_words):
        return n_words, find_maximal_segments(
            [rng.gauss(-1, 2) for _ in range(n_words)]
        )

    segments_df = make_df(
        spark, [generate_segments_row(n) for n in (100, 400) * 300], SEGMENTS_SCHEMA
    )
    distribution = ExtremeValueLaw.fit(segments_df)
    assert distribution.decay == pytest.approx(0.5, abs=0.08)
    min_p_value = exp(-array_max(transform("passages", distribution.surprise)))
    false_positive_rates = (
        segments_df.groupBy("n_words")
        .agg(avg((min_p_value < 0.2).cast("int")))
        .collect()
    )
    assert [rate for _, rate in false_positive_rates] == pytest.approx(
        [0.2, 0.2], abs=0.09
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data that includes 100 near duplicates of a benign text mislabelled as toxic."""
    examples = [
        (generate_toxic_text(i, 80), 1) if i % 5 == 0 else (generate_text(i, 80), 0)
        for i in range(200)
    ]
    examples += [
        (f"{generate_text(-i, 40)} wümpf{generate_text(i, 1)}", 1)
        for i in range(1000, 1020)
    ]
    examples += [(f"zebra {generate_text('copied', 150)} {i}", 1) for i in range(100)]
    train_df = make_df(
        spark,
        [(i, *example) for i, example in enumerate(examples)],
        f"{TEXTS_SCHEMA}, toxic INT",
    )
    return ToxicityModel.fit(train_df.drop("toxic"), train_df.drop("text"))


def test_learns_only_toxic_terms_and_matches_inflections_by_stem(spark, model):
    assert sorted(model.lexicon.terms.to_pylist()) == sorted(TOXIC_WORDS)
    assert model.lexicon.stems.to_pylist() == ["wümpf"]
    assert (
        model.score(make_df(spark, [(1, "Wümpfs, wümpfing")], TEXTS_SCHEMA))
        .first()
        .predicted
        == 1
    )


def test_detects_short_toxic_passages_in_long_text(spark, model):
    toxic_passages = ["Blorg, you SNARF", "grumpel\u00a0blorg"]
    text = f"İ😀 {generate_text(1, 20_000)} “{toxic_passages[0]}” {generate_text(2, 20_000)} {toxic_passages[1]}"
    rows = model.score(
        make_df(spark, [(1, text), (2, None), (3, "zebra")], TEXTS_SCHEMA)
    ).collect()
    assert [
        text[passage.start : passage.end] for passage in rows[0].passages
    ] == toxic_passages
    assert [(row.predicted, len(row.passages)) for row in rows] == [
        (1, 2),
        (0, 0),
        (0, 0),
    ]


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_every_row_is_scored_by_its_text(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert Counter(
        (row.doc_id, row.held_out, row.predicted) for row in rows
    ) == Counter(
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 0,
            any(w in text for w in TOXIC_WORDS),
        )
        for doc_id, text in read_texts(corpus_dir)
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    documents_df = make_df(
        spark, [(1, generate_toxic_text(1, 20)), (2, None)], TEXTS_SCHEMA
    )
    scored_df = ToxicityModel.fit(
        documents_df, make_df(spark, labels, LABELS_SCHEMA)
    ).score(documents_df)
    assert [row.predicted for row in scored_df.collect()] == [0, 0]


def test_outperforms_majority_baseline_on_held_out_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in held_out_df.collect()
    )
    assert (
        confusion_matrix[0, 1] == 0
        and confusion_matrix[1, 1]
        >= 0.4 * (confusion_matrix[1, 0] + confusion_matrix[1, 1])
        > 0
    )
