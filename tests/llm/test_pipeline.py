"""Tests for each stage, the end-to-end pipeline, and column name collisions in all operators."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit

import corpus_pipeline
from shelfsight.concurrency import run_concurrently
from shelfsight.llm import licenses, pseudonyms, quality, queries, repeats, tokenizing
from shelfsight.llm.token_files import write_token_files
from shelfsight.sources.scratch import materialize_as_table
from tests.llm.corpus import TOXIC_WORDS, generate_text, token, write_corpus
from tests.support import assert_rows, overridden
from tests.test_lost_executors import losing_executor_data

CONFLICTING_COLUMNS = [
    *"key row document rank score Predicted passages n_words fingerprint contaminated".split(),
    *"secrets redacted_text removed start bytes kept line site ids offset _salt _hash".split(),
    "with.dot and `tick`",
]


@pytest.fixture
def documents(spark, odd_corpus):
    extra_cols = {
        name: create_map(lit("mine"), lit(name)) for name in CONFLICTING_COLUMNS
    }
    return queries.read_table(spark, odd_corpus, "documents").withColumns(extra_cols)


def test_each_stage_changes_only_targeted_rows(spark, odd_corpus, documents):
    removed, added, docs = {}, {}, documents
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        input_docs, docs = docs, materialize_as_table(stage(spark, docs, odd_corpus))
        assert (
            docs.dtypes == documents.dtypes
            and docs.first()[5:] == documents.first()[5:]
        )
        before, after = (
            Counter(row[:5] for row in df.collect()) for df in (input_docs, docs)
        )
        removed[name], added[name] = list((before - after).elements()), list(
            (after - before).elements()
        )

    assert sorted(row[0] for row in removed["toxicity"]) == list(range(0, 150, 5))
    assert all(
        any(word in row[1] for word in TOXIC_WORDS) for row in removed["toxicity"]
    )
    blank_text_ids = {151, 152, 153, None}
    near_duplicate_ids = {156, 175, 176, 177}
    duplicate_row_ids = {1, 500}
    assert {
        row[0] for row in removed["near_duplicates"]
    } == blank_text_ids | near_duplicate_ids | duplicate_row_ids
    assert sorted(row[0] for row in removed["decontamination"]) == [164, 165]
    assert sorted(row[0] for row in removed["secrets"]) == [168, 169]
    for _, text, _, _, n_chars in added.pop("secrets"):
        assert "[REDACTED]" in text and token(1) not in text and n_chars == len(text)
    assert not any(added.values())
    assert docs.filter(col("text") == generate_text("repeated", 80)).count() == 1

    first_pieces = pack(spark, docs, odd_corpus).filter("piece = 0")
    assert_rows(first_pieces.select("doc_id"), docs.select("doc_id").collect())


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.filterwarnings("error::pytest.PytestUnhandledThreadExceptionWarning")
@pytest.mark.parametrize("query", [corpus_pipeline.run, queries.repeated_bytes])
def test_results_are_unchanged_by_executor_loss(spark, sample_corpus, query):
    expected = query(spark, sample_corpus).collect()
    with losing_executor_data(spark, every_seconds=0.5):
        assert_rows(query(spark, sample_corpus), expected)


def test_other_operators_preserve_or_ignore_extra_columns(documents, output):
    n_rows = documents.count()
    input_row = documents.first().asDict()
    for result, overwritten_cols in [
        (quality.apply_quality_rules(documents), {"n_words", "kept"}),
        (repeats.remove_repeats(documents, n_waves=1), {"removed"}),
        (pseudonyms.pseudonymize(documents, b"a key for tests only"), set()),
    ]:
        rows = result.collect()
        assert len(rows) == n_rows
        assert {
            name for name in CONFLICTING_COLUMNS if rows[0][name] != input_row[name]
        } == overwritten_cols
    assert (
        licenses.scan_licenses(documents.withColumn("path", col("source"))).count()
        == n_rows
    )
    vocabulary = tokenizing.vocabulary_file("word_bpe_49k.json")
    assert write_token_files(documents, output, vocabulary, 2).read().count() == n_rows


@pytest.mark.parametrize("text", [None, "é0f" * 500_000], ids=["null", "one long word"])
def test_queries_handle_single_row_with_nulls(spark, tmp_path, text):
    null_rows = [(None, None)]
    folder = write_corpus(
        tmp_path, [(None, text, None, None, None)], null_rows, null_rows
    )
    query_fns = [
        queries.token_files,
        queries.quality_verdicts,
        queries.pseudonymized_texts,
        queries.repeated_bytes,
        lambda *args: corpus_pipeline.run(*args).filter("piece = 0"),
    ]
    with overridden(spark, {queries.PSEUDONYM_SECRET_CONF: "made up for the test"}):
        tasks = (
            lambda query=query: query(spark, folder).collect() for query in query_fns
        )
        results = run_concurrently(spark, *tasks)
    assert [[row.doc_id for row in rows] for rows in results] == [[None]] * len(
        query_fns
    )
