"""All credentials here are random strings made up for the tests."""

import hashlib
import math
import random
import re
import string

import pytest

from shelfsight.llm import queries, secret_scan
from shelfsight.llm.automata import Automaton
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    generate_text,
    read_texts,
    token,
    write_corpus,
)
from tests.support import assert_rows, make_df

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
RULES = [
    (
        "assign",
        SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
ALPHANUMERIC = string.ascii_letters + string.digits


def scan_secrets_reference(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = (serialized_spans.count(kind) for kind, *_ in RULES)
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_reports_all_rule_based_spans(spark, any_corpus):
    result_df = queries.secret_spans(spark, any_corpus)
    rule_spans_expr = "regexp_replace(spans, ',?format[:0-9]+', '')"
    rule_spans_df = result_df.selectExpr(*result_df.columns[:5], rule_spans_expr)
    assert_rows(
        rule_spans_df,
        [
            (doc_id, *scan_secrets_reference(text))
            for doc_id, text in read_texts(any_corpus)
        ],
    )


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    text = f'é😀 Token = "{token(1)}" end'
    corpus_dir = write_corpus(tmp_path, [(1, text, None, None, None)])
    spans = "assign:3:52,hex:12:52"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert_rows(
        queries.secret_spans(spark, corpus_dir), [(1, 1, 0, 1, digest, spans, 0)]
    )

    documents_df = queries.read_table(spark, corpus_dir, "documents")
    redacted_df = secret_scan.redact_secrets(
        documents_df, secret_scan.learn_formats(documents_df)
    )
    assert_rows(
        redacted_df.select("redacted_text"), [('é😀 Token = "[REDACTED]" end',)]
    )


def test_state_merging_recovers_source_automaton():
    rng = random.Random(0)

    def generate_example():
        n_loops = int(math.log(rng.random(), 0.6))
        return "x" + "".join(rng.choices(["ab", "cb"], [3, 1], k=n_loops)) + "z"

    automaton = Automaton.learn(generate_example() for _ in range(3000))
    assert len(automaton.states) == 4
    assert automaton.log_likelihood("x" + "cb" * 20 + "z") == pytest.approx(
        20 * math.log(0.6 / 4) + math.log(0.4), rel=0.05
    )
    assert [automaton.log_likelihood(s) for s in ("xaz", "abz", "xzz")] == [
        -math.inf
    ] * 3


def test_learned_formats_detect_standalone_credentials_and_ignore_lookalikes(spark):
    keys = (token(i, "zq_live_", ALPHANUMERIC, 24) for i in range(40))
    assignment_texts = [f"{generate_text(key, 200)} token = {key}" for key in keys]
    known_credentials = [
        ("vendor", token(i, "VX-", "ABCDEFGHJK23456789", 20)) for i in range(40)
    ]
    standalone_secrets = [
        *(token(100 + i, "zq_live_", ALPHANUMERIC, 24) for i in range(50)),
        *(token(100 + i, "VX-", "ABCDEFGHJK23456789", 20) for i in range(50)),
    ]
    non_secrets = [
        "internationalizationsconsiderations",
        "AbstractSingletonProxyFactoryBean2",
        "/usr/local/share/python3/packages",
        "VX-is-not-one-of-the-keys",
        token(1, "zq_test_", ALPHANUMERIC, 24),
    ]
    texts = [
        *(f"é see {value}. Next" for value in standalone_secrets + non_secrets),
        *assignment_texts,
    ]
    documents_df = make_df(spark, list(enumerate(texts)), TEXTS_SCHEMA)
    invalid_credentials = [(None, None), ("x", "é" * 30)]
    credentials_df = make_df(
        spark, known_credentials + invalid_credentials, "label STRING, value STRING"
    )
    model = secret_scan.learn_formats(documents_df, credentials_df)
    assert sorted(fmt.stem for fmt in model.formats) == ["VX-", "zq_live_"]

    scanned_rows = secret_scan.redact_secrets(
        documents_df.filter("text LIKE 'é see%'"), model
    ).collect()
    detected_secrets = [
        row.text[span.start : span.end] for row in scanned_rows for span in row.secrets
    ]
    assert sorted(detected_secrets) == sorted(standalone_secrets)
    assert {row.redacted_text for row in scanned_rows} == {
        None,
        "é see [REDACTED]. Next",
    }


def test_overlapping_spans_are_redacted_together(spark):
    text = f"{token(1)} then secret: XY{token(2)}-{token(3)}Z end"
    documents_df = make_df(spark, [(1, text), (2, None)], TEXTS_SCHEMA)
    redacted_df = secret_scan.redact_secrets(
        documents_df, secret_scan.learn_formats(documents_df)
    )
    expected = [("[REDACTED] then secret: [REDACTED] end",), (None,)]
    assert_rows(redacted_df.select("redacted_text"), expected)
