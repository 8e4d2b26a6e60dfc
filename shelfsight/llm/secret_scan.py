"""Secret detection and redaction using regex rules and formats learned from labelled credentials.

The rules match values by their context or prefix. The matches also serve as labelled examples for
:mod:`shelfsight.llm.credential_formats`, which then detects similar values anywhere in a text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode, xxhash64

from shelfsight.llm.credential_formats import N_CLASSES, FormatModel, count_class_pairs
from shelfsight.llm.documents import (
    add_computed_columns,
    split_batches,
    map_batches,
    text,
)
from shelfsight.sources.scratch import Workspace

REDACTED = "[REDACTED]"
MAX_EXAMPLES = 2000
# Natural log-likelihood ratio: a candidate must be about 22,000 times more likely under a
# credential format than as ordinary text.
MIN_SCORE = 10.0

Span = tuple[str, int, int, float | None, int]

_SECRETS_SCHEMA = "secrets ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE, value_start: INT>>"
_MIN_CANDIDATE, _MAX_EXAMPLE = 16, 200
_CANDIDATE_PATTERN = rf"[\w+/-][\w+/.-]{{{_MIN_CANDIDATE - 2},}}[\w+/-]={{0,2}}"
_CANDIDATE_RE = re.compile(rf"(?<![\w+/-]){_CANDIDATE_PATTERN}", re.ASCII)


@dataclass(frozen=True)
class _Rule:
    """A regex rule whose last capture group is a secret of at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int

    def spans(self, texts: pa.Array, strings: list[str]) -> Iterator[tuple[int, Span]]:
        """Yield each full match's row and span, prefiltering rows with Arrow's faster matcher."""
        pattern = re.compile(self.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).to_pylist():
            for match in pattern.finditer(strings[row]):
                value_start, end = match.span(pattern.groups)
                if end - value_start >= self.min_length:
                    yield row, (self.kind, match.start(), end, None, value_start)


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_CREDENTIAL_RULES = [
    _Rule("assign", _ASSIGNMENT_PATTERN, 12),
    _Rule("access", "AKIA[A-Z0-9]+", 18),
]
# Long hex strings are reported, but include too many false positives to use for training.
_RULES = [*_CREDENTIAL_RULES, _Rule("hex", "[0-9a-f]{16,}", 16)]
LEARNED_KIND = "format"


def learn_formats(
    documents: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> FormatModel:
    """Infer formats from rule matches and from known ``credentials`` (``label``, ``value``).

    A single pass over the documents collects examples and background text statistics. Automata are
    fitted on up to ``max_examples`` distinct values of 16 to 200 characters, sampled by hash. Null
    and duplicate values are ignored. Without examples, the model matches nothing.
    """

    def extract_training_data(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pair_counts = np.zeros(N_CLASSES**2, np.int64)
        for batch in split_batches(batches):
            strings = batch["text"].to_pylist()
            pair_counts += count_class_pairs(" ".join(["", *strings]).encode())
            for rule in _CREDENTIAL_RULES:
                spans = rule.spans(batch["text"], strings)
                values = {
                    strings[row][start:end] for row, (_, _, end, _, start) in spans
                }
                yield [[rule.kind] * len(values), list(values), [None] * len(values)]
        yield [[None], [None], [pair_counts]]

    with Workspace(documents.sparkSession) as workspace:
        texts = documents.select(text().alias("text"))
        schema = "label STRING, value STRING, pair_counts ARRAY<BIGINT>"
        training_df = workspace.store(map_batches(texts, extract_training_data, schema))
        examples = training_df.select("label", "value")
        if credentials is not None:
            examples = examples.union(
                credentials.select(col("label").cast("string"), "value")
            )
        sample = (
            examples.dropna()
            .filter(
                col("value").rlike(rf"\A{_CANDIDATE_PATTERN}\z")
                & (length("value") <= _MAX_EXAMPLE)
            )
            .distinct()
            .orderBy(xxhash64("label", "value"))
            .limit(max_examples)
        )
        pair_counts = np.zeros(N_CLASSES**2, np.int64)
        by_pair = training_df.select(
            posexplode("pair_counts").alias("pair", "n")
        ).groupBy("pair")
        for pair, n in by_pair.sum("n").collect():
            pair_counts[pair] = n
        return FormatModel.learn(map(tuple, sample.collect()), pair_counts)


def find_secrets(
    documents: DataFrame, model: FormatModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``secrets``: spans as code point offsets, sorted by start and then by kind as listed.

    ``assign``  an assignment of 12 or more characters to a password, secret, token or API key
    ``access``  an access key id: ``AKIA`` followed by 14 or more uppercase letters or digits
    ``hex``     16 or more lowercase hexadecimal digits
    ``format``  a token of 16 or more characters with a model ``score`` of at least ``min_score``

    An ``assign`` span starts at the variable name, and the secret itself at ``value_start``. For
    the other kinds, ``value_start`` equals ``start``.

    Spans of different kinds may overlap. Rows are scanned independently, so null ids, duplicate
    ids and duplicate rows are preserved. Null text yields no secrets.
    """
    return add_computed_columns(
        documents, lambda texts: [_scan(texts, model, min_score)], _SECRETS_SCHEMA
    )


def redact_secrets(
    documents: DataFrame, model: FormatModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``secrets`` as in :func:`find_secrets`, and ``redacted_text`` (null if none are found).

    Overlapping or adjacent secrets are replaced by a single :data:`REDACTED`. The variable name in
    an assignment is preserved.
    """

    def redact(texts: pa.Array) -> list:
        secrets = _scan(texts, model, min_score)
        return [
            secrets,
            [_redact(t.as_py(), s) if s else None for t, s in zip(texts, secrets)],
        ]

    return add_computed_columns(
        documents, redact, f"{_SECRETS_SCHEMA}, redacted_text STRING"
    )


def _scan(texts: pa.Array, model: FormatModel, min_score: float) -> list[list[Span]]:
    strings = texts.to_pylist()
    spans_by_row = [[] for _ in strings]
    for rule in _RULES:
        for row, span in rule.spans(texts, strings):
            spans_by_row[row].append(span)
    for content, spans in zip(strings, spans_by_row):
        for candidate in _CANDIDATE_RE.finditer(content):
            if (score := model.score(candidate[0])) >= min_score:
                spans.append(
                    (LEARNED_KIND, *candidate.span(), score, candidate.start())
                )
        spans.sort(key=lambda span: span[1])
    return spans_by_row


def _redact(content: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((value_start, end) for _, _, end, _, value_start in spans):
        if start > cursor or not parts:
            parts += [content[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, content[cursor:]])
