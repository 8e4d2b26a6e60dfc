"""Tests for pseudonymization. All PII and keys are synthetic or published format examples."""

import re
from datetime import date, datetime, timedelta

import pytest

from shelfsight.llm import pseudonyms, queries
from shelfsight.llm.feistel import Permutation
from tests.llm.corpus import read_texts
from tests.support import assert_rows, overridden

KEY = b"a key for tests only"
FORWARDS = Permutation(KEY)
BACKWARDS = Permutation(KEY, inverse=True)

VALID_PII = {
    "email": ["Jane.Doe+1@mail7.example.com", "a@b.de"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "ipv4": ["192.0.2.77", "10.255.0.1"],
    "date": ["2024-02-29", "01.12.1985", "03/07/1985", "25/12/2001"],
    "ssn": ["078-05-1120"],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+44 20 7946 0958"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
}
INVALID_PII = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "13/13/2001",
    "666-12-3456",
    "3.4111111111111111",
    "ab4111111111111111cd",
    "version 2.0, 15 items at 3@4",
]


def new(text, permutation=FORWARDS):
    return pseudonyms.rewrite(text, permutation)[0]


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", value)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 26, 1000])
def test_permutation_is_invertible_with_no_fixed_points(size):
    permuted_values = [FORWARDS.number(value, size, "test") for value in range(size)]
    assert [
        BACKWARDS.number(permuted, size, "test") for permuted in permuted_values
    ] == list(range(size))
    assert sorted(permuted_values) == list(range(size))
    assert size == 1 or all(
        permuted != value for value, permuted in enumerate(permuted_values)
    )


@pytest.mark.parametrize(
    "kind, value", [(kind, v) for kind in VALID_PII for v in VALID_PII[kind]]
)
def test_pseudonym_is_different_valid_value_with_same_format(kind, value):
    text, spans = pseudonyms.rewrite(f"é😀 {value}!!", FORWARDS)
    assert spans == [(kind, 3, 3 + len(value))]
    assert text[3:-2] != value and shape(text[3:-2]) == shape(value)
    assert pseudonyms.rewrite(text, BACKWARDS) == (f"é😀 {value}!!", spans)
    assert new(value, Permutation(KEY[::-1])) != new(value)


@pytest.mark.parametrize("text", INVALID_PII)
def test_values_failing_validation_are_unchanged(text):
    assert pseudonyms.rewrite(text, FORWARDS) == (text, [])


def test_pseudonyms_are_consistent_across_formats_and_contexts():
    card = "4111111111111111"
    assert new("4111-1111-1111-1111").replace("-", "") == new(card)
    assert new("+1 202-555-0143") == "+1 " + new("202-555-0143")
    assert new("JANE@EXAMPLE.COM").lower() == new("jane@example.com")
    assert new("jane@example.com")[4:] == new("john@example.com")[4:]
    values = [
        card,
        card,
        "+1 (202) 555-0143",
        "192.0.2.77",
        "józef.ñ@example.com",
        "日本@example.jp",
    ]
    assert new(" ".join(values)) == " ".join(map(new, values))
    assert "example" not in new(" ".join(values)) and "jó" not in new(values[4])


def test_date_has_same_pseudonym_in_all_formats():
    for day in (date(1950, 1, 1) + timedelta(97 * step) for step in range(100)):
        date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
        assert (
            len({datetime.strptime(new(f"{day:{fmt}}"), fmt) for fmt in date_formats})
            == 1
        )


def test_corpus_round_trips_with_same_key(spark, any_corpus):
    documents = queries.read_table(spark, any_corpus, "documents")
    restored = pseudonyms.restore(pseudonyms.pseudonymize(documents, KEY), KEY)
    assert_rows(restored.select("doc_id", "text"), read_texts(any_corpus))


def fails_luhn(value):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(value))
    )
    return value.isdigit() and sum(n - 9 * (n > 9) for n in weighted_digits) % 10 != 0


def test_replaces_all_valid_pii_and_preserves_other_text(spark, data_dir):
    pii_pattern = re.compile(r"\S+@\S+|\+1 \(\d+\) [\d-]+|\b\d{16}\b|(?:\d+\.){3}\d+")
    with overridden(spark, {queries.PSEUDONYM_SECRET_CONF: KEY.decode()}):
        result = queries.pseudonymized_texts(spark, data_dir)
    pseudonymized = dict(result.select("doc_id", "text").collect())
    for doc_id, text in read_texts(data_dir):
        assert all(
            (value in pseudonymized[doc_id]) == fails_luhn(value)
            for value in pii_pattern.findall(text)
        )
        assert pii_pattern.sub("", pseudonymized[doc_id]) == pii_pattern.sub("", text)


def test_warns_when_secret_is_missing(spark, empty_corpus):
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.pseudonymized_texts(spark, empty_corpus)
