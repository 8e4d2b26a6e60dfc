import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from shelfsight import settings
from shelfsight.llm import queries, repeats
from shelfsight.operators.joins import Salting
from tests.llm.corpus import TEXTS_SCHEMA, generate_text, read_texts
from tests.support import assert_rows, make_df, overridden


def remove_repeats_brute_force(rows, window):
    """Return the document ID, size in bytes, removed spans and kept bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = text.encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(byte for byte, is_repeat in zip(data, mask) if not is_repeat)
        results[doc_id, text] = (
            doc_id,
            len(data),
            [match.span() for match in re.finditer(b"x+", mask)],
            kept_bytes,
        )
    return [results[row] for row in rows]


def test_repeated_bytes_matches_brute_force(spark, any_corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in remove_repeats_brute_force(
            read_texts(any_corpus), 100
        )
    ]
    assert_rows(queries.repeated_bytes(spark, any_corpus), expected)


@pytest.mark.parametrize(
    "window, rows_per_key, snippets_per_sort",
    [(2, 50_000, 8192), (13, 20, 8192), (22, 50_000, 2)],
)
def test_finds_all_repeats_with_salted_and_batched_anchors(
    spark, window, rows_per_key, snippets_per_sort
):
    rng = random.Random(window)
    phrases = ["a", "b", "é", "ab" * 15, "a common line of text"]
    texts = [
        "".join(rng.choices(phrases, [9, 9, 2, 1, 1], k=i % 60)) for i in range(200)
    ]
    rows = list(enumerate([*texts, *[generate_text(1, 12)] * 100]))[::-1]
    with overridden(spark, {settings.ROWS_PER_KEY: str(rows_per_key)}):
        result_df = repeats.remove_repeats(
            make_df(spark, rows, TEXTS_SCHEMA), window, 2, snippets_per_sort
        )
    actual = {row.doc_id: (row.removed, row.kept_bytes) for row in result_df.collect()}
    assert actual == {
        doc_id: (spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in remove_repeats_brute_force(rows, window)
    }


def test_keeps_match_one_byte_shorter_than_window(spark):
    shared_text = generate_text("shared", 60).encode("ascii", "ignore").decode()[:100]
    rows = [
        (1, f"<{shared_text}>"),
        (2, f"[{shared_text[:99]}]"),
        (3, f"({shared_text})"),
        (4, shared_text[:50]),
    ]
    result_df = repeats.remove_repeats(
        make_df(spark, [*rows, (5, shared_text[50:])], TEXTS_SCHEMA).coalesce(1)
    )
    assert_rows(
        result_df.filter(F.size("removed") > 0).select("doc_id", "kept_bytes"),
        [(3, b"()")],
    )


def test_suffix_comparison_is_limited_to_depth():
    data = np.frombuffer(b"banana-bananas", np.uint8)
    suffixes, groups = repeats.find_duplicate_suffixes(
        data, np.arange(10), np.zeros(10, np.int64), depth=5
    )
    assert (suffixes.tolist(), groups.tolist()) == ([1, 8, 0, 7], [0, 0, 1, 1])


def test_salts_anchors_of_heavily_duplicated_text(spark, monkeypatch):
    max_group_sizes, original_deal = [], Salting.deal

    def deal_spy(salting, df):
        salted_df = original_deal(salting, df)
        max_group_sizes.append(
            salted_df.groupBy(*salting.join_columns)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return salted_df

    monkeypatch.setattr(Salting, "deal", deal_spy)
    duplicates_df = (
        spark.range(6000).select("id", lit(generate_text(1, 30))).toDF("doc_id", "text")
    )
    with overridden(spark, {settings.ROWS_PER_KEY: "500"}):
        result_df = repeats.remove_repeats(duplicates_df, n_waves=1)
    assert_rows(result_df.filter(length("kept_bytes") > 0).select("doc_id"), [(0,)])
    assert max(max_group_sizes) < 750
