import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfsight.llm import arrays, queries
from shelfsight.llm.decontamination import find_contamination
from shelfsight.llm.multi_search import PatternSet, ShiftTable
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    TEXTS_SCHEMA,
    lower_ascii,
    generate_text,
    read_texts,
)
from tests.support import assert_rows, make_df, get_physical_plan

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def find_contamination_brute_force(folder):
    """Yield each document's ID, word count, matched word spans and matched benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in read_texts(folder, "benchmark"):
        words = WORD_PATTERN.findall(lower_ascii(text))
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in read_texts(folder):
        matches = list(WORD_PATTERN.finditer(lower_ascii(text)))
        words, hit_indices, item_ids = [match[0] for match in matches], set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_indices.update(range(start, start + length))
                    item_ids |= matched_ids
        yield doc_id, len(words), [
            matches[i].span() for i in sorted(hit_indices)
        ], sorted(item_ids)


def test_matches_brute_force(spark, any_corpus):
    expected = [
        (
            doc_id,
            n_words,
            len(spans),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(spans),
        )
        for doc_id, n_words, spans, item_ids in find_contamination_brute_force(
            any_corpus
        )
    ]
    result = queries.contamination(spark, any_corpus)
    assert_rows(result, expected)
    assert "Exchange" not in get_physical_plan(result)


def test_chunked_benchmark_flags_same_words(spark, odd_corpus, as_if_large):
    tables = (
        queries.read_table(spark, odd_corpus, name)
        for name in ("documents", "benchmark")
    )
    rows = find_contamination(*tables, part_bytes=1000).collect()
    actual = [
        (r.doc_id, r.n_words, list(map(tuple, r.hit_words)), r.item_ids) for r in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        find_contamination_brute_force(odd_corpus), key=repr
    )
    assert {tuple(row.item_ids) for row in rows} == {(), ("10", "2"), ("", "4")}


@pytest.mark.parametrize("items", [[], [(1, "short one")]])
def test_no_matches_for_empty_benchmark_or_across_documents(spark, items):
    documents = make_df(
        spark, [(1, "ends with short"), (2, "one starts")], TEXTS_SCHEMA
    ).coalesce(1)
    result = find_contamination(documents, make_df(spark, items, BENCHMARK_SCHEMA))
    assert_rows(
        result.select("doc_id", "n_words", "contaminated"),
        [(1, 3, False), (2, 2, False)],
    )


@pytest.mark.parametrize("seed", range(5))
def test_finds_all_overlapping_matches_across_lanes(seed):
    rng = random.Random(seed)
    text = bytes(rng.choices(b"ab", [5, 1], k=3000))
    starts = rng.sample(range(2600), 40)
    patterns = [
        text[-30:],
        *(text[pos : pos + rng.choice([1, 5, 9, 25, 300])] for pos in starts),
    ]
    matches = PatternSet(pa.array(patterns)).find(np.frombuffer(text, np.uint8))
    candidates = product(range(len(text)), range(len(patterns)))
    assert sorted(zip(*matches)) == [
        (pos, i) for pos, i in candidates if text.startswith(patterns[i], pos)
    ]


def test_shift_table_skips_nearly_all_positions_in_clean_text():
    data, offsets = arrays.flatten(
        pa.array([generate_text(seed, 10) for seed in range(1000)])
    )
    table = ShiftTable(
        arrays.read_sliding_integers(data, "<u8"), offsets, np.arange(1000)
    )
    text = np.frombuffer(generate_text("clean", 20_000).encode(), np.uint8)
    assert len(table.stops(arrays.read_sliding_integers(text, "<u8"))) < len(text) / 100
