import random
import re
from collections import Counter

import pytest

from shelfsight.functions.text import (
    ALL_WORDS_TOKENIZER,
    COUNT_TOKENIZER,
    TFIDF_TOKENIZER,
    Tokenizer,
)
from shelfsight.operators import tokens
from tests.support import assert_rows, make_df, get_physical_plan


def make_texts_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), "doc_id BIGINT, text STRING")


@pytest.mark.parametrize(
    "text, words, counted, weighted",
    [
        (
            "Well-made, FUN.  ok",
            ["well", "made", "fun", "ok"],
            ["fun"],
            ["well", "made", "fun"],
        ),
        (
            "one\ttwo\nsix",
            ["one", "two", "six"],
            ["one", "two", "six"],
            ["one\ttwo\nsix"],
        ),
        (
            "it's bad! <br />",
            ["it's", "bad!", "<br", "/>"],
            ["<br"],
            ["it's", "bad!", "<br"],
        ),
        ("ÉTÉ\xa0für", ["été", "für"], ["été", "für"], ["été\xa0für"]),
        ("😀😀😀 😀😀", ["😀😀😀", "😀😀"], ["😀😀😀"], ["😀😀😀"]),
        (
            "ΦΩΣ.Α İS",
            ["φως", "α", "i\u0307s"],
            ["φως", "i\u0307s"],
            ["φως", "i\u0307s"],
        ),
        (" ,.- ", [], [], []),
        ("", [], [], []),
        (None, [], [], []),
    ],
)
def test_tokenizers(spark, text, words, counted, weighted):
    columns = [
        tokenizer.tokens("text")
        for tokenizer in (ALL_WORDS_TOKENIZER, COUNT_TOKENIZER, TFIDF_TOKENIZER)
    ]
    assert tuple(make_texts_df(spark, [text]).select(*columns).first()) == (
        words,
        counted,
        weighted,
    )


def test_whitespace_splitting_matches_python(spark):
    texts = [f"1{chr(code)}2" for code in range(0x3100) if chr(code) not in ",.-"]
    tokens_by_doc = dict(
        tokens.token_lists(make_texts_df(spark, texts), ALL_WORDS_TOKENIZER).collect()
    )
    assert [len(tokens_by_doc[i]) for i in range(len(texts))] == [
        len(text.split()) for text in texts
    ]


def test_positions_are_assigned_before_length_filtering(spark):
    positions = tokens.token_positions(
        make_texts_df(spark, ["  a fun,,film the"]), COUNT_TOKENIZER
    )
    assert_rows(positions, [(0, 1, "fun"), (0, 3, "the")])


def test_term_frequencies_match_python_counts_without_shuffle(spark):
    rng = random.Random(1)
    sizes = [*range(60), 500_000]
    texts = ["".join(rng.choices("aAbé😀 \t,.-", k=size)) for size in sizes]
    expected = [
        (doc_id, term, tf)
        for doc_id, text in enumerate(texts)
        for term, tf in Counter(re.sub("[,.-]", " ", text).lower().split()).items()
    ]
    frequencies = tokens.term_frequencies(
        make_texts_df(spark, [*texts, None]), ALL_WORDS_TOKENIZER
    )
    assert_rows(frequencies, expected)
    assert "Exchange" not in get_physical_plan(frequencies)


def test_tokenizer_rejects_zero_min_length():
    with pytest.raises(ValueError, match="min_length"):
        Tokenizer(min_length=0)
