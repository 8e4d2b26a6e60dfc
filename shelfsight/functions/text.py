"""Tokenization of review text."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    length,
    lit,
    lower,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# The only punctuation that delimits words. Everything else, including HTML tags, stays in tokens.
WORD_DELIMITERS = ",.-"

# Token separators. Java's \s covers ASCII only, so Unicode whitespace is listed explicitly.
WHITESPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
SPACE = " "


def replace_punctuation(text: Column) -> Column:
    """Replace each comma, period and hyphen with a space."""
    # Byte-wise replacements are about three times as fast as one translate().
    for delimiter in WORD_DELIMITERS:
        text = F.replace(text, lit(delimiter), lit(" "))
    return text


def normalize(text: Column | str) -> Column:
    """Lowercase text and replace word delimiters with spaces. Null becomes an empty string."""
    return lower(replace_punctuation(coalesce(text, lit(""))))


@dataclass(frozen=True)
class Tokenizer:
    """Splits normalized text on a regex and filters tokens by their length in code points."""

    separator: str = WHITESPACE
    min_length: int = 1
    max_length: int | None = None

    def __post_init__(self) -> None:
        if self.min_length < 1:
            raise ValueError("min_length must be at least 1: tokens are never empty")

    def keeps(self, token: Column | str) -> Column:
        """Return whether a token passes the length filter."""
        if self.max_length is None:
            return length(token) >= self.min_length
        return length(token).between(self.min_length, self.max_length)

    def tokens(self, text: Column | str) -> Column:
        """Tokenize text, preserving order and duplicates. The array may be empty but never null."""
        raw_tokens = split(normalize(text), self.separator)
        if self == self.any_length():
            return array_remove(raw_tokens, "")
        return F.filter(raw_tokens, self.keeps)

    def any_length(self) -> "Tokenizer":
        """Return a copy of this tokenizer without the length filter."""
        return replace(self, min_length=1, max_length=None)


ALL_WORDS_TOKENIZER = Tokenizer(WHITESPACE)
COUNT_TOKENIZER = Tokenizer(WHITESPACE, min_length=3, max_length=3)
TFIDF_TOKENIZER = Tokenizer(SPACE, min_length=3)

LENGTH_RULES = {
    "exactly_3": COUNT_TOKENIZER,
    "at_least_3": Tokenizer(WHITESPACE, min_length=3),
    "any": ALL_WORDS_TOKENIZER,
}


def bag_of_words(tokens: Column) -> Column:
    """Compute a document's term frequencies as an array of ``(term, tf)``.

    Sorting and run-length encoding the array within the row avoids shuffling every token, as
    explode and groupBy would.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        boundaries = transform(
            sorted_tokens,
            lambda term, i: when(term == get(sorted_tokens, i + 1), 0).otherwise(i + 1),
        )
        return evaluate_once(
            array_remove(boundaries, 0),
            lambda run_ends: transform(
                run_ends,
                lambda end, i: struct(
                    get(sorted_tokens, end - 1).alias("term"),
                    (end - coalesce(get(run_ends, i - 1), lit(0)))
                    .cast("long")
                    .alias("tf"),
                ),
            ),
        )

    return evaluate_once(sort_array(tokens), run_length_encode)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a value to a lambda variable so nested lambdas do not re-evaluate it per element."""
    return transform(array(value), func)[0]
