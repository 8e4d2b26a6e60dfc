"""Document tokenization. Each transform replaces its input column and preserves the others."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    flatten,
    inline,
    inline_outer,
    posexplode,
    transform,
    unwrap_udt,
)

from shelfsight.functions.text import Tokenizer, bag_of_words

_BAG_TYPE = "ARRAY<STRUCT<bucket: INT, tf: BIGINT>>"


def get_passthrough_columns(documents: DataFrame) -> list[str]:
    """Return the columns preserved by tokenization: all except ``text``."""
    return [name for name in documents.columns if name != "text"]


def token_lists(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per document, with its ``tokens`` in text order."""
    return documents.select(
        *get_passthrough_columns(documents), tokenizer.tokens("text").alias("tokens")
    )


def token_positions(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per retained ``term``, with its zero-based ``pos`` before length filtering."""
    all_tokens = posexplode(tokenizer.any_length().tokens("text")).alias("pos", "term")
    return documents.select(*get_passthrough_columns(documents), all_tokens).filter(
        tokenizer.keeps("term")
    )


def term_frequencies(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute the count ``tf`` of each distinct ``term`` per document, without a shuffle."""
    bag = bag_of_words(tokenizer.tokens("text"))
    return documents.select(*get_passthrough_columns(documents), inline(bag))


def bucket_frequencies(tokenized: DataFrame, n_buckets: int) -> DataFrame:
    """Hash each row's ``tokens`` and return one row per non-empty ``bucket`` with its ``tf``."""
    return explode_bags(hash_tokens(tokenized, n_buckets))


def explode_bags(bags: DataFrame) -> DataFrame:
    """Explode ``bag`` into one row per ``bucket`` with its count ``tf``."""
    # With a plain inline(), Spark would evaluate each bag a second time to filter out empty ones.
    return (
        bags.select("*", inline_outer("bag"))
        .drop("bag")
        .filter(col("bucket").isNotNull())
    )


def hash_tokens(tokenized: DataFrame, n_buckets: int) -> DataFrame:
    """Replace ``tokens`` with ``bag``, an array of each non-empty ``bucket`` and its count ``tf``.

    Buckets come from Spark ML's ``HashingTF``: MurmurHash3 of the UTF-8 bytes, with seed 42.
    """
    other_cols = [name for name in tokenized.columns if name != "tokens"]
    hasher = HashingTF(inputCol="tokens", outputCol="_vector", numFeatures=n_buckets)
    # Read the sparse vector's underlying struct. A dense array would take 8 MiB per row.
    sparse = unwrap_udt("_vector").alias("_sparse")
    bag = arrays_zip("_sparse.indices", "_sparse.values").cast(_BAG_TYPE).alias("bag")
    return (
        hasher.transform(tokenized).select(*other_cols, sparse).select(*other_cols, bag)
    )


def rebucket_bag(bag: Column | str, n_buckets: int) -> Column:
    """Remap a hashed bag to ``n_buckets`` buckets, which must divide the original bucket count."""
    buckets = transform(
        bag,
        lambda entry: array_repeat(
            entry["bucket"] % n_buckets, entry["tf"].cast("int")
        ),
    )
    return bag_of_words(flatten(buckets)).cast(_BAG_TYPE)
