"""Shared operator helpers for reading text, processing it in blocks and joining results back.

Operators that add columns preserve all other columns. An input column with the same name as an
added column is replaced, and no other column names are reserved.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsight.llm import arrays
from shelfsight.operators.joins import lookup_join
from shelfsight.session import configure_worker_pythonpath

# Intermediate arrays are many times larger than the text, so process batches in blocks of this size.
BLOCK_BYTES = 1 << 20

Values = pa.Array | np.ndarray | Sequence


def text() -> Column:
    """Return ``text``, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key(*extra_cols: Column) -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated."""
    return struct(doc_id(), xxhash64(text(), *extra_cols).alias("content"))


def add_fields(documents: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream operations."""
    expanded = inline(array(fields))
    new_names = {name.lower() for name in documents.select(expanded).columns}
    retained_names = (
        name for name in documents.columns if name.lower() not in new_names
    )
    return documents.select(
        *(f"`{name.replace('`', '``')}`" for name in retained_names), expanded
    )


def add_computed_columns(
    documents: DataFrame,
    compute: Callable[..., Sequence[Values]],
    ddl: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns that ``compute`` returns for each block of texts and ``extra_cols``."""
    configure_worker_pythonpath(documents.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in split_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield _to_record_batch(
                compute(*block.columns), arrow_schema
            ).to_struct_array()

    inputs = struct(text().alias("text"), *extra_cols)
    return add_fields(documents, arrow_udf(compute_blocks, schema)(inputs))


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Values]]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain lists of columns."""
    configure_worker_pythonpath(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in transform(batches)
        ),
        schema,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` of ``text`` each."""
    for batch in batches:
        offsets = arrays.lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        starts = np.flatnonzero(arrays.change_mask(offsets // block_bytes)).tolist()
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )


def _to_record_batch(columns: Sequence[Values], schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(typed_columns, schema)


def join_attributes(
    documents: DataFrame,
    key: Column,
    attributes: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join materialized attributes (one row per ``key``), nesting each document in ``row``.

    The documents are shuffled only if the attributes are too large to broadcast. If the documents
    are expensive to compute, pass ``keys_like`` to detect hot keys from that DataFrame instead.
    """
    keyed = documents.select(key.alias("key"), struct("*").alias("row"))
    keys = (documents if keys_like is None else keys_like).select(key.alias("key"))
    return lookup_join(keyed, attributes, "key", "left", keys)


def add_attributes(
    documents: DataFrame,
    key: Column,
    attributes: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add attributes as columns using :func:`join_attributes`. Unmatched documents get nulls."""
    return flatten_row(
        join_attributes(documents, key, attributes, keys_like),
        *attributes.drop("key").columns,
    )


def flatten_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, keeping ``extra_cols`` as well."""
    row = col("row")
    for name in extra_cols:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")
