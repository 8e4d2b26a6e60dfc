"""Detect benchmark contamination in training documents to prevent test-set leakage.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The word
windows of all items are matched together with :mod:`shelfsight.llm.multi_search`. A benchmark too
large to broadcast is split into partitions that fit, at the cost of one document scan for each.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from shelfsight.functions.numbers import total
from shelfsight.llm import arrays
from shelfsight.llm.documents import (
    add_computed_columns,
    join_attributes,
    split_batches,
    document_key,
    map_batches,
    text,
)
from shelfsight.llm.multi_search import PatternSet
from shelfsight.sources.scratch import Workspace, materialize_as_table

PART_BYTES = 64 << 20

_HITS_SCHEMA = "n_words BIGINT, hit_words ARRAY<STRUCT<start: INT, end: INT>>, item_ids ARRAY<STRING>"
_BYTES_PER_ENTRY = 48


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Flag matches of ``window`` consecutive words from a benchmark item (``item_id``, ``text``).

    A shorter item yields one window, and an item with no words or null text yields none. Adds the
    columns ``n_words``; ``hit_words``, the code-point span of each matched word; ``item_ids``, the
    matched items, sorted as strings; and ``contaminated``.

    Each row is evaluated on its own text, so null ids, duplicate ids and duplicate rows are
    preserved. Null text has no words. Items that share an id are treated as one item, and a null
    item id is reported as the empty string. With an empty benchmark, no documents are flagged.
    """
    sc = documents.sparkSession.sparkContext
    with Workspace(documents.sparkSession) as workspace:
        windows = workspace.store(_extract_windows(benchmark, window))
        entry_bytes = (
            octet_length("window") + octet_length("item_id") + _BYTES_PER_ENTRY
        )
        n_partitions = windows.agg(total(entry_bytes)).first()[0] // part_bytes + 1
        partition_expr = pmod(xxhash64("window", "item_id"), lit(n_partitions))

        def broadcast_index(partition: int) -> Broadcast:
            return sc.broadcast(
                _WindowIndex(windows.filter(partition_expr == partition).toArrow())
            )

        other_hits = []
        for partition in range(1, n_partitions):
            index = broadcast_index(partition)
            matched = _search(documents, index).filter(size("hit_words") > 0)
            hits = matched.select(document_key().alias("key"), "hit_words", "item_ids")
            other_hits.append(materialize_as_table(hits))
            index.destroy()
        annotated = _search(documents, broadcast_index(0))
    if other_hits:
        annotated = _merge_hits(annotated, reduce(DataFrame.unionByName, other_hits))
    return annotated.withColumn("contaminated", size("hit_words") > 0)


def _extract_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with a space on either side of each word."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in split_batches(batches):
            words = arrays.TokenizedTexts(block["text"], arrays.NOT_ALPHANUMERIC)
            row_indices, starts, ends = words.windows(window)
            windows = arrays.copy_slices(words.joined.tobytes(), starts - 1, ends + 1)
            yield [block["item_id"].take(row_indices), windows]

    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, text().alias("text"))
    return map_batches(
        items, generate_windows, "item_id STRING, window BINARY"
    ).distinct()


def _search(documents: DataFrame, index: Broadcast) -> DataFrame:
    return add_computed_columns(
        documents, lambda texts: index.value.search(texts), _HITS_SCHEMA
    )


def _merge_hits(annotated: DataFrame, hits: DataFrame) -> DataFrame:
    columns = ("hit_words", "item_ids")
    hits_by_key = hits.groupBy("key").agg(
        *(flatten(collect_set(c)).alias(c) for c in columns)
    )

    def merge_field(row: Column, name: str) -> Column:
        combined = array_union(row[name], coalesce(name, row[name]))
        return row.withField(name, sort_array(combined))

    merged = reduce(merge_field, columns, col("row")).alias("row")
    return (
        join_attributes(annotated, document_key(), hits_by_key)
        .select(merged)
        .select("row.*")
    )


class _WindowIndex:
    """An inverted index from distinct windows to the benchmark items that contain them."""

    def __init__(self, pairs: pa.Table) -> None:
        self._item_ids = pc.unique(pairs["item_id"]).sort()
        windows = pairs["window"].combine_chunks().dictionary_encode()
        window_ids = windows.indices.to_numpy()
        self._patterns = PatternSet(windows.dictionary)
        self._items = pc.index_in(pairs["item_id"], self._item_ids).to_numpy()[
            np.argsort(window_ids)
        ]
        self._n_items = np.bincount(window_ids)
        self._first_item = arrays.lengths_to_offsets(self._n_items)

    def search(self, texts: pa.Array) -> list:
        words = arrays.TokenizedTexts(texts, arrays.NOT_ALPHANUMERIC)
        starts, window_ids = self._patterns.find(words.joined)
        start_words = np.searchsorted(words.bounds, starts)
        end_words = np.searchsorted(
            words.bounds, starts + self._patterns.lengths[window_ids] - 1
        )
        row_indices = arrays.find_segment_indices(words.first, start_words)
        in_bounds = end_words <= words.first[row_indices + 1]

        hit_words = np.unique(
            arrays.concat_ranges(
                start_words[in_bounds], (end_words - start_words)[in_bounds]
            )
        )
        start, end = words.spans(hit_words, hit_words)
        spans = arrays.build_struct_array(start=start, end=end)

        row_indices, window_ids = np.unique(
            [row_indices[in_bounds], window_ids[in_bounds]], axis=1
        )
        n_items = self._n_items[window_ids]
        items = self._items[arrays.concat_ranges(self._first_item[window_ids], n_items)]
        row_indices, items = np.unique([np.repeat(row_indices, n_items), items], axis=1)
        return [
            words.counts,
            arrays.build_list_array(
                arrays.find_segment_indices(words.first, hit_words), len(texts), spans
            ),
            arrays.build_list_array(
                row_indices, len(texts), self._item_ids.take(items)
            ),
        ]
