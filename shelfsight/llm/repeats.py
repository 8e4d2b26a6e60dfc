"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted most significant digit (MSD) first, up to the window length. Those still tied at
that depth are exactly the duplicate windows.

Equal windows must be sorted by the same task, so each is partitioned by its *anchor*: the minimum
hash of its fixed-length substrings (a minimizer). Adjacent windows usually share an anchor and are
shuffled as one snippet, so the text is shuffled about four times rather than once per window.
Hashes are only used for partitioning; equality is checked on the bytes. A hot anchor is split and
sorted in parts. The first occurrences in each part are then sorted again with the anchor length
doubled, until the anchor covers the whole window.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)

from shelfsight import settings
from shelfsight.llm import arrays
from shelfsight.llm.documents import (
    add_computed_columns,
    add_attributes,
    document_key,
    map_batches,
    text,
)
from shelfsight.operators.joins import Salting
from shelfsight.sources.scratch import Workspace, materialize_as_table

SNIPPETS_PER_SORT = 8192

_SNIPPETS_PER_SALT = 2048
_WINDOWS_PER_SNIPPET = 128
_WINDOWS_PER_BATCH = 1 << 16
_DIGIT_BYTES = 4
_MAX_DOC_ID = np.iinfo(np.int64).max

_POSITION_SCHEMA = "doc_id BIGINT, content BIGINT, start INT"
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeats(
    documents: DataFrame,
    window: int = 100,
    n_waves: int = 3,
    snippets_per_sort: int = SNIPPETS_PER_SORT,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Matches never cross document
    boundaries and are evaluated on the original text. Adds ``removed``, the maximal removed spans
    as UTF-8 byte offsets, and ``kept_bytes``, which may contain partial characters.

    Anchors are processed in ``n_waves`` passes, so that only a fraction of the shuffle data is on
    disk at a time.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    if window < 2 or snippets_per_sort < 2:
        raise ValueError(
            "a window needs at least two bytes, and a sort at least two snippets"
        )
    pending = documents.select(
        document_key().alias("key"), text().cast("binary").alias("bytes")
    )
    pending = pending.select("key.*", lit(0).alias("start"), "bytes")
    sort = partial(_sort_snippets, window=window, max_rows=snippets_per_sort)
    anchor_bytes, repeats = -(-window // 4), []
    with Workspace(documents.sparkSession) as workspace:
        while not repeats or not pending.isEmpty():
            extract = partial(
                _extract_snippets, window=window, anchor_bytes=anchor_bytes
            )
            salting = Salting.measure(pending, "anchor", extract, _SNIPPETS_PER_SALT)
            waves = (
                extract(pending, wave=wave, n_waves=n_waves) for wave in range(n_waves)
            )
            results = _union(
                [workspace.store(sort(snippets, salting)) for snippets in waves]
            )
            repeats.append(results.filter(col("bytes").isNull()))
            pending = results.filter(col("bytes").isNotNull()).drop("end")
            anchor_bytes, n_waves = min(2 * anchor_bytes, window), 1
        spans = materialize_as_table(_merge_spans(_union(repeats)))
    annotated = add_attributes(documents, document_key(), spans)
    annotated = annotated.withColumn(
        "removed", coalesce("removed", array().cast(_SPANS_TYPE))
    )
    return add_computed_columns(
        annotated, _remove_spans, "kept_bytes BINARY", col("removed")
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _extract_snippets(
    stretches: DataFrame,
    window: int,
    anchor_bytes: int,
    wave: int = 0,
    n_waves: int = 1,
) -> DataFrame:
    """Split text spans into snippets keyed by anchor, with each window in exactly one snippet."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            data, offsets = arrays.flatten(batch["bytes"])
            shifts = batch["start"].to_numpy() - offsets[:-1]
            for base in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
                chunk = data[base : base + _WINDOWS_PER_BATCH + window - 1]
                bounds = offsets - base
                anchors = _sliding_min(
                    arrays.hash_ngrams(chunk, anchor_bytes), window - anchor_bytes + 1
                )
                is_first = arrays.change_mask(anchors)
                is_first[bounds[(bounds >= 0) & (bounds < len(anchors))]] = True
                starts = _split_long_runs(np.flatnonzero(is_first), len(anchors))
                rows = arrays.find_segment_indices(bounds, starts)
                ends = np.append(starts[1:], len(anchors)) + window - 1
                ends = np.minimum(ends, bounds[rows + 1])
                keep = (ends - starts >= window) & (anchors[starts] % n_waves == wave)
                starts = starts[keep]
                ends = ends[keep]
                rows = rows[keep]
                yield [
                    *batch.select(["doc_id", "content"]).take(rows).columns,
                    starts + base + shifts[rows],
                    arrays.copy_slices(chunk.tobytes(), starts, ends),
                    anchors[starts].view(np.int64),
                ]

    return map_batches(
        stretches, extract, f"{_POSITION_SCHEMA}, bytes BINARY, anchor BIGINT"
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of every ``width`` consecutive values by repeated doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _split_long_runs(starts: np.ndarray, end: int) -> np.ndarray:
    """Add split points to long runs, which occur in periodic text, to limit the snippet size."""
    n_parts = -(-np.diff(starts, append=end) // _WINDOWS_PER_SNIPPET)
    part_indices = arrays.concat_ranges(np.zeros_like(starts), n_parts)
    return np.repeat(starts, n_parts) + part_indices * _WINDOWS_PER_SNIPPET


def _sort_snippets(
    snippets: DataFrame, salting: Salting, window: int, max_rows: int
) -> DataFrame:
    """Return the spans of duplicate and unresolved windows. Only the latter have ``bytes`` set."""
    is_split = lit(False) if salting.hot_keys is None else col("_salt") > 0
    sorted_snippets = (
        salting.deal(snippets)
        .repartition(
            settings.get_fixed_partition_count(snippets.sparkSession),
            *salting.join_columns,
        )
        .sortWithinPartitions("anchor")
        .select(*snippets.columns, is_split.alias("is_split"))
    )

    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, is_truncated in arrays.rebatch_by_group(batches, "anchor", max_rows):
            is_partial = is_truncated | batch["is_split"].to_numpy(zero_copy_only=False)
            yield from _find_repeats(batch, is_partial, window)

    return map_batches(
        sorted_snippets, sort_batches, f"{_POSITION_SCHEMA}, end INT, bytes BINARY"
    )


def _find_repeats(
    snippets: pa.RecordBatch, is_partial: np.ndarray, window: int
) -> Iterator[list]:
    data, offsets = arrays.flatten(snippets["bytes"])
    shifts = snippets["start"].to_numpy() - offsets[:-1]
    n_windows = np.diff(offsets) - window + 1
    suffixes = arrays.concat_ranges(offsets[:-1], n_windows)
    anchors = np.repeat(
        np.cumsum(arrays.change_mask(snippets["anchor"].to_numpy())), n_windows
    )
    duplicates, groups = find_duplicate_suffixes(data, suffixes, anchors, window)

    rows = arrays.find_segment_indices(offsets, duplicates)
    positions = _document_ranks(snippets)[rows] << 32 | duplicates + shifts[rows]
    earliest = np.minimum.reduceat(
        positions, np.flatnonzero(arrays.change_mask(groups))
    )
    is_repeat, is_unresolved = np.zeros((2, len(data)), bool)
    is_repeat[duplicates[positions > earliest[groups]]] = True
    is_unresolved[suffixes[np.repeat(is_partial, n_windows)]] = True

    buffer = data.tobytes()
    for mask in (is_repeat, is_unresolved & ~is_repeat):
        starts, ends = arrays.find_true_runs(mask)
        if len(starts):
            ends = ends + window - 1
            rows = arrays.find_segment_indices(offsets, starts)
            span_bytes = (
                [None] * len(rows)
                if mask is is_repeat
                else arrays.copy_slices(buffer, starts, ends)
            )
            key_columns = snippets.select(["doc_id", "content"]).take(rows).columns
            yield [*key_columns, starts + shifts[rows], ends + shifts[rows], span_bytes]


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find suffixes in each group that share their first ``depth`` bytes, using MSD radix sort.

    A suffix is dropped as soon as its prefix is unique. Returns the remaining suffixes in sorted
    order, and the zero-based id of each one's duplicate group.
    """
    digits = arrays.read_sliding_integers(data, ">u4").astype(np.uint32)
    for offset in range(0, depth, _DIGIT_BYTES):
        if not len(suffixes):
            break
        excess_bits = 8 * max(offset + _DIGIT_BYTES - depth, 0)
        keys = groups << 32 | digits[suffixes + offset] >> excess_bits
        order = np.argsort(keys, kind="stable")
        is_first = arrays.change_mask(keys[order])
        is_tied = ~(is_first & np.append(is_first[1:], True))
        suffixes = suffixes[order[is_tied]]
        groups = np.cumsum(is_first[is_tied]) - 1
    return suffixes, groups


def _document_ranks(snippets: pa.RecordBatch) -> np.ndarray:
    """Return the dense rank of each snippet's document, by id (nulls last) and content hash."""
    ids = snippets["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    hashes = snippets["content"].to_numpy()
    order = np.lexsort([hashes, ids])
    ranks = np.empty(len(snippets), np.int64)
    ranks[order] = np.cumsum(
        arrays.change_mask(ids[order]) | arrays.change_mask(hashes[order])
    )
    return ranks


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one ``removed`` array per document ``key``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            rows, starts, ends = _flatten_spans(batch["spans"])
            max_ends = np.maximum.accumulate(rows << 32 | ends)
            run_starts = np.flatnonzero(
                np.append(True, (rows << 32 | starts)[1:] > max_ends[:-1])
            )
            merged = arrays.build_struct_array(
                start=starts[run_starts], end=np.maximum.reduceat(ends, run_starts)
            )
            yield [
                *batch.columns[:2],
                arrays.build_list_array(rows[run_starts], len(batch), merged),
            ]

    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    grouped = repeats.groupBy("doc_id", "content").agg(sorted_spans)
    merged = map_batches(
        grouped, merge, f"doc_id BIGINT, content BIGINT, removed {_SPANS_TYPE}"
    )
    return merged.select(struct("doc_id", "content").alias("key"), "removed")


def _remove_spans(texts: pa.Array, removed: pa.ListArray) -> list:
    data, offsets = arrays.flatten(texts)
    rows, starts, ends = _flatten_spans(removed)
    kept_bytes = np.delete(
        data, arrays.concat_ranges(offsets[rows] + starts, ends - starts)
    )
    n_removed = np.bincount(rows, ends - starts, len(texts))
    return [
        arrays.split_at_offsets(
            kept_bytes, offsets - arrays.lengths_to_offsets(n_removed)
        )
    ]


def _flatten_spans(spans: pa.ListArray) -> list[np.ndarray]:
    """Return the row index, start and end of every span as flat arrays."""
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths())
    return [rows, *(bound.to_numpy() for bound in spans.flatten().flatten())]
