"""Near-duplicate document detection using SimHash and the pigeonring principle.

Fingerprints are divided into a ring of ``m`` segments. If two differ in at most ``d`` bits, there
is a segment from which every chain of ``l`` consecutive segments has at most ``l * d / m``
differing bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search",
VLDB 2018). Such a chain begins with several equal segments in one of a few arrangements. These are
the blocking keys for candidate pairs; the rest of the chain prunes them before the full comparison.

A large cluster of near duplicates skews a few buckets. These are repeatedly split on additional
bits without losing any matches, so the work is not quadratic in the cluster size.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfsight import settings
from shelfsight.llm import arrays
from shelfsight.llm.documents import (
    add_computed_columns,
    join_attributes,
    document_key,
    map_batches,
)
from shelfsight.operators.components import connected_components
from shelfsight.operators.joins import lookup_join, salted_join
from shelfsight.sources.scratch import Workspace, materialize_as_table

# Buckets with more fingerprints than this are split into tiles and compared in separate tasks.
TILE_SIZE = 1024

_BITS = 64
_SEED = 42
_SHINGLES_PER_STEP = 1 << 15
_SAMPLED_PER_TILE = 32


@dataclass(frozen=True)
class SegmentRing:
    """The segment layout of a fingerprint. All layouts find the same matches.

    A bucket key consists of ``key_segments`` equal segments, by default 32 bits in 24 arrangements.
    Well beyond four billion documents, use five segments (40 bits) to keep the buckets small.
    """

    max_distance: int = 3
    n_segments: int = 8
    key_segments: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.key_segments <= self.n_segments - self.max_distance:
            raise ValueError(
                "a key needs between 1 and n_segments - max_distance segments"
            )

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def mask(self, start: int, offsets: tuple[int, ...] | range) -> int:
        """Return the bitmask of the segments at the given ``offsets`` from ``start``."""
        bounds = [
            segment * _BITS // self.n_segments for segment in range(self.n_segments + 1)
        ]
        segments = ((start + offset) % self.n_segments for offset in offsets)
        return sum(
            (1 << bounds[segment + 1]) - (1 << bounds[segment]) for segment in segments
        )

    def keys(self) -> list[tuple[int, int]]:
        """Return the start and bitmask of every arrangement of a chain's first equal segments."""

        def iter_arrangements(
            matched: tuple[int, ...], offset: int
        ) -> Iterator[tuple[int, ...]]:
            if len(matched) == self.key_segments:
                yield matched
                return
            yield from iter_arrangements((*matched, offset), offset + 1)
            if offset + 1 - len(matched) <= self.budget(offset + 1):
                yield from iter_arrangements(matched, offset + 1)

        combinations = product(range(self.n_segments), iter_arrangements((), 0))
        return [(start, self.mask(start, matched)) for start, matched in combinations]

    def stripes(self, depth: int) -> list[int]:
        """Return ``max_distance + 1`` disjoint masks, so a matching pair agrees on at least one.

        Each mask covers a share of every segment, and the bits are reassigned at each depth.
        """
        rng = random.Random(depth)
        n = self.max_distance + 1
        stripe_ids = [
            stripe for _ in range(0, _BITS, n) for stripe in rng.sample(range(n), n)
        ]
        return [
            sum(1 << b for b in range(_BITS) if stripe_ids[b] == stripe)
            for stripe in range(n)
        ]


def add_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the 64-bit ``fingerprint``: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    forms a single shingle. A text that is null or has no words gets the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        words = arrays.TokenizedTexts(texts, arrays.WHITESPACE)
        joined, (rows, starts, ends) = words.joined.tobytes(), words.windows(
            shingle_words
        )
        bit_counts = np.zeros((len(texts), _BITS), np.int32)
        for offset in range(0, len(rows), _SHINGLES_PER_STEP):
            chunk = slice(offset, offset + _SHINGLES_PER_STEP)
            shingles = arrays.copy_slices(joined, starts[chunk], ends[chunk])
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
            )
            bits = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, _BITS)
                .astype(np.uint16)
            )
            row_starts = np.flatnonzero(arrays.change_mask(rows[chunk]))
            # Sum four 16-bit counters at a time; a chunk is too small to overflow them.
            sums = np.add.reduceat(bits.view(np.uint64), row_starts)
            bit_counts[rows[chunk][row_starts]] += sums.view(np.uint16)
        majority = 2 * bit_counts > np.bincount(rows, minlength=len(texts))[:, None]
        return [np.packbits(majority).view(np.int64)]

    return add_computed_columns(documents, compute_fingerprints, "fingerprint BIGINT")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    ring: SegmentRing = SegmentRing(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's lowest id.

    Fingerprints are linked if their Hamming distance is at most ``ring.max_distance``. Null and
    empty texts are linked like any others. Every row gets a result, including duplicates and rows
    with null ids; ``component_id`` is null if all ids in the group are. Other columns are ignored.
    """
    members = _assign_groups(documents, shingle_words, ring, tile_size)
    return members.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, ring: SegmentRing = SegmentRing()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text and then by the other columns.
    """
    members = _assign_groups(documents, shingle_words, ring, TILE_SIZE)
    duplicate_keys = materialize_as_table(
        members.groupBy("key", (col("key") == col("first")).alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
        .drop("count")
    )
    rows = join_attributes(documents, document_key(), duplicate_keys)
    deduped = rows.filter(col("is_first").isNull()).select("row")
    if not duplicate_keys.filter("is_first").isEmpty():
        first_row = min_by("row", col("row").cast("string")).alias("row")
        deduped = deduped.unionByName(
            rows.filter("is_first").groupBy("key").agg(first_row).drop("key")
        )
    return deduped.select("row.*")


def _assign_groups(
    documents: DataFrame, shingle_words: int, ring: SegmentRing, tile_size: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its group's ``first`` row."""
    hashed = add_fingerprints(documents, shingle_words)
    rows = materialize_as_table(
        hashed.select(document_key().alias("key"), "fingerprint")
    )
    rank = struct(col("key.doc_id").isNull().alias("has_no_id"), "key")
    with Workspace(documents.sparkSession) as workspace:
        distinct = workspace.store(
            rows.groupBy("fingerprint").agg(
                F.min(rank).alias("rank"), F.count("*").alias("n_rows")
            )
        )
        edges = link_fingerprints(distinct.select("fingerprint"), ring, tile_size)
        roots = connected_components(edges).toDF("fingerprint", "root")
        grouped = workspace.store(
            distinct.join(roots, "fingerprint", "left")
            .filter(col("root").isNotNull() | (col("n_rows") > 1))
            .select(
                "fingerprint", "rank", coalesce("root", "fingerprint").alias("root")
            )
        )
        first_keys = grouped.groupBy("root").agg(F.min("rank")["key"].alias("first"))
        group_lookup = materialize_as_table(
            salted_join(grouped.drop("rank"), first_keys, "root").drop("root")
        )
    members = salted_join(rows, group_lookup, "fingerprint", "left")
    return members.withColumn("first", coalesce("first", "key"))


def link_fingerprints(
    fingerprints: DataFrame,
    ring: SegmentRing = SegmentRing(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return near-duplicate edges (``a``, ``b``) for a materialized table's distinct fingerprints.

    Each task emits a spanning forest instead of all matching pairs, which preserves connectivity.
    """
    n_tiles = coalesce("n_tiles", lit(1))
    tile = pmod(xxhash64("fingerprint"), n_tiles)
    cell = xxhash64("bucket", least(tile, "other_tile"), greatest(tile, "other_tile"))
    cells = (
        _assign_buckets(fingerprints, ring, tile_size)
        .withColumn("other_tile", explode(sequence(lit(0), n_tiles - 1)))
        .select(cell.alias("cell"), "start", "fingerprint")
        .repartition(
            settings.get_fixed_partition_count(fingerprints.sparkSession), "cell"
        )
        # A total ordering ensures that a retried task emits the same forest.
        .sortWithinPartitions("cell", "fingerprint")
    )
    return map_batches(
        cells, lambda batches: _find_spanning_edges(batches, ring), "a BIGINT, b BIGINT"
    )


def _assign_buckets(
    fingerprints: DataFrame, ring: SegmentRing, tile_size: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and ``bucket``, with the ``start`` of the bucket's chain.

    ``n_tiles`` is null for a bucket that fits in one tile. Sampling determines which buckets are
    split and tiled, but does not affect the result: matching fingerprints are always compared.
    """
    keys = [
        struct(lit(s).alias("start"), _long_literal(m).alias("mask"))
        for s, m in ring.keys()
    ]
    masked = col("fingerprint").bitwiseAND(col("mask"))

    def add_bucket_id(df: DataFrame, parent_column: str) -> DataFrame:
        bucket = xxhash64(parent_column, "mask", masked).alias("bucket")
        return df.select("fingerprint", "start", bucket)

    def assign_initial_buckets(df: DataFrame) -> DataFrame:
        return add_bucket_id(df.select("fingerprint", inline(array(*keys))), "start")

    def split_buckets(df: DataFrame, skewed: DataFrame, depth: int) -> DataFrame:
        stripes = array(*map(_long_literal, ring.stripes(depth)))
        masks = when(col("n_tiles").isNull(), array(_long_literal(0))).otherwise(
            stripes
        )
        joined = lookup_join(df, skewed, "bucket", "left")
        return add_bucket_id(joined.withColumn("mask", explode(masks)), "bucket")

    samples_per_tile = min(_SAMPLED_PER_TILE, tile_size)
    n_tiles = ceil(F.count("*") / samples_per_tile).alias("n_tiles")
    entries = assign_initial_buckets(fingerprints)
    # Identical fingerprints cannot be split, so deduplicate them to avoid counting them as skew.
    sample = assign_initial_buckets(
        fingerprints.sample(samples_per_tile / tile_size, seed=0).distinct()
    )
    for depth in count():
        large_buckets = materialize_as_table(
            sample.groupBy("bucket").agg(n_tiles).filter("n_tiles > 1")
        )
        # Splitting replicates a row once per stripe and tiling once per tile, so splitting is
        # cheaper when there are far more tiles than stripes.
        skewed = large_buckets.filter(col("n_tiles") > 2 * (ring.max_distance + 1))
        if skewed.isEmpty():
            return lookup_join(entries, large_buckets, "bucket", "left")
        entries = split_buckets(entries, skewed, depth)
        sample = split_buckets(sample, skewed, depth)


def _long_literal(bits: int) -> Column:
    return lit(np.uint64(bits).view(np.int64))


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[list]:
    segments = range(ring.n_segments)
    # Among chains with the same distance budget, only the longest needs to be checked.
    chain_masks = {
        ring.budget(length): np.array(
            [ring.mask(s, range(length)) for s in segments], np.uint64
        )
        for length in segments[1:]
    }
    for batch, _ in arrays.rebatch_by_group(batches, "cell"):
        cells, starts, fingerprints = (column.to_numpy() for column in batch.columns)
        cell_ends = np.searchsorted(cells, cells, "right")
        roots = np.arange(len(batch))
        active = np.arange(len(batch))
        offset = 1
        while len(active := active[active + offset < cell_ends[active]]):
            left = active[roots[active] != roots[active + offset]]
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            for budget, masks in chain_masks.items():
                is_candidate = (
                    np.bitwise_count(diff_bits & masks[starts[left]]) <= budget
                )
                left = left[is_candidate]
                diff_bits = diff_bits[is_candidate]
            left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
            _union_components(roots, left, left + offset)
            offset += 1
        linked = np.flatnonzero(roots != np.arange(len(batch)))
        if len(linked):
            yield [fingerprints[linked], fingerprints[roots[linked]]]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each node pair's union-find trees in place, pointing every node directly at its root."""
    while (roots[left] != roots[right]).any():
        lower, higher = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
