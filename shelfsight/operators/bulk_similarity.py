"""Blocked cosine similarity for books rated by several bulk accounts.

Almost every pair of these books is a candidate, so the books are partitioned into tiles to avoid
generating a row per pair. Each pair of tiles forms a block of the similarity matrix. A block
receives the bulk accounts' ratings for both tiles, multiplies them as matrices, and emits only each
book's top-k neighbours. A book's global top k is a subset of its per-block results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    struct,
    when,
)

from shelfsight import settings
from shelfsight.session import configure_worker_pythonpath

COSINE_DECIMALS = 9

_RESULT_SCHEMA = "isbn STRING, other_isbn STRING, n_common BIGINT, cosine DOUBLE"
_READERS_PER_BATCH = 256


def find_top_neighbors(
    entries: DataFrame, pairs: DataFrame, k: int, min_common: int, tile_size: int
) -> DataFrame:
    """Return up to ``k`` neighbours per book and block.

    The output columns are ``isbn``, ``other_isbn``, ``n_common`` and ``cosine``.

    ``entries`` holds the bulk accounts' ratings as ``reader``, ``seat`` and ``value`` (divided by
    the book's norm). ``pairs`` holds all other readers' contributions to ``n_common`` and
    ``cosine`` for ``seat_a`` and ``seat_b``. Each seat column gives a book's matrix position as a
    struct of ``tile``, ``slot`` and ``isbn``, with slots in ascending ISBN order.
    """
    spark = entries.sparkSession
    configure_worker_pythonpath(spark)
    tile_ratings = entries.groupBy("reader", "seat.tile").agg(
        collect_list(struct("seat", "value")).alias("shelf")
    )
    tiles_by_reader = tile_ratings.groupBy("reader").agg(
        collect_list("tile").alias("tiles")
    )
    reader_tiles = (
        tiles_by_reader.withColumn("tile", explode("tiles"))
        .repartition(settings.get_fixed_partition_count(spark), "reader", "tile")
        .hint("merge")
    )
    replicated = tile_ratings.join(reader_tiles, ["reader", "tile"]).withColumn(
        "partner", explode("tiles")
    )
    low = least("seat_a", "seat_b")
    high = greatest("seat_a", "seat_b")
    pair = struct(low.alias("low"), high.alias("high"), "n_common", "cosine").alias(
        "pair"
    )

    def build_block_key(tile_a: Column, tile_b: Column) -> list[Column]:
        return [
            least(tile_a, tile_b).alias("row"),
            greatest(tile_a, tile_b).alias("column"),
        ]

    def get_tile_ratings(side: str) -> Column:
        return first(when(col("tile") == col(side), col("shelf")), ignorenulls=True)

    def score_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _SimilarityBlock(tile_size)
        for batch in batches:
            block.add(batch)
        yield from block.best(k, min_common)

    return (
        replicated.select(
            *build_block_key(col("tile"), col("partner")), "reader", "tile", "shelf"
        )
        .groupBy("row", "column", "reader")
        .agg(
            get_tile_ratings("row").alias("left"),
            get_tile_ratings("column").alias("right"),
        )
        .unionByName(
            pairs.select(*build_block_key(low["tile"], high["tile"]), pair),
            allowMissingColumns=True,
        )
        # Use a fixed partition count: Spark underestimates the cost of these few expensive rows.
        .repartition(settings.get_fixed_partition_count(spark), "row", "column")
        .groupBy("row", "column")
        .applyInArrow(score_block, _RESULT_SCHEMA)
    )


class _SimilarityBlock:
    """Accumulates common-reader counts and cosine similarities between the books of two tiles."""

    def __init__(self, size: int) -> None:
        self._n_common, self._cosines = np.zeros((2, size, size))
        self._isbns = np.full((2, size), None)
        self._size, self._is_diagonal = size, False

    def add(self, batch: pa.RecordBatch) -> None:
        self._is_diagonal = batch["row"][0] == batch["column"][0]
        low, high, n_common, cosine = batch["pair"].drop_null().flatten()
        for pair in [(low, high), (high, low)][: 1 + self._is_diagonal]:
            indices = tuple(
                self._slots(side, positions) for side, positions in enumerate(pair)
            )
            self._n_common[indices] += n_common.to_numpy()
            self._cosines[indices] += cosine.to_numpy()

        tile_ratings = batch.select(["left", "right"]).drop_null()
        for start in range(0, len(tile_ratings), _READERS_PER_BATCH):
            chunk = tile_ratings[start : start + _READERS_PER_BATCH]
            (left_mask, left), (right_mask, right) = map(
                self._matrices, (0, 1), chunk.columns
            )
            self._n_common += left_mask.T @ right_mask
            self._cosines += left.T @ right

    def best(self, k: int, min_common: int) -> Iterator[pa.RecordBatch]:
        if self._is_diagonal:
            np.fill_diagonal(self._n_common, 0)
        scores = np.rint(self._cosines * 10.0**COSINE_DECIMALS) * self._size
        scores[self._n_common < min_common] = -np.inf
        matrices = scores, self._n_common, self._cosines
        for side in range(1 if self._is_diagonal else 2):
            side_scores, n_common, cosines = (
                matrix.T if side else matrix for matrix in matrices
            )
            sort_keys = np.subtract(np.arange(self._size), side_scores, order="C")
            neighbor_idx = np.argpartition(sort_keys, min(k, self._size) - 1)[:, :k]
            book_idx, top_k_idx = np.nonzero(
                np.take_along_axis(sort_keys, neighbor_idx, axis=1) < np.inf
            )
            neighbor_idx = neighbor_idx[book_idx, top_k_idx]
            columns = [
                pa.array(self._isbns[side, book_idx], pa.string()),
                pa.array(self._isbns[1 - side, neighbor_idx], pa.string()),
                n_common[book_idx, neighbor_idx].astype(np.int64),
                cosines[book_idx, neighbor_idx],
            ]
            yield pa.record_batch(columns, ["isbn", "other_isbn", "n_common", "cosine"])

    def _slots(self, side: int, positions: pa.StructArray) -> np.ndarray:
        _, slots, isbns = (
            field.to_numpy(zero_copy_only=False) for field in positions.flatten()
        )
        self._isbns[side, slots] = isbns
        return slots

    def _matrices(
        self, side: int, tile_ratings: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build two dense reader-by-slot matrices: a 0/1 rating mask and the rating values."""
        positions, values = tile_ratings.flatten().flatten()
        reader_idx = np.repeat(
            np.arange(len(tile_ratings)), tile_ratings.value_lengths()
        )
        indices = reader_idx, self._slots(side, positions)
        is_rated, rating_matrix = np.zeros((2, len(tile_ratings), self._size))
        is_rated[indices], rating_matrix[indices] = 1, values.to_numpy()
        return is_rated, rating_matrix
