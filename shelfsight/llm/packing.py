"""Pack tokenized documents into fixed-capacity training sequences.

Uses the Sum of Squares heuristic (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the
sum-of-squares algorithm for bin packing", JACM 2006). If ``N(g)`` is the number of open sequences
with room for exactly ``g`` more tokens, each piece is placed to minimize the sum of ``N(g)^2``.
This keeps many gap sizes available, so later pieces often find an exact fit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfsight.llm import arrays, tokenizing
from shelfsight.llm.documents import split_batches, doc_id, map_batches, text
from shelfsight.sources.scratch import materialize_as_table

DOCUMENTS_PER_GROUP = 10_000

_PIECES_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)
_NO_FIT_COST = np.iinfo(np.int64).max


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    with_ids: bool = True,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and pack the pieces into sequences.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full length. Each piece has ``doc_id``, ``piece``, its ``start`` in the document,
    ``length``, ``ids_crc32``, ``ids`` (if ``with_ids`` is set), ``sequence_id`` and ``offset``.

    Every row is packed, including duplicates and rows with a null id. Null or empty text produces
    only ``end_id``. Other columns are ignored, and an empty input produces no pieces.
    """
    pieces = split_into_pieces(documents, tokenizer_file, end_id, capacity, with_ids)
    pieces = materialize_as_table(
        pieces.withColumn("row", monotonically_increasing_id())
    )
    n_groups = -(-pieces.filter(col("piece") == 0).count() // documents_per_group) or 1
    # Packing only needs lengths, so drop the large token id arrays and join them back afterwards.
    packed = pack_pieces(pieces.drop("ids"), capacity, n_groups)
    return (
        packed.join(pieces.select("row", "ids"), "row") if with_ids else packed
    ).drop("row")


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and split them into the pieces described in :func:`pack_documents`."""
    encoder = tokenizing.broadcast_encoder(
        documents.sparkSession, tokenizer_file, end_id
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in split_batches(batches, tokenizing.BLOCK_BYTES):
            ids, offsets = encoder.value.encode(block["text"])
            n_full, remainder = np.divmod(np.diff(offsets) - 1, capacity)
            row_indices = np.repeat(np.arange(len(block)), n_full + 1)
            piece_indices = arrays.concat_ranges(np.zeros_like(n_full), n_full + 1)
            end = remainder[row_indices] + 1 + piece_indices * capacity
            start = np.maximum(end - capacity, 0)
            piece_offsets = arrays.lengths_to_offsets(end - start)
            columns = [
                block["doc_id"].take(row_indices),
                piece_indices,
                start,
                end - start,
            ]
            columns.append(tokenizing.checksums(ids, piece_offsets))
            yield (
                [*columns, pa.ListArray.from_arrays(piece_offsets, ids)]
                if with_ids
                else columns
            )

    texts = documents.select(doc_id(), text().alias("text"))
    return map_batches(
        texts,
        tokenize_and_split,
        f"{_PIECES_SCHEMA}, ids ARRAY<INT>" if with_ids else _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int, n_groups: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. The result is independent of the input partitioning.

    Pieces are hash-partitioned into groups so that each group has a similar length distribution.
    Each group is then streamed through its own packer in descending order of length.
    """
    key_columns = ["doc_id", "piece", "ids_crc32"]
    sorted_pieces = (
        pieces.withColumn("group", pmod(xxhash64(*key_columns), lit(n_groups)))
        .repartition("group")
        .sortWithinPartitions("group", desc("length"), *key_columns)
        .withColumn("group_length", F.sum("length").over(Window.partitionBy("group")))
    )
    n_columns = len(pieces.columns)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current_group = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            columns = (
                batch.select(["group", "group_length", "length"]).to_pydict().values()
            )
            for group, group_length, length in zip(*columns):
                if group != current_group:
                    current_group = group
                    packer = SumOfSquaresPacker(capacity, group_length)
                sequence_index, offset = packer.place(length)
                sequence_ids.append(sequence_index * n_groups + group)
                offsets.append(offset)
            yield [*batch.columns[:n_columns], sequence_ids, offsets]

    placement_schema = StructType.fromDDL("sequence_id BIGINT, offset BIGINT")
    return map_batches(
        sorted_pieces, pack_partition, StructType([*pieces.schema, *placement_schema])
    )


class SumOfSquaresPacker:
    """Online Sum of Squares bin packer that breaks ties by tightest fit.

    Opening a new sequence is a candidate until the minimum sequence count for ``total_length`` is
    reached. After that, one is opened only when a piece fits in no existing sequence.
    """

    def __init__(self, capacity: int, total_length: int) -> None:
        self._capacity = capacity
        self._n_needed = -(-total_length // capacity)
        self._n_sequences = 0
        self._n_open = np.zeros(capacity, np.int64)
        self._open = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence")
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence_index = self._n_sequences
            self._n_sequences += 1
        else:
            sequence_index = self._open[gap].pop()
            self._n_open[gap] -= 1
        if gap > length:
            self._open[gap - length].append(sequence_index)
            self._n_open[gap - length] += 1
        return sequence_index, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        if length == self._capacity:
            return length
        # costs[i] is the change in the sum of squares when a gap of length + i shrinks to i.
        costs = 2 * self._n_open[: self._capacity - length + 1] + 1
        costs[0] = 0
        gap_counts = self._n_open[length:]
        costs[:-1] = np.where(
            gap_counts > 0, costs[:-1] - 2 * gap_counts + 1, _NO_FIT_COST
        )
        if self._n_sequences >= self._n_needed:
            costs[-1] = _NO_FIT_COST - 1
        return length + int(costs.argmin())


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
