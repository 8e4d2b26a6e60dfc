"""Block-partitioned reading history for iterations that alternate between users and books.

Users and books are each hash-partitioned into blocks of bounded size. The order of the books shared
by each user block and book block is fixed once, up front. The links then stay cached in place, and
each iteration shuffles only compressed counts in that order. This costs at most a few bytes per
link and needs no keys or broadcasts, regardless of catalogue size.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsight import settings
from shelfsight.operators.joins import Salting
from shelfsight.session import configure_worker_pythonpath
from shelfsight.sources.scratch import Workspace

_LINKS_PER_BLOCK = 500_000
_BLOCKS_PER_TASK = 2
# Enough blocks for hashing to distribute even a small history evenly across tasks.
_MIN_BLOCKS = 64
_NO_TASTE = -1

# Offsets i and i + 1 delimit the books that a block shares with its i-th partner block.
_BLOCK_BASE_SCHEMA = (
    "block INT, partners ARRAY<INT>, offsets ARRAY<INT>, books ARRAY<INT>"
)
_BOOK_BLOCKS_SCHEMA = f"{_BLOCK_BASE_SCHEMA}, isbns ARRAY<STRING>"
_USER_BLOCKS_SCHEMA = (
    f"{_BLOCK_BASE_SCHEMA}, isbns ARRAY<ARRAY<STRING>>, user_ids ARRAY<STRING>, split_ids ARRAY<STRING>, "
    "n_read ARRAY<INT>, tastes ARRAY<INT>"
)
_TASTES_SCHEMA = "block INT, tastes ARRAY<INT>, split_ids ARRAY<STRING>, split_sums ARRAY<ARRAY<BIGINT>>"
_COUNTS_SCHEMA = "block INT, sender INT, small BINARY, large ARRAY<BIGINT>"
_READERS_SCHEMA = "n_readers BIGINT, readers ARRAY<BIGINT>"

Columns = dict[str, pa.Array | np.ndarray | list]


class ReadingBlocks:
    """Distinct ``user_id`` and ``isbn`` links, with the initial ``taste`` of the ``seeded`` users.

    The methods exchange materialized tables with one row per block: *tastes* holds the users' group
    assignments, and *counts* the books' reader counts by group. Hot-key users are split across
    several blocks, so their assignments are passed separately in ``split_tastes``. Materialize the
    final results before leaving the ``with`` block.
    """

    def __init__(
        self, history: DataFrame, seeded: DataFrame, n_groups: int, workspace: Workspace
    ) -> None:
        spark = history.sparkSession
        configure_worker_pythonpath(spark)
        n_required_blocks = math.ceil(history.count() / _LINKS_PER_BLOCK)
        self._partitions = max(
            settings.get_fixed_partition_count(spark),
            n_required_blocks // _BLOCKS_PER_TASK,
        )
        self._n_groups = n_groups
        self._workspace = workspace

        def hash_to_block(*key_cols: str) -> Column:
            return pmod(
                xxhash64(*key_cols), lit(max(n_required_blocks, _MIN_BLOCKS))
            ).cast("int")

        salting = Salting.measure(history, "user_id")
        block = hash_to_block(*salting.join_columns).alias("block")
        is_split = lit(False) if salting.hot_keys is None else col("_salt") > 0
        links = salting.deal(history).select(
            block,
            hash_to_block("isbn").alias("partner"),
            is_split.alias("is_split"),
            "user_id",
            "isbn",
        )
        seeded = salting.copy(seeded).select(block, "user_id", "taste")
        # Materialize both sides so that their indices stay stable if a cached block is lost.
        self._users = workspace.store(
            self._per_block(
                _index_users, self._arranged(links), seeded, _USER_BLOCKS_SCHEMA
            )
        )
        self._books = workspace.store(self._book_blocks())
        self._user_links = self._arranged(
            self._users.drop("isbns", "user_ids", "tastes")
        ).persist()
        self._book_links = self._arranged(self._books.drop("isbns")).persist()

    def __enter__(self) -> "ReadingBlocks":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._user_links.unpersist()
        self._book_links.unpersist()

    def first_counts(self) -> DataFrame:
        """Compute the initial reader counts from the seeded users only."""
        return self.count(self._users.select("block", "tastes"), {})

    def count(self, tastes: DataFrame, split_tastes: Mapping[str, int]) -> DataFrame:
        """Count each book's readers by group, pre-aggregating per block to limit bestseller skew."""
        count_readers = partial(
            _count_in_block, split_tastes=split_tastes, width=self._n_groups
        )
        subtotals = self._per_block(
            count_readers, self._user_links, tastes, _COUNTS_SCHEMA
        )
        sum_subtotals = partial(_sum_subtotals, width=self._n_groups)
        return self._workspace.store(
            self._per_block(sum_subtotals, self._book_links, subtotals, _COUNTS_SCHEMA)
        )

    def regroup(
        self, counts: DataFrame, weigh: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Assign each user to the group with the highest total score over the books they have read.

        Ties go to the lowest group index. ``weigh`` converts counts to integer scores, with one row
        per book and one column per group.
        """
        distribute_counts = partial(_distribute_counts, width=self._n_groups)
        user_block_counts = self._per_block(
            distribute_counts, self._book_links, counts, _COUNTS_SCHEMA
        )
        assign_tastes = partial(_assign_tastes, weigh=weigh, width=self._n_groups)
        return self._workspace.store(
            self._per_block(
                assign_tastes, self._user_links, user_block_counts, _TASTES_SCHEMA
            )
        )

    @staticmethod
    def split_evidence(tastes: DataFrame) -> DataFrame:
        """Return ``user_id`` and the group scores (``evidence``) for each part of a split user."""
        partial_scores = tastes.select(inline(arrays_zip("split_ids", "split_sums")))
        return partial_scores.toDF("user_id", "evidence")

    def members(self, tastes: DataFrame, split_tastes: Mapping[str, int]) -> DataFrame:
        """Return one row per user, with ``user_id``, ``n_read`` and ``taste``."""
        user_lookup = self._arranged(
            self._users.select("block", "user_ids", "split_ids", "n_read")
        )
        schema = "user_id STRING, n_read BIGINT, taste INT, is_split BOOLEAN"
        decoded_users = self._workspace.store(
            self._per_block(
                partial(_decode_users, split_tastes=split_tastes),
                user_lookup,
                tastes,
                schema,
            )
        )
        unsplit_users = decoded_users.where(~col("is_split")).drop("is_split")
        split_users = decoded_users.where("is_split").groupBy("user_id", "taste")
        return unsplit_users.unionByName(
            split_users.agg(F.sum("n_read").alias("n_read"))
        )

    def readers(self, counts: DataFrame) -> DataFrame:
        """Return one row per book, with ``isbn``, ``n_readers`` and its ``readers`` by group."""
        isbn_lookup = self._arranged(self._books.select("block", "isbns"))
        decode_books = partial(_decode_books, width=self._n_groups)
        return self._per_block(
            decode_books, isbn_lookup, counts, f"isbn STRING, {_READERS_SCHEMA}"
        )

    def unnamed_readers(self, counts: DataFrame) -> DataFrame:
        """Return the rows of :meth:`readers` without ``isbn``, which avoids a shuffle."""
        width = self._n_groups
        schema = _arrow_schema(_READERS_SCHEMA)

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    columns = _reader_columns(
                        _unpack_counts(batch.slice(row_index, 1), width)
                    )
                    yield pa.record_batch(columns).cast(schema)

        return counts.mapInArrow(unpack_batches, _READERS_SCHEMA)

    def _book_blocks(self) -> DataFrame:
        shared_books = self._users.select(
            "block", inline(arrays_zip("partners", "isbns"))
        )
        by_block = self._arranged(
            shared_books.toDF("sender", "block", "isbns")
        ).groupBy("block")
        schema = _arrow_schema(_BOOK_BLOCKS_SCHEMA)

        def build_index(rows: pa.Table) -> pa.Table:
            return pa.table(_index_books(rows)).cast(schema)

        return by_block.applyInArrow(build_index, _BOOK_BLOCKS_SCHEMA)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._partitions, "block").sortWithinPartitions("block")

    def _per_block(
        self,
        block_fn: Callable[[pa.Table, pa.Table], Columns],
        partitioned_blocks: DataFrame,
        incoming: DataFrame,
        ddl: str,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and its cogrouped rows, shuffling only ``incoming``."""
        schema = _arrow_schema(ddl)

        def process_block(block: pa.Table, rows: pa.Table) -> pa.Table:
            return (
                pa.table(block_fn(block, rows)).cast(schema)
                if len(block)
                else schema.empty_table()
            )

        cogrouped = partitioned_blocks.groupBy("block").cogroup(
            self._arranged(incoming).groupBy("block")
        )
        return cogrouped.applyInArrow(process_block, ddl)


def _index_users(links: pa.Table, seeded: pa.Table) -> Columns:
    """Index books in partner order, and users with split users first. ``books`` is in user order."""
    links = links.sort_by("partner")
    isbns = pc.unique(links["isbn"])
    book_indices = pc.index_in(links["isbn"], isbns).to_numpy()
    partners, partner_starts = np.unique(links["partner"].to_numpy(), return_index=True)
    offsets = np.append(book_indices[partner_starts], len(isbns))
    split_ids = pc.unique(links["user_id"].filter(links["is_split"]))
    user_ids = pc.unique(pa.chunked_array([split_ids, *links["user_id"].chunks]))
    user_indices = pc.index_in(links["user_id"], user_ids).to_numpy()
    tastes = (
        seeded["taste"].combine_chunks().take(pc.index_in(user_ids, seeded["user_id"]))
    )
    return _block_row(
        links,
        partners=partners,
        offsets=offsets,
        books=book_indices[np.argsort(user_indices, kind="stable")],
        isbns=pa.ListArray.from_arrays(offsets, isbns),
        user_ids=user_ids,
        split_ids=split_ids,
        n_read=np.bincount(user_indices),
        tastes=tastes.fill_null(_NO_TASTE),
    )


def _index_books(shared_books: pa.Table) -> Columns:
    """Index the books referenced by user blocks. ``books`` is in partner order."""
    shared_books = shared_books.sort_by("sender")
    referenced_isbns = pc.list_flatten(shared_books["isbns"])
    isbns = pc.unique(referenced_isbns)
    return _block_row(
        shared_books,
        partners=shared_books["sender"].to_numpy(),
        offsets=np.append(
            0, np.cumsum(pc.list_value_length(shared_books["isbns"]).to_numpy())
        ),
        books=pc.index_in(referenced_isbns, isbns).to_numpy(),
        isbns=isbns,
    )


def _count_in_block(
    block: pa.Table, tastes: pa.Table, split_tastes: Mapping[str, int], width: int
) -> Columns:
    link_tastes = np.repeat(
        _merge_split_tastes(block, tastes, split_tastes), _numbers(block, "n_read")
    )
    flat_indices = (_numbers(block, "books") * width + link_tastes)[
        link_tastes != _NO_TASTE
    ]
    n_books = _numbers(block, "offsets")[-1]
    return _pack_for_partners(
        block, np.bincount(flat_indices, minlength=n_books * width).reshape(-1, width)
    )


def _sum_subtotals(block: pa.Table, subtotals: pa.Table, width: int) -> Columns:
    book_indices = _numbers(block, "books")
    counts = np.zeros((book_indices.max() + 1, width), np.int64)
    for group_totals, group_subtotals in zip(
        counts.T, _unpack_counts(subtotals, width).T
    ):
        np.add.at(group_totals, book_indices, group_subtotals)
    return _pack_counts(block, block["block"].to_numpy(), [counts])


def _distribute_counts(block: pa.Table, counts: pa.Table, width: int) -> Columns:
    return _pack_for_partners(
        block, _unpack_counts(counts, width)[_numbers(block, "books")]
    )


def _assign_tastes(
    block: pa.Table,
    counts: pa.Table,
    weigh: Callable[[np.ndarray], np.ndarray],
    width: int,
) -> Columns:
    link_scores = weigh(_unpack_counts(counts, width))[_numbers(block, "books")]
    n_read = _numbers(block, "n_read")
    split_ids = _get_list_values(block, "split_ids")
    user_scores = np.add.reduceat(
        link_scores, np.cumsum(n_read) - n_read, dtype=np.int64
    )
    split_sums = _to_list_array(user_scores[: len(split_ids)])
    return _block_row(
        block,
        tastes=user_scores.argmax(axis=1),
        split_ids=split_ids,
        split_sums=split_sums,
    )


def _decode_users(
    block: pa.Table, tastes: pa.Table, split_tastes: Mapping[str, int]
) -> Columns:
    user_ids = _get_list_values(block, "user_ids")
    return {
        "user_id": user_ids,
        "n_read": _get_list_values(block, "n_read"),
        "taste": _merge_split_tastes(block, tastes, split_tastes),
        "is_split": pc.is_in(user_ids, _get_list_values(block, "split_ids")),
    }


def _decode_books(block: pa.Table, counts: pa.Table, width: int) -> Columns:
    return {
        "isbn": _get_list_values(block, "isbns"),
        **_reader_columns(_unpack_counts(counts, width)),
    }


def _reader_columns(counts: np.ndarray) -> Columns:
    return {"n_readers": counts.sum(axis=1), "readers": _to_list_array(counts)}


def _merge_split_tastes(
    block: pa.Table, tastes: pa.Table, split_tastes: Mapping[str, int]
) -> np.ndarray:
    assignments = _numbers(tastes, "tastes")
    for user_index, user_id in enumerate(
        _get_list_values(block, "split_ids").to_pylist()
    ):
        assignments[user_index] = split_tastes.get(user_id, assignments[user_index])
    return assignments


def _pack_for_partners(block: pa.Table, counts: np.ndarray) -> Columns:
    chunks = np.split(counts, _numbers(block, "offsets")[1:-1])
    return _pack_counts(block, _numbers(block, "partners"), chunks)


def _pack_counts(
    block: pa.Table, target_block_ids: np.ndarray, chunks: Sequence[np.ndarray]
) -> Columns:
    """Pack counts as compressed bytes, one row per target block; values >= 255 go in ``large``."""
    return {
        "block": target_block_ids,
        "sender": pa.repeat(block["block"][0], len(chunks)),
        "small": [
            zlib.compress(np.minimum(chunk, 255).astype(np.uint8), 1)
            for chunk in chunks
        ],
        "large": [chunk[chunk >= 255] for chunk in chunks],
    }


def _unpack_counts(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Decompress packed counts and stack them into one matrix in sender order."""
    rows = rows.sort_by("sender")
    capped_counts = np.frombuffer(
        b"".join(map(zlib.decompress, rows["small"].to_pylist())), np.uint8
    )
    counts = capped_counts.astype(np.int64)
    counts[capped_counts == 255] = pc.list_flatten(rows["large"]).to_numpy()
    return counts.reshape(-1, width)


def _block_row(rows: pa.Table, **arrays: pa.Array | np.ndarray) -> Columns:
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()
    }
    return {"block": rows["block"][:1], **list_columns}


def _get_list_values(block: pa.Table, col_name: str) -> pa.Array:
    return block[col_name][0].values


def _numbers(block: pa.Table, col_name: str) -> np.ndarray:
    return _get_list_values(block, col_name).to_numpy().astype(np.int64)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
