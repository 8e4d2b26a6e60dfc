"""Streaming deduplication that processes each row once, even if it is redelivered or late.

Duplicates have identical timestamps, so the state table is partitioned by the date of one timestamp
column and each batch is checked only against the dates it contains. No watermark is needed, state
never expires, and the cost per batch does not grow with the age of the stream.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from shelfsight.operators.joins import broadcast_if_small
from shelfsight.sources.scratch import Workspace
from shelfsight.streaming.runner import start_foreach_batch
from shelfsight.streaming.stored_table import IncrementalTable

BatchHandler = Callable[[DataFrame, int], None]


def start_deduplicated_feed(
    feed: DataFrame,
    key_col: str,
    batch_handler: BatchHandler,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass rows with an unseen key to ``batch_handler``. The feed must have ``received_at``."""
    state_table = build_dedup_state_table(
        feed.select(key_col, "received_at"), "received_at", output
    )
    return start_deduplicated_stream(
        feed, [key_col], state_table, batch_handler, output, trigger_interval
    )


def build_dedup_state_table(
    df: DataFrame, timestamp_col: str, output: str
) -> IncrementalTable:
    """Build a deduplication state table with the schema of ``df``.

    The table is partitioned by the date of ``timestamp_col``, which must not contain nulls.
    """
    schema = df.schema.toNullable().toDDL()
    return IncrementalTable(
        df.sparkSession, f"{output}/seen", schema, day=to_date(timestamp_col)
    )


def start_deduplicated_stream(
    feed: DataFrame,
    key_cols: Sequence[str],
    state_table: IncrementalTable,
    batch_handler: BatchHandler,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass distinct rows with unseen keys to ``batch_handler``, then upsert them into the state.

    This order ensures that a batch replayed after a restart yields the same rows, unless it was
    already handled. ``batch_handler`` must therefore be idempotent and skip batches it has stored.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(batch_df.sparkSession) as workspace:
            new_df = workspace.store(batch_df.distinct())
            partition_dates = get_partition_dates(new_df, state_table)
            if not partition_dates:
                return
            state_df = state_table.read(partition_dates)
            if state_df.inputFiles():
                duplicates_df = state_df.join(
                    broadcast_if_small(new_df.select(*key_cols)), list(key_cols), "semi"
                )
                new_df = workspace.store(
                    new_df.join(duplicates_df, list(key_cols), "anti")
                )
            batch_handler(new_df, batch_id)
            state_table.upsert(
                new_df.select(*state_df.columns), batch_id, partition_dates
            )

    return start_foreach_batch(feed, process_batch, output, trigger_interval)


def get_partition_dates(df: DataFrame, table: IncrementalTable) -> list[date]:
    """Return the distinct date partitions of ``table`` that ``df`` would be written to."""
    partition_dates = [day for (day,) in df.select(table.day).distinct().collect()]
    if None in partition_dates:
        raise ValueError(f"a row lacks the time by which {table.location} is kept")
    return partition_dates
