"""ORC storage for a tokenized corpus, supporting streaming for training and point lookups::

    folder/shards/part-*.orc   doc_id, shard, offset, n_tokens, ids; ascending by doc_id
    folder/manifest/           one row per file, written last

Integers are run-length encoded. Each stripe can be read by a separate task, and has a row index and
Bloom filters on ``doc_id``. Lookups prune files using the manifest, stripes using their statistics,
and row groups using the row index and Bloom filters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, lit, xxhash64

from shelfsight.llm import tokenizing
from shelfsight.llm.documents import split_batches, doc_id, map_batches, text
from shelfsight.operators.joins import broadcast_if_small

_SHARDS_SCHEMA = (
    "doc_id BIGINT, shard INT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)
_MANIFEST_SCHEMA = (
    "shard INT, file_name STRING, first_doc_id BIGINT, last_doc_id BIGINT, "
    "n_documents BIGINT, n_tokens BIGINT, start BIGINT"
)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by :func:`write_token_files`."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each file's id range, counts, and token offset in the corpus (``start``)."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).orc(f"{self.folder}/manifest")

    def read(self) -> DataFrame:
        """Read ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids``."""
        return self._scan([f"{self.folder}/shards"])

    def lookup(self, doc_ids: Sequence[int]) -> DataFrame:
        """Read the given documents like :meth:`read`, opening only files that may contain them."""
        requested_ids = lit(list(doc_ids)).cast("array<long>")
        first = col("first_doc_id")
        last = col("last_doc_id")
        may_contain = exists(requested_ids, lambda x: x.between(first, last))
        files = self.manifest().filter(may_contain).select("file_name").collect()
        df = self._scan([f"{self.folder}/shards/{name}" for (name,) in files])
        return df.filter(col("doc_id").isin(list(doc_ids)))

    def _scan(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.schema(_SHARDS_SCHEMA).orc(paths)
        shard_starts = broadcast_if_small(self.manifest().select("shard", "start"))
        start = (col("start") + col("offset")).alias("start")
        return df.join(shard_starts, "shard").select("doc_id", start, "n_tokens", "ids")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
) -> TokenFiles:
    """Tokenize each full text, append ``end_id``, and write the results to a new folder.

    All rows are written, including duplicates. Null or empty text is encoded as ``end_id`` alone.
    Null ids sort first, and rows with equal ids are ordered by a hash of their text. Other columns
    are ignored. Empty input produces files that read back as empty.
    """
    spark = documents.sparkSession
    encoder = tokenizing.broadcast_encoder(spark, tokenizer_file, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in split_batches(batches, tokenizing.BLOCK_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            location = [
                np.full(len(batch), shard),
                tokens_written + offsets[:-1],
                np.diff(offsets),
            ]
            yield [batch["doc_id"], *location, pa.ListArray.from_arrays(offsets, ids)]
            tokens_written += len(ids)

    # Sort before encoding, since Spark evaluates the input of a sort twice in order to sample it.
    sorted_df = documents.select(doc_id(), text().alias("text")).orderBy(
        "doc_id", xxhash64("text")
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": 0,
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_batches(sorted_df, encode, _SHARDS_SCHEMA).write.options(**options).orc(
        f"{folder}/shards"
    )
    _build_manifest(
        spark.read.schema(_SHARDS_SCHEMA).orc(f"{folder}/shards")
    ).write.orc(f"{folder}/manifest")
    return TokenFiles(spark, folder)


def _build_manifest(shards: DataFrame) -> DataFrame:
    """Build the manifest without reading ``ids``. The global window sees only one row per file."""
    files = shards.groupBy("shard", col("_metadata.file_name").alias("file_name")).agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    return files.withColumn("start", cumulative_tokens - col("n_tokens"))
