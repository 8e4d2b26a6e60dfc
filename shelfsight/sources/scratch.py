"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfsight import settings
from shelfsight.sources import filesystem
from shelfsight.sources.tables import write_table

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not settings.is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfsight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet and read the result back.

    A checkpoint inherits the size estimate of its source plan, and in iterative joins those
    estimates multiply until planning stalls. Parquet resets the estimate to the actual size.
    """
    return Workspace(df.sparkSession).store(df)


class Workspace:
    """Tracks intermediate tables so they can be deleted once downstream results are written.

    As a context manager, it deletes all remaining tables on exit, so results needed after the
    ``with`` block must be stored elsewhere. It can only delete directories that it allocated.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame | str, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def new_folder(self, prefix: str) -> str:
        """Return a unique scratch path that is cleaned up with the workspace."""
        path = new_scratch_path(self._spark, prefix)
        self._folders[path] = path
        return path

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, cleaning up its shuffle files."""
        path = new_scratch_path(self._spark, "table")
        with settings.by_default(self._spark, _SHUFFLE_CLEANUP_KEY, "true"):
            df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._folders[table] = path
        return table

    def store_split(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Store a DataFrame partitioned by a flag column to enable partition pruning.

        Tasks use concurrent writers to avoid a sort. The table is cleaned up with the workspace.
        """
        with (
            settings.by_default(self._spark, _SHUFFLE_CLEANUP_KEY, "true"),
            settings.by_default(self._spark, _MAX_CONCURRENT_WRITERS_KEY, "8"),
        ):
            return write_table(df, self.new_folder("table"), partition_col)

    def release(self, *tables: DataFrame | str) -> None:
        """Delete tables or paths returned by this workspace. They cannot be read afterwards."""
        for table in tables:
            fs, path = filesystem.resolve(self._spark, self._folders.pop(table))
            fs.delete(path, True)
