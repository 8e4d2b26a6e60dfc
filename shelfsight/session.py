"""SparkSession setup with recommended defaults. The library also works with any other session."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Outputs have few partition directories, so use concurrent writers to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shelfsight", config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master and resource sizing to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**_DEFAULT_CONFIG, **(config_overrides or {})}
    ).getOrCreate()


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add the library's location on the driver to the Python workers' ``PYTHONPATH``.

    This is enough on one machine. On a cluster, install the library or pass it in ``--py-files``.
    """
    worker_env = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
