"""Model persistence: a Parquet parameter table and a JSON settings file, published together."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfsight.sources import filesystem, versions


def save_model(parameters: DataFrame, settings: dict[str, Any], location: str) -> None:
    """Publish a new version of the model at ``location``."""
    spark = parameters.sparkSession
    with versions.publish(spark, location) as folder:
        parameters.write.parquet(f"{folder}/parameters")
        metadata = {**settings, "schema": parameters.schema.toDDL()}
        filesystem.create_file(
            spark, f"{folder}/settings.json", json.dumps(metadata, indent=2)
        )


def read_model_kind(spark: SparkSession, location: str) -> str:
    """Return the kind of the latest model saved at ``location``."""
    return _read_settings(spark, _latest_folder(spark, location))["kind"]


def load_model(
    spark: SparkSession, location: str, kind: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Load the latest version's parameters and settings, raising if its kind is not ``kind``."""
    folder = _latest_folder(spark, location)
    settings = _read_settings(spark, folder)
    if settings["kind"] != kind:
        raise ValueError(
            f"{location} holds a {settings['kind']} model, not a {kind} model"
        )
    return (
        spark.read.schema(settings["schema"]).parquet(f"{folder}/parameters"),
        settings,
    )


def _latest_folder(spark: SparkSession, location: str) -> str:
    """Resolve the latest version from a model location or a job output containing a ``model``."""
    folder = versions.latest(spark, location)
    nested_version = versions.find_latest_version(spark, f"{folder}/model")
    return nested_version.folder if nested_version else folder


def _read_settings(spark: SparkSession, folder: str) -> dict[str, Any]:
    return json.loads(filesystem.read_file(spark, f"{folder}/settings.json"))
