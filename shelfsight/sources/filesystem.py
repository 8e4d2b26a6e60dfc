"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a regular file."""
    fs, path = resolve(spark, location)
    return fs.isFile(path)


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, path = resolve(spark, pattern)
    return bool(fs.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if the folder does not exist."""
    fs, path = resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def create_file(spark: SparkSession, location: str, content: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, path = resolve(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_file(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
