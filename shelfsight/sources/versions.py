"""Versioned outputs with atomic commits.

Each run writes a new directory, then commits it by creating an empty marker file named after it::

    output/v00000002-9f3c51aa/...
    output/_commits/00000002/v00000002-9f3c51aa[@TAG]

Readers only see committed versions, so after a failed run the previous version stays current and
the partial output is ignored. Version numbers are consecutive, so the latest can be found without a
full listing. Nothing is renamed, overwritten or deleted, which makes this safe on object stores and
for readers of an older version. Each output supports only one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import count, takewhile
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from shelfsight.sources import filesystem


@dataclass(frozen=True)
class Version:
    """A committed output version, with its directory and writer-supplied tag."""

    number: int
    folder: str
    tag: str


def history(spark: SparkSession, output: str) -> list[Version]:
    """Return the committed versions of an output, oldest first."""
    return list(
        takewhile(bool, (_read_version(spark, output, number) for number in count(1)))
    )


def find_latest_version(
    spark: SparkSession, output: str, known_version: int = 0
) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none.

    Uses exponential search from ``known_version``, which must be 0 or an existing version number.
    """

    def is_missing(number: int) -> bool:
        return _read_version(spark, output, number) is None

    step = 1
    while not is_missing(known_version + step):
        known_version = known_version + step
        step = 2 * step
    known_version += bisect_left(
        range(known_version + 1, known_version + step), True, key=is_missing
    )
    return _read_version(spark, output, known_version)


def latest(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest committed version."""
    version = find_latest_version(spark, output)
    if not version:
        raise FileNotFoundError(f"{output} holds no complete output")
    return version.folder


def publish(
    spark: SparkSession, output: str, tag: str = ""
) -> AbstractContextManager[str]:
    """Yield a new output path and commit it as the latest version if the block succeeds."""
    return publish_after(find_latest_version(spark, output), spark, output, tag)


@contextmanager
def publish_after(
    previous: Version | None, spark: SparkSession, output: str, tag: str = ""
) -> Iterator[str]:
    """Like :func:`publish`, but fail to commit if ``previous`` is no longer the latest version."""
    number = previous.number + 1 if previous else 1
    dir_name = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
    yield f"{output}/{dir_name}"
    if _read_version(spark, output, number):
        raise RuntimeError(
            f"another writer changed {output} meanwhile; run the job again"
        )
    marker = f"{dir_name}@{quote(tag, safe='')}" if tag else dir_name
    filesystem.create_file(spark, f"{output}/_commits/{number:08d}/{marker}")


def _read_version(spark: SparkSession, output: str, number: int) -> Version | None:
    for marker in filesystem.list_names(spark, f"{output}/_commits/{number:08d}"):
        dir_name, _, tag = marker.partition("@")
        return Version(number, f"{output}/{dir_name}", unquote(tag))
    return None
