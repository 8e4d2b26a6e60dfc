"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfsight.plans import (
    count_classifier,
    discovery,
    loading,
    ratings,
    streams,
    tfidf_classifier,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        loading,
        ratings,
        count_classifier,
        tfidf_classifier,
        discovery,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and name[0] != "_"
}
