"""Merge a dump into the stored ratings, users and books tables and report the changes.

Each target version contains full snapshots of ``users`` and ``books``, the appended ``ratings``,
and the parsed ``dump`` with its quarantined lines. A single commit marker makes the update atomic
across all three tables. The marker stores a digest of the dump to detect duplicate deliveries.
"""

import hashlib
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, try_divide

from shelfsight.concurrency import run_concurrently
from shelfsight.functions.numbers import content_digest, total
from shelfsight.operators.joins import salted_join
from shelfsight.operators.ratings import filter_rated
from shelfsight.operators.upsert import upsert
from shelfsight.sources import dumps, versions
from shelfsight.sources.scratch import Workspace
from shelfsight.sources.tables import write_table
from shelfsight.sources.text_files import read_numbered_lines

# Report section -> (dimension table joined to ratings, grouping column).
_SECTIONS = {
    "location": (dumps.USERS, "location"),
    "author": (dumps.BOOKS, "book_author"),
}


def create_target(tables: Mapping[str, DataFrame], target_path: str) -> None:
    """Publish ``ratings``, ``users`` and ``books`` as the initial version of the merge target."""
    spark = tables["ratings"].sparkSession
    with versions.publish_after(None, spark, target_path) as version_dir:
        writes = (
            partial(tables[kind].write.parquet, f"{version_dir}/{kind}")
            for kind in dumps.LAYOUTS
        )
        run_concurrently(spark, *writes)


def read_target(
    spark: SparkSession, target_path: str, version_number: int | None = None
) -> dict[str, DataFrame]:
    """Return the three tables keyed by name, as of the given version (the latest by default)."""
    version_dirs = [
        version.folder
        for version in versions.history(spark, target_path)[:version_number]
    ]
    if not version_dirs:
        raise FileNotFoundError(f"{target_path} holds no tables to merge into")

    def read_table(layout: dumps.DumpLayout) -> DataFrame:
        source_dirs = version_dirs[-1:] if layout.key else version_dirs
        return spark.read.schema(layout.ddl).parquet(
            *(f"{d}/{layout.kind}" for d in source_dirs)
        )

    return {kind: read_table(layout) for kind, layout in dumps.LAYOUTS.items()}


def run(
    spark: SparkSession,
    source_paths: Mapping[str, str],
    target_path: str,
    output: str,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Merge the ``ratings``, ``users`` and ``books`` files into the target and publish the report.

    Ratings are appended. Users and books are upserted using the last line for each key. Reapplying
    a dump leaves the tables unchanged and reproduces its original report.
    """
    with Workspace(spark) as workspace:
        read_source = partial(
            read_numbered_lines, spark, encoding=encoding, workspace=workspace
        )
        lines = run_concurrently(
            spark, *(partial(read_source, source_paths[kind]) for kind in dumps.LAYOUTS)
        )
        version_number = _merge_if_new(dict(zip(dumps.LAYOUTS, lines)), target_path)
    before, after = (
        read_target(spark, target_path, n) for n in (version_number - 1, version_number)
    )
    version_dir = versions.history(spark, target_path)[version_number - 1].folder
    new_ratings = spark.read.schema(dumps.RATINGS.ddl).parquet(f"{version_dir}/ratings")
    ratings = filter_rated(_union_old_and_new(before["ratings"], new_ratings))
    sections = []
    for section, (layout, group_col) in _SECTIONS.items():
        dimension_df = _union_old_and_new(before[layout.kind], after[layout.kind])
        metrics = _compare_before_after(ratings, dimension_df, layout.key, group_col)
        sections.append(metrics.select(lit(section).alias("section"), "*"))
    with versions.publish(spark, output) as version_dir:
        return write_table(reduce(DataFrame.unionByName, sections), version_dir)


def _merge_if_new(lines_by_kind: Mapping[str, DataFrame], target_path: str) -> int:
    """Merge the dump unless already applied, and return the version number that introduced it."""
    spark = lines_by_kind["ratings"].sparkSession
    digests = [
        df.agg(content_digest("line_id", "line")).first()[0]
        for df in lines_by_kind.values()
    ]
    dump_digest = hashlib.sha256(" ".join(digests).encode()).hexdigest()
    history = versions.history(spark, target_path)
    for version in history:
        if version.tag == dump_digest:
            return version.number

    current_tables = read_target(spark, target_path, len(history))
    with versions.publish_after(
        history[-1], spark, target_path, dump_digest
    ) as version_dir:

        def merge_table(layout: dumps.DumpLayout) -> None:
            dump = dumps.store(
                lines_by_kind[layout.kind], layout, f"{version_dir}/dump/{layout.kind}"
            )
            df = dump.rows()
            if layout.key:
                df = upsert(
                    current_tables[layout.kind],
                    dump.rows("line_id"),
                    layout.key,
                    "line_id",
                )
            df.drop("action").write.parquet(f"{version_dir}/{layout.kind}")

        run_concurrently(
            spark, *(partial(merge_table, layout) for layout in dumps.LAYOUTS.values())
        )
    return len(history) + 1


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )


def _compare_before_after(
    ratings: DataFrame, dimension_df: DataFrame, join_key: str, group_col: str
) -> DataFrame:
    """Compute rating counts and averages per group before and after the merge.

    Old ratings are joined to the old dimension snapshot and all ratings to the new one. The
    ratings are aggregated only once.
    """
    is_new = col("is_new")
    totals = ratings.groupBy(join_key).agg(
        count_if(~is_new).alias("n_old"),
        count("*").alias("n_all"),
        total("book_rating", ~is_new).alias("sum_old"),
        F.sum("book_rating").alias("sum_all"),
    )
    n_before = total("n_old", ~is_new)
    n_after = total("n_all", is_new)
    # An upsert keeps a key's rows or replaces them with one, so counting each old row twice is
    # enough to detect skewed keys.
    old_keys = dimension_df.filter(~is_new).select(
        explode(array(join_key, join_key)).alias(join_key)
    )
    return (
        salted_join(
            dimension_df.select(join_key, group_col, "is_new"),
            totals,
            join_key,
            keys_like=old_keys,
        )
        .groupBy(col(group_col).alias("item"))
        .agg(
            n_before.alias("n_before"),
            n_after.alias("n_after"),
            try_divide(total("sum_old", ~is_new), n_before).alias("avg_before"),
            try_divide(total("sum_all", is_new), n_after).alias("avg_after"),
        )
        .filter(col("n_before") + col("n_after") > 0)
    )
