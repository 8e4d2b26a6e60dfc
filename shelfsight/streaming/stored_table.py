"""The exactly-once Parquet sink used by the streaming jobs."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfsight.sources import filesystem, versions

_DEFAULT_PARTITION = "all"


@dataclass
class IncrementalTable:
    """A table that commits each micro-batch exactly once, based on its batch ID.

    Each batch is written as a new part. Compaction is tiered: once a level has ``fan_in`` parts,
    they are merged into one part at the next level, so both the part count and the write
    amplification grow only logarithmically with the number of batches.

    ``combine`` reduces rows to one per key, for example by summing them or keeping the latest;
    without it, batches are appended. If ``day`` is set, the table is partitioned by date, and
    reads scan only the requested partitions.
    """

    spark: SparkSession
    location: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    day: Column | None = None
    fan_in: int = 8
    _known_version: int = field(default=0, init=False)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the current snapshot. Later batches do not change the returned DataFrame."""
        parts = self._state()[2]
        selected_days = list(parts) if days is None else map(str, days)
        return self._merged([path for day in selected_days for _, path in parts[day]])

    def upsert(
        self, df: DataFrame, batch_id: int, days: Iterable[date] | None = None
    ) -> None:
        """Merge in rows that are already unique per key, skipping previously committed batches.

        If the table is partitioned by ``day``, ``days`` must include every date in ``df``.
        """
        version, last_batch_id, parts = self._state()
        if batch_id <= last_batch_id:
            return
        levels = dict.fromkeys(
            [_DEFAULT_PARTITION] if self.day is None else map(str, days), 0
        )
        paths_to_compact = []
        for day in levels:
            while (
                len(level_parts := [p for p in parts[day] if p[0] == levels[day]])
                >= self.fan_in - 1
            ):
                paths_to_compact += [path for _, path in level_parts]
                parts[day] = [part for part in parts[day] if part not in level_parts]
                levels[day] += 1
        if paths_to_compact:
            df = self._merged(paths_to_compact, df).hint("rebalance")

        with versions.publish_after(version, self.spark, self.location) as folder:
            output_df = df.withColumn(
                "day", lit(_DEFAULT_PARTITION) if self.day is None else self.day
            )
            output_df.write.partitionBy("day").parquet(folder)
            for name in filesystem.list_names(self.spark, folder):
                if day := name.partition("day=")[2]:
                    parts[day].append(
                        [levels[day], f"{folder.rpartition('/')[2]}/{name}"]
                    )
            manifest = json.dumps({"batch_id": batch_id, "parts": parts})
            filesystem.create_file(self.spark, f"{folder}/_parts.json", manifest)

    def superseded_folders(self) -> list[str]:
        """Return the old version folders that the latest manifest no longer references."""
        previous_versions = versions.history(self.spark, self.location)[:-1]
        paths = (path for parts in self._state()[2].values() for _, path in parts)
        referenced_folders = {
            f"{self.location}/{path.partition('/')[0]}" for path in paths
        }
        return [
            version.folder
            for version in previous_versions
            if version.folder not in referenced_folders
        ]

    def _state(self) -> tuple[versions.Version | None, int, dict[str, list]]:
        """Return the latest version, its batch ID, and the level and path of each part by day."""
        version = versions.find_latest_version(
            self.spark, self.location, self._known_version
        )
        if not version:
            return None, -1, defaultdict(list)
        self._known_version = version.number
        manifest = json.loads(
            filesystem.read_file(self.spark, f"{version.folder}/_parts.json")
        )
        return version, manifest["batch_id"], defaultdict(list, manifest["parts"])

    def _merged(self, paths: list[str], new_df: DataFrame | None = None) -> DataFrame:
        folders = (f"{self.location}/{path}" for path in paths)
        df = self.spark.read.schema(self.schema).parquet(*folders)
        if new_df is not None:
            df = df.unionByName(new_df)
        return (
            self.combine(df)
            if self.combine and (len(paths) > 1 or new_df is not None)
            else df
        )
