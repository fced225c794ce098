"""History tables in which each load overwrites only selected date partitions."""

from __future__ import annotations

import os
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillboard.files import create_empty_file, matching_names
from tillboard.sinks.folders import VersionFolders
from tillboard.sinks.snapshots import conform_to_schema, partitioned_writer
from tillboard.sources.schemas import Schema, to_ddl


class DailyTable:
    """A Parquet table partitioned by date. Each partition is read from its latest version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        schema: Schema,
        day_column: str,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.day_column = day_column
        self.versions = VersionFolders(spark, path)

    def replace_days(self, df: DataFrame, covered: Collection[date | str] = ()) -> None:
        """Overwrite the date partitions in ``df``, and clear any ``covered`` dates absent from it.

        All affected partitions are published atomically. Other partitions are left untouched.
        """
        writer = partitioned_writer(
            conform_to_schema(df, self.schema, self.versions.path), self.day_column
        )
        version_dir = self.versions.write(
            writer.format("parquet"), self.versions.next_number()
        )
        for day in set(covered):
            create_empty_file(
                self.spark, f"{version_dir}/{self.day_column}={day}/_covered"
            )
        self.versions.publish(version_dir)

    def reload(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the given days with ``df``, or the whole table if ``days`` is empty."""
        self.replace_days(df, covered=days or list(self._loads_per_day()))

    def read(self) -> DataFrame:
        """Read all date partitions. Filters on the date column benefit from partition pruning."""
        reader = self.spark.read.schema(to_ddl(self.schema))
        latest_paths = [paths[-1] for paths in self._loads_per_day().values()]
        if latest_paths:
            reader = reader.option("basePath", self.versions.path)
        return reader.parquet(*latest_paths).select(*self.schema)

    def superseded(self) -> list[str]:
        """List obsolete partition directories that can be deleted once no reader is using them."""
        return [path for paths in self._loads_per_day().values() for path in paths[:-1]]

    def _loads_per_day(self) -> dict[str, list[str]]:
        """Map each date to its partition directories in published versions, oldest first."""
        root = self.versions.path
        published_dirs = set(self.versions.published())
        paths_by_day: dict[str, list[str]] = {}
        for name in matching_names(self.spark, root, f"version=*/{self.day_column}=*"):
            version_dir, day_dir = name.split("/")
            if f"{root}/{version_dir}" in published_dirs:
                paths_by_day.setdefault(day_dir.partition("=")[2], []).append(
                    f"{root}/{name}"
                )
        return paths_by_day
