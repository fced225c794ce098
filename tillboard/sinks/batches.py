"""Incremental tables whose write cost scales with batch size rather than table size.

Each batch is written to a directory named after its batch ID. A retried batch replaces its earlier
attempt, and ``read(before=batch_id)`` returns the same data to both attempts.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillboard.operators.joins import null_safe_semi_join, null_safe_anti_join
from tillboard.sinks.folders import VersionFolders
from tillboard.sinks.snapshots import SnapshotTable, conform_to_schema
from tillboard.sources.schemas import Schema, to_ddl


class AppendTable:
    """An append-only table with exactly-once batch writes."""

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, schema: Schema
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.versions = VersionFolders(spark, path)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append one batch and return its rows as read back from storage."""
        df = conform_to_schema(df, self.schema, self.versions.path)
        batch_dir = self.versions.write(df.write.format("parquet"), batch_id)
        self.versions.publish(batch_dir)
        return self.read_folders([batch_dir])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        return self.read_folders(self.versions.published(before))

    def read_folders(self, batch_dirs: Iterable[str]) -> DataFrame:
        """Read the given batch directories."""
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*batch_dirs)


class UpsertTable:
    """A merge-on-read table that supports upserts and deletes by key.

    It consists of a snapshot and a changelog. Every ``fold_every`` batches the changes are
    compacted into a new snapshot, which bounds both the directories and the versions per key that
    a reader must scan. Key comparisons are null-safe.
    """

    DELETED = "deleted"

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        schema: Schema,
        key: Sequence[str],
        partition_by: str | None = None,
        fold_every: int = 16,
    ) -> None:
        self.schema = schema
        self.key = list(key)
        self.fold_every = fold_every
        self.snapshot = SnapshotTable(spark, f"{path}/snapshot", schema, partition_by)
        self.changes = AppendTable(
            spark,
            f"{path}/changes",
            {**schema, self.DELETED: "boolean", "batch": "bigint"},
        )

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 if the table has never been written."""
        return max(
            self.snapshot.versions.next_number(), self.changes.versions.next_number()
        )

    def load(self, df: DataFrame) -> None:
        """Overwrite the whole table. Duplicate rows for a key remain until its next upsert."""
        self.snapshot.publish(df, self.next_batch())

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Replace all rows for the keys in ``df`` with the incoming rows not marked ``deleted``.

        The ``deleted`` column is optional. Returns the batch as read back from storage.
        """
        if self.DELETED not in df.columns:
            df = df.withColumn(self.DELETED, F.lit(False))
        stored_df = self.changes.append(
            df.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )
        _, change_dirs = self._parts()
        if len(change_dirs) >= self.fold_every:
            self.snapshot.publish(self.read(), batch_id)
        return stored_df

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        ``keys`` filters on the values of some or all key columns before changes are merged.
        """
        snapshot_id, change_dirs = self._parts(before)
        base_df = self.snapshot.read(snapshot_id + 1)
        changes_df = self.changes.read_folders(change_dirs)
        if keys is not None:
            base_df = null_safe_semi_join(base_df, keys)
            changes_df = null_safe_semi_join(changes_df, keys)
        if not change_dirs:
            return base_df
        if len(change_dirs) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(self.key).orderBy(F.desc("batch"))
            )
            changes_df = changes_df.withColumn("age", recency_rank).filter(
                F.col("age") == 1
            )
        upserts_df = changes_df.filter(~F.col(self.DELETED)).select(*self.schema)
        if snapshot_id < 0:
            return upserts_df
        return null_safe_anti_join(base_df, changes_df.select(self.key)).unionByName(
            upserts_df
        )

    def superseded(self) -> list[str]:
        """List obsolete directories that can be deleted once no reader is using them.

        The second-latest snapshot is retained because a retried batch may need to read it.
        """
        snapshots = self.snapshot.versions
        min_retained_id, _ = snapshots.latest(before=snapshots.latest()[0])
        tables = self.snapshot, self.changes
        return [
            path
            for table in tables
            for path in table.versions.attempts(min_retained_id)
        ]

    def _parts(self, before: int | None = None) -> tuple[int, list[str]]:
        """Return the latest snapshot's batch ID (-1 if none) and the later change directories."""
        snapshot_id, _ = self.snapshot.versions.latest(before)
        return snapshot_id, self.changes.versions.published(
            before, since=snapshot_id + 1
        )
