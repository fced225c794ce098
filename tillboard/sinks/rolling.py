"""Keyed streaming tables whose per-batch cost does not grow with the number of past batches."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillboard.operators.joins import null_safe_semi_join, semi_join, union_by_name
from tillboard.session import estimate_partitions
from tillboard.sinks.batches import AppendTable
from tillboard.sources.schemas import Schema, validate_schema

BUCKET_COLUMN = "part"
DEFAULT_BUCKETS = 16


def hash_bucket(columns: Sequence[str], parts: int) -> Column:
    """Return an expression that hashes ``columns`` into one of ``parts`` buckets."""
    return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int")


def build_bucket_filter(df: DataFrame, columns: Sequence[str], parts: int) -> Column:
    """Build a predicate for the buckets present in ``df`` that can be pushed down to the scan."""
    return F.col(BUCKET_COLUMN).isin(
        df.agg(F.collect_set(hash_bucket(columns, parts))).first()[0]
    )


class _RollingBatches:
    """Base for tables that compact buckets round-robin: the last ``parts`` batches hold all rows."""

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, schema: Schema, parts: int
    ) -> None:
        self.parts = parts
        self.batches = AppendTable(
            spark, path, {**schema, "batch": "bigint", BUCKET_COLUMN: "int"}
        )

    def superseded(self) -> list[str]:
        """List directories safe to delete once readers finish, even if the last batch is retried."""
        versions = self.batches.versions
        previous_id, _ = versions.latest(before=versions.latest()[0])
        return versions.attempts(before=previous_id + 1 - self.parts)

    def _recent(self, before: int | None) -> DataFrame:
        latest_id, _ = self.batches.versions.latest(before)
        paths = self.batches.versions.published(
            latest_id + 1, since=latest_id + 1 - self.parts
        )
        return self.batches.read_folders(paths)

    def _turns(self, batch_id: int) -> list[int]:
        """Return the buckets a batch must compact: its own, and those of skipped batch IDs."""
        previous_id, _ = self.batches.versions.latest(batch_id)
        pending_ids = (
            range(batch_id, previous_id, -1)[: self.parts] if previous_id >= 0 else ()
        )
        return [pending_id % self.parts for pending_id in pending_ids]


class RollingTable(_RollingBatches):
    """A table with one row per key, updated by batch upserts. Key comparisons are null-safe.

    Keys are hashed into ``parts`` buckets on the ``by`` columns, which default to the full key.
    Each batch writes its changed rows and compacts one bucket, round-robin. The last ``parts``
    batches therefore hold the whole table: older directories are never read, and no batch rewrites
    all rows. The bucket count must not change for the lifetime of the table.
    """

    DELETED = "deleted"

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        schema: Schema,
        key: Sequence[str],
        parts: int = DEFAULT_BUCKETS,
        by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, {**schema, self.DELETED: "boolean"}, parts)
        self.schema = schema
        self.key = list(key)
        self.by = list(by or key)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        ``keys`` filters on the values of key columns and must include the ``by`` columns.
        """
        df = (
            self._recent(before)
            if keys is None
            else null_safe_semi_join(self._near(keys, before), keys)
        )
        return self._current(df).select(*self.schema)

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert each row by key, or delete the key if the row is marked ``deleted``.

        The ``deleted`` column is optional. Returns the batch as read back from storage.
        """
        if self.DELETED not in df.columns:
            df = df.withColumn(self.DELETED, F.lit(False))
        metadata = {
            "batch": F.lit(batch_id).cast("bigint"),
            BUCKET_COLUMN: hash_bucket(self.by, self.parts),
        }
        output_df = df.withColumns(metadata).sortWithinPartitions(BUCKET_COLUMN)

        if buckets := self._turns(batch_id):
            compacted_df = self._current(
                self._recent(batch_id).filter(F.col(BUCKET_COLUMN).isin(buckets))
            )
            output_df = union_by_name([output_df, compacted_df])
        return self.batches.append(output_df, batch_id).filter(
            F.col("batch") == batch_id
        )

    def totals(self, delta_df: DataFrame, batch_id: int, *measures: str) -> DataFrame:
        """Return running totals for the keys in ``delta_df``: pre-batch values plus the deltas."""
        stored_df = self._current(self._near(delta_df.select(self.key), batch_id))
        sums = (F.sum(name).alias(name) for name in measures)
        grouped = union_by_name(
            [delta_df.withColumn("added", F.lit(True)), stored_df]
        ).groupBy(self.key)
        return (
            grouped.agg(*sums, F.bool_or("added").alias("added"))
            .filter("added")
            .drop("added")
        )

    def _near(self, keys: DataFrame, before: int | None) -> DataFrame:
        """Return stored row versions that match ``keys`` by hash, including any hash collisions."""
        keys = validate_schema(
            "keys", keys, {name: self.schema[name] for name in keys.columns}
        )
        key_hash = F.xxhash64(*keys.columns)
        candidates_df = self._recent(before).filter(
            build_bucket_filter(keys, self.by, self.parts)
        )
        hashes_df = keys.select(key_hash.alias("wanted")).distinct()
        return candidates_df.join(hashes_df, key_hash == F.col("wanted"), "left_semi")

    def _current(self, df: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("batch"))
        )
        return df.withColumn("age", row_num).filter(
            (F.col("age") == 1) & ~F.col(self.DELETED)
        )


class RollingTally(_RollingBatches):
    """A table of row counts (``copies``) that batches update by appending deltas, with no lookup.

    A row's count is the sum of its entries. Rows are hashed into ``parts`` buckets on the ``by``
    columns, and a bucket's entries are summed when it is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        schema: Schema,
        by: Sequence[str],
        parts: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(
            spark, path, {**schema, "copies": "bigint", "written": "bigint"}, parts
        )
        self.columns, self.by = list(schema), list(by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read current row counts, or those prior to batch ``before``. Zero counts are omitted."""
        return self._summed(self._entries(before)).select(*self.columns, "copies")

    def entries_near(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the entries that match ``df`` on the ``by`` columns. Nulls never match."""
        stored_df = self._entries(before).filter(
            build_bucket_filter(df, self.by, self.parts)
        )
        return semi_join(stored_df.select(*self.columns, "copies"), df.select(self.by))

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append signed ``copies`` deltas and return them as read back from storage."""
        batch_col = F.lit(batch_id).cast("bigint")
        metadata = {"batch": batch_col, BUCKET_COLUMN: hash_bucket(self.by, self.parts)}
        entries_df = df.withColumns(metadata).sortWithinPartitions(
            BUCKET_COLUMN, *self.by
        )
        if buckets := self._turns(batch_id):
            compacted_df = self._summed(
                self._entries(batch_id).filter(F.col(BUCKET_COLUMN).isin(buckets))
            )
            entries_df = union_by_name([entries_df, compacted_df])
        stored_df = self.batches.append(
            entries_df.withColumn("written", batch_col), batch_id
        )
        return stored_df.filter(F.col("batch") == batch_id).select(
            *self.columns, "copies"
        )

    def _entries(self, before: int | None) -> DataFrame:
        """Return the entries written at or after their bucket's latest compaction."""
        latest_id, _ = self.batches.versions.latest(before)
        compacted_at = latest_id - F.pmod(
            latest_id - F.col(BUCKET_COLUMN), F.lit(self.parts)
        )
        format_error = F.raise_error(
            f"{self.batches.versions.path} holds another kind of table"
        )
        return self._recent(before).filter(
            F.coalesce("written", format_error) >= compacted_at
        )

    def _summed(self, entries_df: DataFrame) -> DataFrame:
        return (
            entries_df.repartition(estimate_partitions(entries_df), *self.columns)
            .groupBy(self.columns)
            .agg(F.sum("copies").alias("copies"), F.max("batch").alias("batch"))
            .filter(F.col("copies") != 0)
            .withColumn(BUCKET_COLUMN, hash_bucket(self.by, self.parts))
        )
