"""Snapshot tables that are fully replaced on each load."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from tillboard.sinks.folders import VersionFolders
from tillboard.sources.schemas import Schema, validate_schema, to_ddl


def conform_to_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select the schema's columns in order, raising ``SchemaError`` on a mismatch."""
    return validate_schema(table_name, df, schema).select(*schema)


def partitioned_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    """Return a partitioned writer, rebalanced to avoid small files and split large partitions."""
    return df.hint("rebalance", partition_column).write.partitionBy(partition_column)


class SnapshotTable:
    """A Parquet table whose readers see the latest complete snapshot, never a partial write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        schema: Schema,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.versions = VersionFolders(spark, path)

    def publish(
        self, df: DataFrame, version: int | None = None, rebalance: bool = True
    ) -> None:
        """Replace all rows. ``version`` auto-increments unless a stream passes its batch ID.

        For a table with very few partitions, pass ``rebalance=False`` to avoid a shuffle.
        """
        df = conform_to_schema(df, self.schema, self.versions.path)
        if self.partition_by and rebalance:
            writer = partitioned_writer(df, self.partition_by)
        else:
            writer = df.write.partitionBy(
                [self.partition_by] if self.partition_by else []
            )
        target_version = self.versions.next_number() if version is None else version
        self.versions.publish(
            self.versions.write(self._write_format(writer), target_version)
        )

    def location(self, before: int | None = None) -> str | None:
        """Return the path of the latest snapshot (prior to version ``before``, if set), or None."""
        return self.versions.latest(before)[1]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot (prior to version ``before``, if set); empty if none exists."""
        location = self.location(before)
        reader = self._read_format(self.spark.read.schema(to_ddl(self.schema)))
        return reader.load([location] if location else []).select(*self.schema)

    def superseded(self) -> list[str]:
        """List older snapshot directories that can be deleted once no reader is using them."""
        return self.versions.attempts(before=self.versions.next_number() - 1)

    def _write_format(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.format("parquet")

    def _read_format(self, reader: DataFrameReader) -> DataFrameReader:
        return reader.format("parquet")


class CsvExport(SnapshotTable):
    """A snapshot stored as UTF-8 CSV files with headers and RFC 4180 quoting.

    Nulls are written as empty fields and empty strings as ``""``. Strings are preserved verbatim,
    including line breaks and leading or trailing whitespace.
    """

    # Multiline CSV files are not splittable across tasks, so keep them small.
    ROWS_PER_FILE = 1_000_000

    DIALECT = {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }

    def _write_format(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.format("csv").options(
            **self.DIALECT, maxRecordsPerFile=self.ROWS_PER_FILE
        )

    def _read_format(self, reader: DataFrameReader) -> DataFrameReader:
        # Spark reads both empty fields and fields equal to nullValue as null. The default would
        # also match "", so set nullValue to a random sentinel that never occurs in the data.
        options = {"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
        return reader.format("csv").options(**self.DIALECT, **options)
