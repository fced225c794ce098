"""Base class for tables maintained by streaming queries."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillboard.files import create_empty_file, matching_names
from tillboard.session import get_shuffle_partitions, override_shuffle_partitions
from tillboard.sinks import RollingTable, SnapshotTable
from tillboard.sinks.rolling import (
    DEFAULT_BUCKETS,
    BUCKET_COLUMN,
    hash_bucket,
    build_bucket_filter,
)
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import Schema

# Given a micro-batch, returns a static table pruned to the buckets that may contain matching rows.
Lookup = Callable[[DataFrame], DataFrame]


class LiveTable(ABC):
    """A persisted table that is updated incrementally by a streaming query.

    ``source`` provides the static tables, which must not change while a target is in use. The
    table, its state and the checkpoint are all stored under ``target``, so a query restarted on the
    same target resumes without data loss or duplicates.

    Watermarks are not used: source rows can arrive days late, and none may be dropped.

    Each micro-batch is aggregated by join key before it is joined to a static table. Persisted
    tables are hashed into ``parts`` buckets, and a batch reads only the buckets it needs. The
    bucket count must stay the same for the lifetime of a target.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: str | os.PathLike,
        parts: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.standing = Warehouse.open(spark, source)
        self.rules = self.standing.rules
        self.target = os.fspath(target)
        self.parts = parts

    @abstractmethod
    def writer(self, streams: Warehouse) -> DataStreamWriter:
        """Build the stream writer that maintains the table from a warehouse of streaming inputs."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    def start(
        self,
        streams: Warehouse,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        With an ``interval`` such as ``"1 minute"``, the query uses a processing-time trigger.
        Otherwise it processes all available input and stops.

        ``partitions`` is the number of state store partitions and defaults to the session's shuffle
        partitions. Spark fixes it on the first start and opens every partition in every batch, so
        size it for the stream rather than for the session's largest batch job.
        """
        self._claim(parts=self.parts)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(streams).trigger(**trigger)
        with override_shuffle_partitions(
            self.spark, partitions or get_shuffle_partitions(self.spark)
        ):
            return writer.option(
                "checkpointLocation", f"{self.target}/progress"
            ).start()

    def catch_up(self, streams: Warehouse, partitions: int | None = None) -> DataFrame:
        """Process all available input, wait for the query to stop, and return the table."""
        self.start(streams, partitions=partitions).awaitTermination()
        return self.read()

    def _claim(self, **settings: object) -> None:
        """Record settings as marker files on the first start, and raise if they later differ."""
        for name, value in settings.items():
            markers = matching_names(self.spark, self.target, f"_{name}=*")
            if not markers:
                create_empty_file(self.spark, f"{self.target}/_{name}={value}")
            elif markers != [f"_{name}={value}"]:
                raise ValueError(
                    f"{self.target} was started with {markers[0][1:]}, not {value}"
                )

    def _rolling(
        self,
        name: str,
        key_schema: Schema,
        value_schema: Schema,
        by: Sequence[str] = (),
    ) -> RollingTable:
        path = f"{self.target}/{name}"
        return RollingTable(
            self.spark,
            path,
            {**key_schema, **value_schema},
            list(key_schema),
            self.parts,
            by,
        )

    def _prepared(
        self, name: str, df: DataFrame, join_keys: Sequence[str], rebalance: bool = True
    ) -> Lookup:
        """Persist static rows bucketed by join key, once per target, and return a lookup for them.

        Input with large partitions already produces well-sized files, so it can skip the shuffle
        with ``rebalance=False``.
        """
        bucketed = df.dropna(subset=list(join_keys)).withColumn(
            BUCKET_COLUMN, hash_bucket(join_keys, self.parts)
        )
        table = SnapshotTable(
            self.spark, f"{self.target}/{name}", dict(bucketed.dtypes), BUCKET_COLUMN
        )
        if table.location() is None:
            table.publish(bucketed, rebalance=rebalance)
        snapshot = table.read()
        return lambda batch_df: snapshot.filter(
            build_bucket_filter(batch_df, join_keys, self.parts)
        ).drop(BUCKET_COLUMN)
