"""Consumers of the order change stream, whose events can be late, out of order or duplicated."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillboard.functions.calendar import business_date
from tillboard.operators.changes import is_delete, get_latest_changes
from tillboard.operators.joins import union_by_name
from tillboard.session import temporary_tables
from tillboard.sinks import RollingTable, SnapshotTable
from tillboard.sources import Warehouse
from tillboard.sources.schemas import ORDER_CHANGE, ORDER_KEY, ORDER_TIME, to_ddl
from tillboard.streaming.base import LiveTable


class ChangeLanding(LiveTable):
    """The change log, deduplicated by change ID and partitioned by load date."""

    def writer(self, streams: Warehouse) -> DataStreamWriter:
        return (
            streams.changes.dropDuplicates(["change_id"])
            .withColumn("loaded_date", F.col("loaded_datetime").cast("date"))
            .writeStream.format("parquet")
            .partitionBy("loaded_date")
            .option("path", f"{self.target}/changes")
        )

    def read(self) -> DataFrame:
        schema = to_ddl({**ORDER_CHANGE, "loaded_date": "date"})
        return self.spark.read.schema(schema).parquet(f"{self.target}/changes")


class LiveStatusBoard(LiveTable):
    """Order counts by feed, business date and current status, updated from change events.

    The latest change for each order is kept as state, with deletes as tombstones, so an older
    change that arrives out of order has no effect.
    """

    CELL = {"feed": "string", "business_date": "date", "order_status": "string"}
    STATE = {**CELL, "order_no": "string", "change_id": "bigint", "counted": "boolean"}

    @cached_property
    def states(self) -> RollingTable:
        return RollingTable(
            self.spark, f"{self.target}/orders", self.STATE, ORDER_KEY, self.parts
        )

    @cached_property
    def board(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.target}/board", {**self.CELL, "orders": "bigint"}
        )

    def writer(self, streams: Warehouse) -> DataStreamWriter:
        states = streams.changes.withColumns(
            {
                "business_date": business_date(F.col(ORDER_TIME), self.rules),
                "counted": ~is_delete(),
            }
        )
        return states.select(*self.STATE).writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self.board.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark) as materialize:
            latest = materialize(get_latest_changes(batch_df))
            old_states = materialize(
                self.states.read(before=batch_id, keys=latest.select(ORDER_KEY))
            )
            new_states = self.states.upsert(
                get_latest_changes(old_states.unionByName(latest)), batch_id
            )
            deltas = union_by_name(
                [
                    old_states.withColumn("orders", F.lit(-1)),
                    new_states.withColumn("orders", F.lit(1)),
                ]
            )
            counts = (
                union_by_name(
                    [self.board.read(before=batch_id), deltas.filter(F.col("counted"))]
                )
                .groupBy(*self.CELL)
                .agg(F.sum("orders").alias("orders"))
            )
            self.board.publish(counts.filter(F.col("orders") > 0), batch_id)
