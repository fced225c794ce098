"""Streaming stock positions and oversell alerts."""

from __future__ import annotations

import os
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillboard.functions.codes import is_not_cancelled
from tillboard.functions.measures import zero_if_null
from tillboard.operators.bookings import (
    BOOKING_ID,
    filter_eligible_details,
    with_booked_skus,
)
from tillboard.operators.joins import semi_join, count_copies
from tillboard.operators.stock import compute_total_stock
from tillboard.plans import facts
from tillboard.rules import utc_now
from tillboard.session import temporary_tables
from tillboard.sinks import AppendTable
from tillboard.sinks.rolling import DEFAULT_BUCKETS, RollingTable
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import SKU
from tillboard.streaming.base import LiveTable, Lookup


class LiveStockPosition(LiveTable):
    """Running totals of real and backordered stock per SKU, updated as stock detail rows arrive."""

    BUCKETS = {"real_stock_qty": "bigint", "backordered_stock_qty": "bigint"}

    @cached_property
    def table(self) -> RollingTable:
        return self._rolling("positions", {SKU: "string"}, self.BUCKETS)

    def writer(self, streams: Warehouse) -> DataStreamWriter:
        header_lookup = self._prepared(
            "headers", self.standing.stock_headers, ["stock_id"]
        )
        return streams.stock_details.writeStream.foreachBatch(
            partial(self._update, header_lookup)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _update(
        self, header_lookup: Lookup, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Compute stock positions for this micro-batch and add them to the stored totals."""
        batch_warehouse = self.standing.replacing(
            stock_header=header_lookup(batch_df), stock_detail=batch_df
        )
        with temporary_tables(self.spark) as materialize:
            deltas = materialize(facts.get_stock_positions(batch_warehouse))
            self.table.upsert(
                self.table.totals(deltas, batch_id, *self.BUCKETS), batch_id
            )


class OversellAlerts(LiveTable):
    """One alert per SKU, emitted in the micro-batch where its booked units first exceed its stock.

    A SKU without a stock position is treated as having zero stock. A target is tied to one
    reporting window and counts only the bookings for that window's orders.
    """

    ALERTS = {SKU: "string", "total_stock": "bigint", "units_at_alert": "bigint"}

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: str | os.PathLike,
        run_time: datetime | None = None,
        parts: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, source, target, parts)
        self.run_time = run_time or utc_now()
        self.booked = self._rolling("booked", {SKU: "string"}, {"units": "bigint"})
        self.table = AppendTable(spark, f"{target}/alerts", self.ALERTS)

    def writer(self, streams: Warehouse) -> DataStreamWriter:
        self._claim(window=self.rules.window_for(self.run_time).date)
        order_numbers = facts.get_window_orders(self.standing, self.run_time).select(
            "order_no"
        )
        active_bookings = semi_join(
            self.standing.booking_headers.filter(is_not_cancelled()), order_numbers
        )
        booking_lookup = self._prepared(
            "bookings", count_copies(active_bookings, BOOKING_ID), [BOOKING_ID]
        )
        stock_lookup = self._prepared(
            "stock",
            compute_total_stock(facts.get_stock_positions(self.standing)),
            [SKU],
        )
        demand = filter_eligible_details(streams.booking_details, self.rules).filter(
            F.col(SKU).isNotNull() & (F.col("booking_quantity") > 0)
        )
        return demand.writeStream.foreachBatch(
            partial(self._alert, booking_lookup, stock_lookup)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _alert(
        self,
        booking_lookup: Lookup,
        stock_lookup: Lookup,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        quantity = F.sum("booking_quantity").alias("booking_quantity")
        with temporary_tables(self.spark) as materialize:
            lines = materialize(batch_df.groupBy(BOOKING_ID, SKU).agg(quantity))
            booked_units = with_booked_skus(booking_lookup(lines), lines)
            deltas = materialize(
                booked_units.groupBy(SKU).agg(F.sum("units").alias("units"))
            )
            totals = self.booked.upsert(
                self.booked.totals(deltas, batch_id, "units"), batch_id
            )

            # Totals only increase, so a SKU crosses its stock threshold at most once and there is
            # no need to deduplicate against previous alerts.
            current_units = F.col("units_at_alert")
            total_stock = F.col("total_stock")
            previous_units = current_units - F.col("units")
            alerts = (
                totals.withColumnRenamed("units", "units_at_alert")
                .join(deltas, SKU)
                .join(stock_lookup(deltas), SKU, "left")
                .withColumn("total_stock", zero_if_null(total_stock))
                .filter(
                    (current_units > total_stock)
                    & ((previous_units == 0) | (previous_units <= total_stock))
                )
            )
            self.table.append(alerts, batch_id)
