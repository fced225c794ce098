"""The flash report, updated incrementally from the order header stream."""

from __future__ import annotations

import os
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillboard.functions.measures import EXACT_MONEY_TYPE, line_value, to_money, total
from tillboard.operators.bookings import sum_booked_units
from tillboard.operators.joins import (
    early_matching,
    salted_join,
    union_by_name,
    count_copies,
)
from tillboard.operators.orders import (
    filter_by_window,
    filter_placed_orders,
    with_item_code_and_price,
    with_weighted_skus,
)
from tillboard.operators.stock import with_remaining_stock
from tillboard.plans import facts
from tillboard.rules import utc_now
from tillboard.session import temporary_tables
from tillboard.sinks.rolling import DEFAULT_BUCKETS, RollingTable
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import (
    ITEM_KEYS,
    ORDER_KEY,
    REPORT_KEYS,
    SKU,
    UNSTAMPED_REPORT,
)
from tillboard.streaming.base import LiveTable, Lookup


class LiveFlashReport(LiveTable):
    """The flash report for one reporting window, updated after each micro-batch of order headers.

    Each order's contribution for a single header row is precomputed on the first start. An order's
    quantity is quadratic in its header row count, so each batch retracts the previous contribution
    of its orders and adds the updated one. Exact sums are stored alongside the rounded values so
    that rounding errors do not accumulate.

    A target is tied to one reporting window; use a new target for the next window.
    """

    KEY = ("feed", *REPORT_KEYS)
    ROWS = {"feed": "string", **UNSTAMPED_REPORT, "exact_price": EXACT_MONEY_TYPE}
    HEADER = {
        "feed": "string",
        "order_no": "string",
        "business_date": "date",
        "region_code": "string",
        "brand_code": "string",
    }

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: str | os.PathLike,
        run_time: datetime | None = None,
        parts: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, source, target, parts)
        self.window = self.rules.window_for(run_time or utc_now())
        self.seen = self._rolling(
            "orders", self.HEADER, {"copies": "bigint"}, by=ORDER_KEY
        )
        self.table = RollingTable(spark, f"{target}/report", self.ROWS, self.KEY, parts)

    def writer(self, streams: Warehouse) -> DataStreamWriter:
        self._claim(window=self.window.date)
        with facts.partitioned_by_order(self.standing) as warehouse:
            item_lookup = self._prepared(
                "items", _aggregate_order_items(warehouse), ORDER_KEY, rebalance=False
            )
        stock_lookup = self._prepared(
            "stock", facts.get_stock_positions(self.standing), [SKU]
        )
        orders = filter_by_window(
            filter_placed_orders(streams.headers, self.rules), self.window
        )
        process_batch = partial(self._update, item_lookup, stock_lookup)
        return orders.select(*self.HEADER).writeStream.foreachBatch(process_batch)

    def read(self) -> DataFrame:
        return self.table.read().select(*UNSTAMPED_REPORT)

    def _update(
        self,
        item_lookup: Lookup,
        stock_lookup: Lookup,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        with temporary_tables(self.spark) as materialize:
            batch_counts = materialize(
                count_copies(batch_df.dropna(subset=ORDER_KEY), *self.HEADER)
            )
            previous_counts = materialize(
                self.seen.read(before=batch_id, keys=batch_counts.select(ORDER_KEY))
            )
            current_counts = (
                union_by_name([previous_counts, batch_counts])
                .groupBy(*self.HEADER)
                .agg(F.sum("copies").alias("copies"))
            )
            weights = self._added_weights(
                previous_counts, self.seen.upsert(current_counts, batch_id)
            )
            price = F.col("price_weight") * F.col("exact_price")
            quantity = F.col("quantity_weight") * F.col("item_quantity")
            with early_matching(batch_counts.select("order_no")) as prefilter:
                deltas = materialize(
                    weights.join(
                        prefilter(item_lookup(batch_counts)), ORDER_KEY
                    ).select(
                        *self.KEY,
                        price.alias("exact_price"),
                        quantity.alias("item_quantity"),
                    )
                )
            totals = self.table.totals(deltas, batch_id, "exact_price", "item_quantity")
            report_rows = totals.withColumn("item_price", to_money("exact_price"))
            self.table.upsert(
                with_remaining_stock(report_rows, stock_lookup(deltas)), batch_id
            )

    def _added_weights(
        self, previous_counts: DataFrame, current_counts: DataFrame
    ) -> DataFrame:
        """Compute the change in each header's price and quantity multipliers."""
        signed_counts = union_by_name(
            [
                previous_counts.withColumn("sign", F.lit(-1)),
                current_counts.withColumn("sign", F.lit(1)),
            ]
        )
        join_keys = ["sign", *ORDER_KEY]
        signed_copies = F.col("sign") * F.col("copies")
        order_row_counts = signed_counts.groupBy(join_keys).agg(
            F.sum("copies").alias("order_rows")
        )
        return (
            salted_join(signed_counts, order_row_counts, join_keys)
            .groupBy(*self.HEADER)
            .agg(
                F.sum(signed_copies).alias("price_weight"),
                F.sum(signed_copies * F.col("order_rows")).alias("quantity_weight"),
            )
        )


def _aggregate_order_items(warehouse: Warehouse) -> DataFrame:
    """Aggregate the report's price and quantity by order and item, assuming a single header row."""
    lines = with_item_code_and_price(warehouse.details).withColumn("copies", F.lit(1))
    join_keys = ["order_no", SKU]
    booking_tables = warehouse.booking_headers, warehouse.booking_details
    booked_units = sum_booked_units(*booking_tables, join_keys, warehouse.rules)
    allocated_lines = with_weighted_skus(lines, warehouse.allocations)
    return (
        salted_join(
            allocated_lines, booked_units, join_keys, "left", spread_by=["item_code"]
        )
        .groupBy(*ORDER_KEY, *ITEM_KEYS)
        .agg(
            F.sum(line_value()).alias("exact_price"),
            total(F.col("units") * F.col("copies")).alias("item_quantity"),
        )
    )
