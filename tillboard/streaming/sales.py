"""Streaming sales aggregates and leaderboards."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillboard.functions.calendar import hour_start, hours_interval
from tillboard.functions.measures import EXACT_MONEY_TYPE, MONEY_TYPE, to_money
from tillboard.operators.joins import salted_join, union_by_name, count_copies
from tillboard.operators.ordered import top_n_per_group
from tillboard.operators.orders import compute_order_totals, filter_placed_orders
from tillboard.plans import facts
from tillboard.session import temporary_tables
from tillboard.sinks import RollingTable
from tillboard.sources import Warehouse
from tillboard.sources.schemas import ORDER_KEY, ORDER_TIME, STYLE
from tillboard.streaming.base import LiveTable, Lookup


class LiveHourlySales(LiveTable):
    """Line counts and sales by UTC order hour, region and brand, updated as order lines arrive."""

    KEY = {
        "hour_start": "timestamp_ntz",
        "region_code": "string",
        "brand_code": "string",
    }
    SUMS = {"lines": "bigint", "amount": MONEY_TYPE, "price_sum": EXACT_MONEY_TYPE}

    @cached_property
    def table(self) -> RollingTable:
        return self._rolling("hours", self.KEY, self.SUMS)

    def writer(self, streams: Warehouse) -> DataStreamWriter:
        orders = facts.get_placed_orders(self.standing).withColumn(
            "hour_start", hour_start(F.col(ORDER_TIME))
        )
        header_lookup = self._prepared(
            "headers", count_copies(orders, *ORDER_KEY, *self.KEY), ORDER_KEY
        )
        return streams.details.writeStream.foreachBatch(
            partial(self._update, header_lookup)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("price_sum")

    def _update(
        self, header_lookup: Lookup, batch_df: DataFrame, batch_id: int
    ) -> None:
        measures = "lines", "price_sum"
        weighted_sums = (
            F.sum(F.col(name) * F.col("copies")).alias(name) for name in measures
        )
        with temporary_tables(self.spark) as materialize:
            order_totals = materialize(compute_order_totals(batch_df))
            sales = salted_join(header_lookup(order_totals), order_totals, ORDER_KEY)
            totals = self.table.totals(
                materialize(sales.groupBy(*self.KEY).agg(*weighted_sums)),
                batch_id,
                *measures,
            )
            self.table.upsert(
                totals.withColumn("amount", to_money("price_sum")), batch_id
            )


class LiveTrendingStyles(LiveTable):
    """Top styles by line count in each three-hour sliding window, updated as order headers arrive.

    A window starts on every UTC hour. Counts never decrease, so a style can enter a window's top N
    only in a batch that increases its count. The new ranking can therefore be computed from the
    previous ranking and the updated counts.
    """

    SPAN_HOURS = 3
    PLACES = 5
    SPAN = {"span_start": "timestamp_ntz"}

    @cached_property
    def counts(self) -> RollingTable:
        key_schema = {**self.SPAN, STYLE: "string"}
        return self._rolling(
            "counts", key_schema, {"lines": "bigint"}, by=list(self.SPAN)
        )

    @cached_property
    def board(self) -> RollingTable:
        key_schema = {**self.SPAN, "sales_rank": "int"}
        return self._rolling(
            "board",
            key_schema,
            {STYLE: "string", "lines": "bigint"},
            by=list(self.SPAN),
        )

    def writer(self, streams: Warehouse) -> DataStreamWriter:
        line_counts = count_copies(
            self.standing.details.dropna(subset=STYLE), *ORDER_KEY, STYLE
        )
        style_lookup = self._prepared(
            "styles", line_counts.withColumnRenamed("copies", "lines"), ORDER_KEY
        )
        orders = filter_placed_orders(streams.headers, self.rules)
        return orders.writeStream.foreachBatch(partial(self._update, style_lookup))

    def read(self) -> DataFrame:
        return self.board.read()

    def _update(self, style_lookup: Lookup, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark) as materialize:
            orders = materialize(
                count_copies(
                    batch_df, *ORDER_KEY, hour_start(F.col(ORDER_TIME)).alias("hour")
                )
            )
            deltas = materialize(
                self._lines_per_span(orders.join(style_lookup(orders), ORDER_KEY))
            )
            updated_counts = self.counts.upsert(
                self.counts.totals(deltas, batch_id, "lines"), batch_id
            )
        previous_top_styles = self.board.read(
            before=batch_id, keys=updated_counts.select("span_start")
        )
        candidates = (
            union_by_name([previous_top_styles, self._leaders(updated_counts)])
            .groupBy("span_start", STYLE)
            .agg(F.max("lines").alias("lines"))
        )
        self.board.upsert(self._leaders(candidates), batch_id)

    def _lines_per_span(self, sales: DataFrame) -> DataFrame:
        window_start = F.col("hour") - hours_interval(F.col("hours_back"))
        return (
            sales.withColumn(
                "hours_back", F.explode(F.lit(list(range(self.SPAN_HOURS))))
            )
            .groupBy(window_start.alias("span_start"), STYLE)
            .agg(F.sum(F.col("lines") * F.col("copies")).alias("lines"))
        )

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts, ["span_start"], [F.desc("lines"), STYLE], self.PLACES, "sales_rank"
        )
