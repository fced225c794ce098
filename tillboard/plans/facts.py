"""Shared warehouse fact definitions that most queries build on.

Order lines are weighted: each row represents ``copies`` lines. Count and sum them with the
aggregates in ``tillboard.functions.measures``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillboard.functions.calendar import is_in_window
from tillboard.operators import bookings, orders, stock
from tillboard.operators.joins import (
    early_matching,
    salted_join,
    semi_join,
    hint_shuffle_join,
)
from tillboard.session import enable_copartitioning, estimate_partitions
from tillboard.sources import Warehouse
from tillboard.sources.schemas import ORDER_KEY, ORDER_TIME, SKU, STYLE

# Number of copies of each line that a task holds at once while sorting for consecutive joins.
_SORTS_PER_LINE = 4


def get_placed_orders(warehouse: Warehouse) -> DataFrame:
    """Return the active order headers for all dates."""
    return orders.filter_placed_orders(warehouse.headers, warehouse.rules)


def get_window_orders(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return the active order headers in a run's reporting window."""
    return orders.filter_by_window(
        get_placed_orders(warehouse), warehouse.rules.window_for(run_time)
    )


def filter_warehouse_by_orders(warehouse: Warehouse, orders_df: DataFrame) -> Warehouse:
    """Filter the warehouse's order and booking tables to the order numbers in ``orders_df``.

    Lines, allocations and bookings have no date column, so their full history is still scanned,
    though not aggregated. ``jobs.dated_source_load`` stores them in a way that avoids a full scan.
    """
    order_numbers_df = orders_df.select("order_no")

    def filter_table(table_kind: str, df: DataFrame) -> DataFrame:
        df = warehouse.narrow(table_kind, df)
        if table_kind == "booking_detail":
            booking_headers_df = semi_join(warehouse.booking_headers, order_numbers_df)
            return semi_join(df, booking_headers_df.select(bookings.BOOKING_ID))
        return semi_join(df, order_numbers_df) if "order_no" in df.columns else df

    return replace(warehouse, narrow=filter_table)


@contextmanager
def partitioned_by_order(
    warehouse: Warehouse, tasks: int | None = None
) -> Iterator[Warehouse]:
    """Yield the warehouse co-partitioned by order number, for plans over all of its orders.

    Execute the plans within the context. Tables with an order number are shuffled on it once, and
    later aggregations and joins by order, line or booked SKU reuse that partitioning. By default,
    ``tasks`` scales with the row count. All rows with the same order number go to one task.
    """
    tasks = tasks or estimate_partitions(
        warehouse.details, warehouse.allocations, warehouse.booking_details
    )

    def repartition_table(table_kind: str, df: DataFrame) -> DataFrame:
        df = warehouse.narrow(table_kind, df)
        return (
            _repartition_for_join(df, tasks, "order_no")
            if "order_no" in df.columns
            else df
        )

    with enable_copartitioning(warehouse.details.sparkSession, tasks):
        yield replace(warehouse, narrow=repartition_table)


def _repartition_for_join(
    df: DataFrame, num_partitions: int, join_key: str
) -> DataFrame:
    return hint_shuffle_join(df.repartition(num_partitions, join_key))


def get_run_scope(
    warehouse: Warehouse, run_time: datetime
) -> tuple[Warehouse, DataFrame]:
    """Return the warehouse filtered to a run's orders, along with those orders."""
    orders_df = get_window_orders(warehouse, run_time)
    return filter_warehouse_by_orders(warehouse, orders_df), orders_df


def get_report_scope(
    warehouse: Warehouse, run_time: datetime
) -> tuple[Warehouse, DataFrame]:
    """Like ``get_run_scope``, for plans that join lines and bookings directly to the run's orders.

    The joins already filter those tables, so only the allocations are pre-filtered.
    """
    orders_df = get_window_orders(warehouse, run_time)
    allocations_df = semi_join(warehouse.allocations, orders_df.select(ORDER_KEY))
    return warehouse.replacing(allocation=allocations_df), orders_df


@contextmanager
def filtered_scope(
    warehouse: Warehouse, run_time: datetime
) -> Iterator[tuple[Warehouse, DataFrame]]:
    """Like ``get_run_scope``, with runtime filters for plans executed within the context.

    Rows from other days are dropped at scan time, even if the run has too many orders to broadcast,
    so shuffle size scales with the reporting window rather than the full history. Order tables use
    ``partitioned_by_order`` and stock tables are partitioned by ``stock_id``. The partition count
    scales with the data to keep partition size bounded.
    """
    orders_df = get_window_orders(warehouse, run_time)
    num_partitions = _estimate_run_partitions(warehouse, orders_df)
    with early_matching(orders_df.select("order_no")) as filter_by_orders:
        booking_headers_df = filter_by_orders(warehouse.booking_headers)
        with early_matching(
            booking_headers_df.select(bookings.BOOKING_ID)
        ) as filter_by_bookings:
            scoped_warehouse = warehouse.replacing(
                order_detail=filter_by_orders(warehouse.details),
                allocation=filter_by_orders(warehouse.allocations),
                booking_header=booking_headers_df,
                booking_detail=filter_by_bookings(warehouse.booking_details),
                stock_header=_repartition_for_join(
                    warehouse.stock_headers, num_partitions, "stock_id"
                ),
                stock_detail=_repartition_for_join(
                    warehouse.stock_details, num_partitions, "stock_id"
                ),
            )
            with partitioned_by_order(
                scoped_warehouse, num_partitions
            ) as partitioned_warehouse:
                yield partitioned_warehouse, get_window_orders(
                    partitioned_warehouse, run_time
                )


def _estimate_run_partitions(warehouse: Warehouse, orders_df: DataFrame) -> int:
    """Estimate a run's partition count from its fraction of all headers, as lines have no date."""
    header_fraction = orders_df.count() / max(warehouse.headers.count(), 1)
    history_dfs = warehouse.details, warehouse.allocations, warehouse.booking_details
    return max(
        estimate_partitions(*history_dfs, weight=_SORTS_PER_LINE * header_fraction),
        estimate_partitions(warehouse.stock_headers, warehouse.stock_details),
    )


def get_date_scope(
    warehouse: Warehouse,
    orders_df: DataFrame,
    date_column: str,
    dates: Collection[date],
) -> tuple[Warehouse, DataFrame]:
    """Like ``get_run_scope``, for the given business or window dates, or all dates if empty."""
    if not dates:
        return warehouse, hint_shuffle_join(orders_df)
    filtered_orders_df = orders.filter_by_dates(orders_df, date_column, dates)
    return filter_warehouse_by_orders(warehouse, filtered_orders_df), filtered_orders_df


def get_sold_lines(warehouse: Warehouse, *order_columns: str) -> DataFrame:
    """Return the lines of all active orders, with their business date and ``order_columns``."""
    details_df = hint_shuffle_join(warehouse.details)
    return orders.join_weighted_lines(
        get_placed_orders(warehouse), details_df, *order_columns
    )


def get_style_lines(warehouse: Warehouse, *order_columns: str) -> DataFrame:
    """Return sold lines with a non-null style."""
    return get_sold_lines(warehouse, *order_columns).filter(F.col(STYLE).isNotNull())


def get_paid_lines(warehouse: Warehouse) -> DataFrame:
    """Return sold lines usable for price analysis: those with a style and a positive price."""
    return get_style_lines(warehouse).filter(F.col("price") > 0)


def get_sku_lines(warehouse: Warehouse, *order_columns: str) -> DataFrame:
    """Return one row per sold line and allocated SKU. Unallocated lines get a null SKU."""
    allocations_df = hint_shuffle_join(warehouse.allocations)
    return orders.with_weighted_skus(
        get_sold_lines(warehouse, *order_columns), allocations_df
    )


def get_allocated_lines(warehouse: Warehouse, *order_columns: str) -> DataFrame:
    """Return SKU lines with a non-null SKU."""
    return get_sku_lines(warehouse, *order_columns).filter(F.col(SKU).isNotNull())


def get_basket_styles(warehouse: Warehouse) -> DataFrame:
    """Return each order's distinct sold styles as ``style``, with its earliest business date."""
    earliest_date = F.min("business_date").alias("business_date")
    order_dates_df = get_placed_orders(warehouse).groupBy(ORDER_KEY).agg(earliest_date)
    styles_df = hint_shuffle_join(warehouse.details).select(
        *ORDER_KEY, F.col(STYLE).alias("style")
    )
    return salted_join(
        styles_df.filter(F.col("style").isNotNull()), order_dates_df, ORDER_KEY
    ).distinct()


def get_dated_bookings(warehouse: Warehouse) -> DataFrame:
    """Join booking headers to the earliest time and business date of each active order number."""
    first_times_df = orders.get_first_order_times(
        get_placed_orders(warehouse), warehouse.rules
    )
    return salted_join(warehouse.booking_headers, first_times_df, ["order_no"])


def get_demand_entries(warehouse: Warehouse) -> DataFrame:
    """Return one row per order number and SKU with positive booked ``units``, dated by the order.

    Unlike the report's quantity, this is not inflated by duplicate headers or multiple lines.
    """
    demand_df = bookings.sum_booked_units(
        get_dated_bookings(warehouse),
        warehouse.booking_details.filter(F.col(SKU).isNotNull()),
        ["order_no", SKU, ORDER_TIME, "business_date"],
        warehouse.rules,
    )
    return demand_df.filter(F.col("units") > 0)


def get_window_demand(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return demand entries in a run's window, aggregating only the bookings of its orders."""
    scoped_warehouse, _ = get_run_scope(warehouse, run_time)
    return get_demand_entries(scoped_warehouse).filter(
        is_in_window(F.col(ORDER_TIME), scoped_warehouse.rules.window_for(run_time))
    )


def get_demand_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Return demand entries in a business date range, aggregating only its orders' bookings."""
    dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    scoped_warehouse = filter_warehouse_by_orders(
        warehouse,
        orders.filter_by_dates(get_placed_orders(warehouse), "business_date", dates),
    )
    return get_demand_entries(scoped_warehouse).filter(
        F.col("business_date").between(start_date, end_date)
    )


def get_stock_positions(warehouse: Warehouse) -> DataFrame:
    """Return on-hand and backordered stock for each SKU that has a stock record with details."""
    stock_df = stock.join_stock_details(
        warehouse.stock_headers, warehouse.stock_details
    )
    return stock.sum_stock_buckets(stock.with_stock_buckets(stock_df, warehouse.rules))
