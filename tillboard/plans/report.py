"""The flash report, with each stage available as a standalone query.

The run time only selects the reporting window. Statuses, bookings and stock are read in their
current state, so a past run time does not reproduce a historical report.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.calendar import timestamp_literal
from tillboard.functions.codes import is_active
from tillboard.operators.bookings import aggregate_order_bookings
from tillboard.operators.changes import HEADER_COLUMNS
from tillboard.operators.joins import hint_shuffle_join
from tillboard.operators.ordered import (
    POSITION_COLUMN,
    range_partition,
    with_running_sums,
)
from tillboard.operators.orders import (
    filter_by_window,
    join_weighted_lines,
    with_lines,
    with_skus,
    with_weighted_skus,
)
from tillboard.operators.sales import (
    report_sort_order,
    aggregate_item_sales,
    with_rounded_price,
)
from tillboard.operators.stock import with_remaining_stock
from tillboard.plans import facts
from tillboard.rules import utc_now
from tillboard.session import temporary_tables
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import LINE_KEY, REPORT, REPORT_KEYS


def get_report_lines(
    warehouse: Warehouse, orders_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the weighted SKU lines of the given orders, with all report keys."""
    lines_df = join_weighted_lines(
        orders_df, warehouse.details, "region_code", "brand_code", *per
    )
    return with_weighted_skus(lines_df, warehouse.allocations)


def compute_exact_item_totals(
    warehouse: Warehouse, orders_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute unrounded sales and booked quantity for the given orders, by feed and report keys.

    ``per`` lists the columns of ``orders_df`` that identify a run, so multiple runs can be computed
    in a single pass over the sources.
    """
    bookings_df = aggregate_order_bookings(
        orders_df,
        warehouse.booking_headers,
        warehouse.booking_details,
        warehouse.rules,
        per,
    )
    return aggregate_item_sales(
        get_report_lines(warehouse, orders_df, per), bookings_df, per
    )


def build_unstamped_report(
    warehouse: Warehouse, orders_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Build report rows for the given orders, including the feed but no run timestamp."""
    sales_df = with_rounded_price(compute_exact_item_totals(warehouse, orders_df, per))
    return with_remaining_stock(sales_df, facts.get_stock_positions(warehouse))


def build_report_rows(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Build the unsorted report rows for a run."""
    return _with_run_timestamp(
        build_unstamped_report(*facts.get_report_scope(warehouse, run_time)), run_time
    )


@contextmanager
def report_run(warehouse: Warehouse, run_time: datetime) -> Iterator[DataFrame]:
    """Yield the same rows as ``build_report_rows`` without shuffling the order history.

    Write the result before exiting the context.
    """
    with (
        temporary_tables(warehouse.headers.sparkSession) as save_temp_table,
        facts.filtered_scope(warehouse, run_time) as (scoped_warehouse, orders_df),
    ):
        # Materialise first: joining directly to the aggregate sends all null-SKU rows to one task.
        positions_df = hint_shuffle_join(
            save_temp_table(facts.get_stock_positions(scoped_warehouse))
        )
        sales_df = with_rounded_price(
            compute_exact_item_totals(scoped_warehouse, orders_df)
        )
        yield _with_run_timestamp(
            with_remaining_stock(sales_df, positions_df), run_time
        )


def _with_run_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumn("updated_datetime", timestamp_literal(run_time)).select(
        *REPORT
    )


def flash_report(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return a run's sorted report of sales, booked quantity and remaining stock per item.

    The grain is feed, business date, region, brand, department, item code, SKU and item name. The
    feed is omitted from the output, so two feeds can produce identical rows.
    """
    run_time = run_time or utc_now()
    return build_report_rows(Warehouse.open(spark, source), run_time).orderBy(
        *report_sort_order().values()
    )


def sort_report(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return the sorted report with a ``sort_rank`` column. Tied rows share a rank."""
    run_time = run_time or utc_now()
    sort_order = report_sort_order()
    report_df = build_report_rows(Warehouse.open(spark, source), run_time)
    # Include the item in the range key so that a large group of ties can span several partitions.
    partitioned_df = range_partition(
        report_df, *sort_order.values(), "item_code", "item_name"
    )
    cumulative_df = with_running_sums(partitioned_df, rows_so_far=F.lit(1))
    cumulative_df = with_running_sums(
        cumulative_df, by=list(sort_order), ties_so_far=F.lit(1)
    )
    rank = F.col("rows_so_far") - F.col("ties_so_far") + 1
    return cumulative_df.orderBy(POSITION_COLUMN).select(
        rank.alias("sort_rank"), *REPORT
    )


def active_orders(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return the active order headers in a run's reporting window, unmodified."""
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    headers_df = filter_by_window(
        warehouse.headers, warehouse.rules.window_for(run_time)
    )
    return headers_df.filter(is_active(warehouse.rules)).select(HEADER_COLUMNS)


def booked_quantity(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Sum booked units by order and SKU over the active, non-gift bookings of a run's orders."""
    run_time = run_time or utc_now()
    warehouse, orders_df = facts.get_report_scope(
        Warehouse.open(spark, source), run_time
    )
    return aggregate_order_bookings(
        orders_df, warehouse.booking_headers, warehouse.booking_details, warehouse.rules
    )


def order_lines(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return a run's unaggregated lines: one row per header, detail and allocation combination."""
    run_time = run_time or utc_now()
    warehouse, orders_df = facts.get_report_scope(
        Warehouse.open(spark, source), run_time
    )
    lines_df = with_lines(orders_df, warehouse.details)
    return with_skus(lines_df, warehouse.allocations).select(
        *LINE_KEY, *REPORT_KEYS, "price"
    )


def item_sales(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return sales amount and booked quantity per feed and item, before the stock join."""
    run_time = run_time or utc_now()
    warehouse, orders_df = facts.get_report_scope(
        Warehouse.open(spark, source), run_time
    )
    return with_rounded_price(compute_exact_item_totals(warehouse, orders_df))


def stock_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return on-hand and backordered stock per SKU across all stock records."""
    return facts.get_stock_positions(Warehouse.open(spark, source))
