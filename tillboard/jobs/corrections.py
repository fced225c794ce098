"""Incrementally update a published report from order changes, without a full rebuild."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillboard.functions.calendar import timestamp_literal
from tillboard.jobs.refresh import report_table
from tillboard.operators.bookings import BOOKING_ID, aggregate_order_bookings
from tillboard.operators.changes import apply_changes, is_delete, get_latest_changes
from tillboard.operators.joins import null_safe_semi_join, semi_join, union_by_name
from tillboard.operators.orders import (
    with_item_code_and_price,
    join_weighted_lines,
    with_skus,
    with_weighted_skus,
)
from tillboard.operators.sales import aggregate_item_sales, with_rounded_price
from tillboard.operators.stock import with_remaining_stock
from tillboard.plans import facts
from tillboard.rules import utc_now
from tillboard.session import temporary_tables
from tillboard.sinks import UpsertTable
from tillboard.sinks.catalog import register_snapshot
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import (
    ITEM_KEYS,
    MARKET_KEYS,
    ORDER_KEY,
    REPORT,
    REPORT_KEYS,
    SKU,
)


def correct_report(
    spark: SparkSession,
    source: Source,
    target: str,
    copied_at: datetime,
    run_time: datetime | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Apply the change log to a published report and return the updated report.

    ``copied_at`` is the snapshot time of the header tables; orders with a change loaded after it
    take their latest logged state. ``run_time`` must resolve to the published report's window. Only
    the report rows affected by those orders are recomputed and written. Rows are replaced rather
    than incremented, so the job is idempotent and can be rerun on the same log or a longer one.

    A catalog table can only point to one directory, so with ``table_name`` the corrected report is
    also rewritten as a new full snapshot.
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    table = report_table(spark, target)
    _check_window(table, warehouse, run_time)

    recent_changes = warehouse.changes.filter(
        F.col("loaded_datetime") > timestamp_literal(copied_at)
    )
    # Materialize each step so Spark knows its size and, if it is small, uses it to filter the next
    # table at scan time. This avoids shuffling the source tables.
    with temporary_tables(spark) as store:
        change_log = store(
            semi_join(
                warehouse.changes, store(recent_changes.select(ORDER_KEY).distinct())
            )
        )
        latest_changes = get_latest_changes(change_log, logged=F.count("*"))
        headers = semi_join(warehouse.headers, change_log.select(ORDER_KEY))
        scoped_warehouse = warehouse.replacing(
            order_header=headers, order_change=change_log
        )
        keys = store(
            _affected_report_keys(
                warehouse,
                store(_affected_orders(scoped_warehouse, latest_changes, run_time)),
            )
        )
        if not keys.isEmpty():
            corrected_warehouse = warehouse.replacing(
                order_header=apply_changes(warehouse.headers, latest_changes)
            )
            recomputed_rows = _compute_report_rows(
                keys, corrected_warehouse, run_time, store
            )
            changes = union_by_name(
                [keys.withColumn(table.DELETED, F.lit(True)), recomputed_rows]
            )
            table.upsert(changes.fillna({table.DELETED: False}), table.next_batch())
    if table_name:
        table.load(table.read())
        register_snapshot(table.snapshot, table_name)
    return table.read()


def _check_window(table: UpsertTable, warehouse: Warehouse, run_time: datetime) -> None:
    path = table.snapshot.versions.path
    if table.next_batch() == 0:
        raise FileNotFoundError(f"no report has been published at {path}")
    timestamps = (
        table.snapshot.read()
        .select("updated_datetime")
        .limit(1)
        .toArrow()[0]
        .to_pylist()
    )
    if timestamps and warehouse.rules.window_for(
        timestamps[0]
    ) != warehouse.rules.window_for(run_time):
        raise ValueError(
            f"the report at {path} is of {timestamps[0]}, not of the same window"
        )


def _affected_orders(
    warehouse: Warehouse, latest_changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Return every business date, region and brand a changed order was or will be reported under.

    Most changes only move an order between active statuses. An order is excluded if its single
    header row and all of its changes are reported the same way, since it cannot affect the report.
    """
    change_log_warehouse = warehouse.replacing(
        order_header=warehouse.changes.filter(~is_delete())
    )
    order_groups = (
        union_by_name(
            facts.get_window_orders(source, run_time)
            for source in (warehouse, change_log_warehouse)
        )
        .groupBy(*ORDER_KEY, "business_date", "region_code", "brand_code")
        .agg(F.count("*").alias("rows"), F.count("change_id").alias("changes"))
        .join(latest_changes.select(*ORDER_KEY, "logged"), ORDER_KEY)
        .withColumn("order_rows", F.sum("rows").over(Window.partitionBy(ORDER_KEY)))
    )
    is_unaffected = (
        (F.col("changes") == F.col("logged"))
        & (F.col("rows") == F.col("changes") + 1)
        & (F.col("rows") == F.col("order_rows"))
    )
    return order_groups.filter(~is_unaffected)


def _affected_report_keys(
    warehouse: Warehouse, affected_orders: DataFrame
) -> DataFrame:
    """Return the distinct old and new report keys for the affected orders' lines."""
    scoped_warehouse = facts.filter_warehouse_by_orders(warehouse, affected_orders)
    lines = with_skus(
        with_item_code_and_price(scoped_warehouse.details),
        scoped_warehouse.allocations.distinct(),
    )
    items = lines.select(*ORDER_KEY, *ITEM_KEYS).distinct()
    return items.join(affected_orders, ORDER_KEY).select(REPORT_KEYS).distinct()


def _compute_report_rows(
    keys: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    store: Callable[..., DataFrame],
) -> DataFrame:
    """Compute the report rows for ``keys``, pre-filtering lines by item and orders by market."""
    items = keys.select(ITEM_KEYS).drop(SKU)
    details = store(
        null_safe_semi_join(with_item_code_and_price(warehouse.details), items)
    )
    orders = store(
        semi_join(
            facts.get_window_orders(warehouse, run_time), details.select(ORDER_KEY)
        )
    )
    market_orders = null_safe_semi_join(orders, keys.select(MARKET_KEYS))
    lines = join_weighted_lines(market_orders, details, "region_code", "brand_code")
    lines = store(null_safe_semi_join(lines, keys.drop(SKU)))

    scoped_warehouse = facts.filter_warehouse_by_orders(warehouse, lines)
    booking_headers = store(scoped_warehouse.booking_headers)
    booking_details = semi_join(
        warehouse.booking_details, booking_headers.select(BOOKING_ID)
    )
    booking_totals = aggregate_order_bookings(
        orders, booking_headers, booking_details, warehouse.rules
    )
    sales = aggregate_item_sales(
        null_safe_semi_join(
            with_weighted_skus(lines, scoped_warehouse.allocations), keys
        ),
        booking_totals,
    )

    stock_headers = store(semi_join(warehouse.stock_headers, keys.select(SKU)))
    stock_details = semi_join(warehouse.stock_details, stock_headers.select("stock_id"))
    stock_warehouse = warehouse.replacing(
        stock_header=stock_headers, stock_detail=stock_details
    )
    report = with_remaining_stock(
        with_rounded_price(sales), facts.get_stock_positions(stock_warehouse)
    )
    return report.withColumn("updated_datetime", timestamp_literal(run_time)).select(
        *REPORT
    )
