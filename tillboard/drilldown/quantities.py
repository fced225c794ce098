"""Drill-down views showing how report quantities are derived from booking rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.codes import (
    is_counted_stock_type,
    is_active_booking,
    is_not_gift,
    is_not_cancelled,
)
from tillboard.operators.bookings import BOOKING_ID
from tillboard.operators.joins import salted_join
from tillboard.plans import facts
from tillboard.plans.report import booked_quantity, order_lines
from tillboard.rules import utc_now
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import LINE_KEY, ORDER_KEY, SKU


def standing_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return booking header rows with a null cancel status."""
    return Warehouse.open(spark, source).booking_headers.filter(is_not_cancelled())


def regular_booking_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return booking detail rows explicitly flagged as regular (non-gift) items."""
    warehouse = Warehouse.open(spark, source)
    return warehouse.booking_details.filter(is_not_gift(warehouse.rules))


def counted_booking_units(spark: SparkSession, source: Source) -> DataFrame:
    """Add ``counted_units`` to booking details: the quantity for counted stock types, else 0."""
    warehouse = Warehouse.open(spark, source)
    units = F.when(
        is_counted_stock_type(warehouse.rules), F.col("booking_quantity")
    ).otherwise(0)
    return warehouse.booking_details.withColumn("counted_units", units)


def sku_booking_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum all-time booked units per SKU, overall and for counted stock types."""
    return (
        counted_booking_units(spark, source)
        .groupBy(SKU)
        .agg(
            F.sum("booking_quantity").alias("units"),
            F.sum("counted_units").alias("counted_units"),
        )
    )


def live_booking_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Join booking headers to their details, keeping non-cancelled, non-gift rows."""
    warehouse = Warehouse.open(spark, source)
    bookings = warehouse.booking_headers.join(warehouse.booking_details, BOOKING_ID)
    return bookings.filter(is_active_booking(warehouse.rules)).drop(
        "order_cancel_status", "novelty_item_flag"
    )


def window_booking_rows(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return a run's active booking rows, once per matching active order header row."""
    run_time = run_time or utc_now()
    scoped_warehouse, orders = facts.get_run_scope(
        Warehouse.open(spark, source), run_time
    )
    bookings = live_booking_rows(spark, scoped_warehouse)
    return bookings.join(orders.select(ORDER_KEY), "order_no").select(
        "feed", *bookings.columns
    )


def line_quantities(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return a run's SKU lines with the quantity each adds to the report (null if unbooked)."""
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    lines = order_lines(spark, warehouse, run_time).select(*LINE_KEY, SKU, "price")
    quantities = booked_quantity(spark, warehouse, run_time)
    return salted_join(
        lines, quantities, [*ORDER_KEY, SKU], "left", spread_by=["order_detail_no"]
    )


def sku_booked_quantity(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Aggregate a run's booked quantities by SKU, counting each order once."""
    run_time = run_time or utc_now()
    return (
        booked_quantity(spark, source, run_time)
        .groupBy(SKU)
        .agg(
            F.count("*").alias("orders"), F.sum("item_quantity").alias("item_quantity")
        )
    )
