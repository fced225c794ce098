"""Drill-down views showing how order timestamps map to reporting windows and business dates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions import calendar
from tillboard.operators.changes import HEADER_COLUMNS
from tillboard.operators.orders import filter_by_window
from tillboard.rules import utc_now
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import ORDER_KEY, ORDER_TIME


def window_headers(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return the header rows in a run's reporting window, regardless of status."""
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    return filter_by_window(
        warehouse.headers, warehouse.rules.window_for(run_time)
    ).select(HEADER_COLUMNS)


def window_positions(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Add a run's window bounds and classify each order as before, inside or after the window."""
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    window = warehouse.rules.window_for(run_time)
    ts = F.col(ORDER_TIME)
    start = calendar.timestamp_literal(window.start)
    end = calendar.timestamp_literal(window.end)
    position = (
        F.when(ts < start, "before").when(ts <= end, "inside").when(ts > end, "after")
    )
    return _order_times(warehouse).withColumns(
        {"window_start": start, "window_end": end, "position": position}
    )


def order_business_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the business date and trading hour of each header row."""
    warehouse = Warehouse.open(spark, source)
    ts = F.col(ORDER_TIME)
    return _order_times(warehouse).withColumns(
        {
            "business_date": calendar.business_date(ts, warehouse.rules),
            "trading_hour": calendar.trading_hour(ts, warehouse.rules),
        }
    )


def order_local_times(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each order timestamp to local time in the trading time zone."""
    warehouse = Warehouse.open(spark, source)
    local_time = calendar.to_local_time(F.col(ORDER_TIME), warehouse.rules)
    return _order_times(warehouse).withColumn("local_time", local_time)


def order_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's calendar date in UTC and in the trading time zone."""
    return order_local_times(spark, source).select(
        *ORDER_KEY,
        F.col(ORDER_TIME).cast("date").alias("utc_date"),
        F.col("local_time").cast("date").alias("local_date"),
    )


def after_midnight_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders placed between local midnight and the start of the trading day.

    These orders belong to the previous business date.
    """
    warehouse = Warehouse.open(spark, source)
    is_before_day_start = F.hour("local_time").between(
        0, warehouse.rules.day_start_hour - 1
    )
    return order_local_times(spark, warehouse).filter(is_before_day_start)


def order_day_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the window end, next window start and run cutover time on each order's UTC date."""
    warehouse = Warehouse.open(spark, source)
    window_start = calendar.at_hour(
        F.col(ORDER_TIME), warehouse.rules.window_start_hour
    )
    return _order_times(warehouse).withColumns(
        {
            "window_closes": window_start - F.lit(timedelta(seconds=1)),
            "window_opens": window_start,
            "runs_switch": calendar.first_run_time(F.col(ORDER_TIME), warehouse.rules),
        }
    )


def comparison_times(spark: SparkSession, source: Source, days: int = 1) -> DataFrame:
    """Shift each order timestamp back and forward by ``days`` for period-over-period comparison."""
    ts = F.col(ORDER_TIME)
    offset = F.lit(timedelta(days=days))
    return _order_times(Warehouse.open(spark, source)).withColumns(
        {"earlier_time": ts - offset, "later_time": ts + offset}
    )


def order_time_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Format each order timestamp as a sortable string, truncated to the second."""
    formatted_ts = calendar.format_timestamp(F.col(ORDER_TIME))
    return _order_times(Warehouse.open(spark, source)).withColumn(
        "time_text", formatted_ts
    )


def sub_second_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with fractional-second timestamps. Only these can fall between windows."""
    truncated_ts = F.col("time_text").cast("timestamp_ntz")
    order_times = order_time_texts(spark, source).withColumn(
        "whole_second", truncated_ts
    )
    return order_times.filter(truncated_ts < F.col(ORDER_TIME))


def _order_times(warehouse: Warehouse) -> DataFrame:
    return warehouse.headers.select(*ORDER_KEY, ORDER_TIME)
