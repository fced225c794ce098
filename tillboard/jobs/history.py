"""Maintain history tables, since every refresh overwrites the published report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.calendar import trading_hour
from tillboard.functions.measures import (
    MONEY_TYPE,
    line_count,
    line_value,
    to_money,
    total,
)
from tillboard.operators.orders import (
    filter_by_dates,
    join_weighted_lines,
    assign_order_windows,
)
from tillboard.plans import facts
from tillboard.plans.report import report_run, build_unstamped_report
from tillboard.rules import utc_now
from tillboard.session import (
    enable_copartitioning,
    new_scratch_path,
    estimate_partitions,
)
from tillboard.sinks import DailyTable
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import (
    DEPARTMENT,
    ORDER_KEY,
    ORDER_TIME,
    REPORT,
    UNSTAMPED_REPORT,
)

DAILY_SALES_SCHEMA = {
    "business_date": "date",
    "region_code": "string",
    "brand_code": "string",
    DEPARTMENT: "string",
    "orders": "bigint",
    "lines": "bigint",
    "amount": MONEY_TYPE,
    "last_hour_amount": MONEY_TYPE,
}


def report_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Backfill all windows' reports in one pass, partitioned by window, and return the table.

    ``days`` limits the job to the given window dates. Statuses, bookings and stock reflect their
    current state. A rerun overwrites the windows it covers.
    """
    warehouse = Warehouse.open(spark, source)
    schema = {"window_date": "date", **UNSTAMPED_REPORT}
    history = DailyTable(
        spark, target or new_scratch_path(spark, "backfill"), schema, "window_date"
    )
    if days:
        orders = assign_order_windows(warehouse.headers, warehouse.rules)
        warehouse, _ = facts.get_date_scope(warehouse, orders, "window_date", days)
    with facts.partitioned_by_order(warehouse) as partitioned_warehouse:
        orders = assign_order_windows(
            partitioned_warehouse.headers, partitioned_warehouse.rules
        )
        orders = filter_by_dates(orders, "window_date", days) if days else orders
        history.reload(
            build_unstamped_report(partitioned_warehouse, orders, per=["window_date"]),
            days,
        )
    return history.read()


def merge_report_run(
    spark: SparkSession, source: Source, target: str, run_time: datetime | None = None
) -> DataFrame:
    """Merge one run into a history table of the latest run per window and return the table.

    The run overwrites its own window's partition, even if it has no rows. Others are unchanged.
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    history = DailyTable(
        spark, target, {"window_date": "date", **REPORT}, "window_date"
    )
    window = warehouse.rules.window_for(run_time)
    with report_run(warehouse, run_time) as report:
        window_report = report.withColumn("window_date", F.lit(window.date))
        history.replace_days(window_report, covered=[window.date])
    return history.read()


def business_day_close(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Write full-day sales for all business days, or only ``days``, and return the table.

    No report covers a full day, because its window closes an hour before the day ends.
    ``last_hour_amount`` is the portion that is only reported in the next window. Closing a day
    again overwrites its partition.
    """
    warehouse = Warehouse.open(spark, source)
    table = DailyTable(
        spark,
        target or new_scratch_path(spark, "days"),
        DAILY_SALES_SCHEMA,
        "business_date",
    )
    in_last_hour = trading_hour(F.col(ORDER_TIME), warehouse.rules) == 23
    orders = facts.get_placed_orders(warehouse).withColumn("in_last_hour", in_last_hour)
    num_partitions = estimate_partitions(warehouse.headers, warehouse.details)
    warehouse, orders = facts.get_date_scope(warehouse, orders, "business_date", days)
    group_keys = ["business_date", "region_code", "brand_code", DEPARTMENT]
    # The join co-locates each order's lines, so pre-aggregating by order needs no shuffle.
    sales = (
        join_weighted_lines(
            orders, warehouse.details, "region_code", "brand_code", "in_last_hour"
        )
        .groupBy(*ORDER_KEY, *group_keys)
        .agg(
            line_count().alias("lines"),
            F.sum(line_value()).alias("amount"),
            F.sum(F.when(F.col("in_last_hour"), line_value())).alias(
                "last_hour_amount"
            ),
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("orders"),
            total("lines").alias("lines"),
            *(
                to_money(F.sum(name)).alias(name)
                for name in ("amount", "last_hour_amount")
            ),
        )
    )
    with enable_copartitioning(spark, num_partitions):
        table.reload(sales, days)
    return table.read()
