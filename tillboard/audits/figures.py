"""Reconciliation audits that explain double counting and omissions in the report's figures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillboard.functions.calendar import is_in_window
from tillboard.functions.codes import (
    is_active,
    is_counted_stock_type,
    is_active_booking,
    is_not_cancelled,
)
from tillboard.functions.measures import (
    total_amount,
    line_count,
    line_value,
    to_money,
    total,
)
from tillboard.operators.bookings import sum_booked_units, join_booking_details
from tillboard.operators.joins import (
    any_null,
    null_safe_semi_join,
    salted_join,
    hint_shuffle_join,
    union_by_name,
    count_copies,
)
from tillboard.operators.ordered import top_n_per_group
from tillboard.operators.orders import (
    compute_order_totals,
    assign_order_windows,
    with_lines,
    with_weighted_skus,
)
from tillboard.operators.stock import compute_total_stock
from tillboard.plans import facts
from tillboard.plans.report import get_report_lines
from tillboard.rules import utc_now
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import LINE_KEY, LINE_PRICE, ORDER_KEY, ORDER_TIME, SKU

ORDER_AND_SKU = ["order_no", SKU]


def report_deduplicated(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Build a deduplicated report per business date, region, brand and SKU.

    Keeps the latest header row per order and the highest price and lowest SKU per line, and counts
    each booking once per order. Feeds are combined, and stock is net of the units booked across
    all of the SKU's rows.
    """
    run_time = run_time or utc_now()
    warehouse, orders = facts.get_run_scope(Warehouse.open(spark, source), run_time)
    group_cols = ["business_date", "region_code", "brand_code"]

    sort_cols = [
        F.desc(ORDER_TIME),
        *map(F.asc_nulls_last, ["region_code", "brand_code"]),
    ]
    headers = top_n_per_group(orders, ORDER_KEY, sort_cols, 1, "version").select(
        *ORDER_KEY, *group_cols
    )
    line_skus = warehouse.allocations.groupBy(LINE_KEY).agg(F.min(SKU).alias(SKU))
    order_sku_totals = (
        salted_join(warehouse.details, headers, ORDER_KEY)
        .groupBy(*LINE_KEY, *group_cols)
        .agg(F.max(LINE_PRICE).alias("price"))
        .join(line_skus, LINE_KEY, "left")
        .groupBy(*ORDER_KEY, *group_cols, SKU)
        .agg(F.count("*").alias("lines"), F.sum("price").alias("price_sum"))
    )

    bookings = warehouse.booking_headers.distinct()
    booked_units = sum_booked_units(
        bookings, warehouse.booking_details, ORDER_AND_SKU, warehouse.rules
    )
    sales = (
        order_sku_totals.join(booked_units, ORDER_AND_SKU, "left")
        .groupBy(*group_cols, SKU)
        .agg(
            F.sum("lines").alias("lines"),
            to_money(F.sum("price_sum")).alias("amount"),
            total("units").alias("units"),
        )
    )
    net_stock = F.col("total_stock") - F.sum("units").over(Window.partitionBy(SKU))
    return sales.join(
        compute_total_stock(facts.get_stock_positions(warehouse)), SKU, "left"
    ).select(*sales.columns, net_stock.alias("stock_quantity"))


def fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find booked quantities inflated by join fan-out in any reporting window.

    The report multiplies each quantity by the SKU's line count and again by the header row count.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    orders = count_copies(
        assign_order_windows(warehouse.headers, rules), "window_date", *ORDER_KEY
    )
    orders = orders.withColumn("header_rows", F.col("copies"))
    lines = with_lines(orders, hint_shuffle_join(warehouse.details))
    multi_line_skus = (
        with_weighted_skus(lines, hint_shuffle_join(warehouse.allocations))
        .groupBy("window_date", *ORDER_KEY, SKU, "header_rows")
        .agg(line_count().alias("sku_lines"))
        .filter(F.col("sku_lines") > 1)
    )
    booked_units = sum_booked_units(
        warehouse.booking_headers, warehouse.booking_details, ORDER_AND_SKU, rules
    )
    reported_qty = F.col("units") * F.col("sku_lines") * F.col("header_rows")
    return multi_line_skus.join(
        booked_units.filter(F.col("units") != 0), ORDER_AND_SKU
    ).select(
        "window_date",
        *ORDER_KEY,
        SKU,
        "sku_lines",
        "header_rows",
        F.col("units").alias("booked_quantity"),
        reported_qty.alias("reported_quantity"),
        (reported_qty - F.col("units")).alias("excess_quantity"),
    )


def sales_bridge(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Compute control totals showing why a run excludes detail rows or how often it counts them.

    Per feed, ``detail_rows`` and ``source_sum`` reconcile to the full detail table, and
    ``reported_sum`` reconciles to the report's sales before rounding.
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    is_reported = is_active(rules) & is_in_window(
        F.col(ORDER_TIME), rules.window_for(run_time)
    )
    header_counts = warehouse.headers.groupBy(ORDER_KEY).agg(
        F.count_if(is_active(rules)).alias("active_rows"),
        F.count_if(is_reported).alias("window_rows"),
    )
    outcome = (
        F.when(F.col("active_rows").isNull(), "no_header")
        .when(F.col("active_rows") == 0, "inactive")
        .when(F.col("window_rows") == 0, "outside_window")
        .otherwise("reported")
    )
    source_totals = compute_order_totals(warehouse.details).join(
        header_counts, ORDER_KEY, "left"
    )
    source_totals = source_totals.select(
        "feed", outcome.alias("outcome"), "lines", "price_sum"
    )
    report_lines = get_report_lines(*facts.get_run_scope(warehouse, run_time)).select(
        "feed", F.lit("reported").alias("outcome"), "price", "copies"
    )
    return (
        union_by_name([source_totals, report_lines])
        .groupBy("feed", "outcome")
        .agg(
            total("lines").alias("detail_rows"),
            total("price_sum").cast("decimal(28,4)").alias("source_sum"),
            line_count().alias("sku_lines"),
            total(line_value()).cast("decimal(28,4)").alias("reported_sum"),
        )
    )


def booking_allocation_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Find SKUs on active orders with an allocation but no uncancelled booking, or vice versa.

    Bookings have no feed column, so feeds are combined by order number.
    """
    warehouse = Warehouse.open(spark, source)
    bookings = join_booking_details(
        warehouse.booking_headers, warehouse.booking_details
    )
    allocations_and_bookings = union_by_name(
        [
            warehouse.allocations.select(*ORDER_AND_SKU, F.lit(1).alias("allocated")),
            bookings.filter(is_not_cancelled()).select(
                *ORDER_AND_SKU, F.col("copies").alias("booked")
            ),
        ]
    )
    unmatched = (
        allocations_and_bookings.filter(~any_null(ORDER_AND_SKU))
        .groupBy(ORDER_AND_SKU)
        .agg(F.sum("allocated").alias("allocated"), F.sum("booked").alias("booked"))
        .filter(any_null(["allocated", "booked"]))
    )
    active_orders = warehouse.headers.filter(is_active(warehouse.rules)).select(
        "order_no"
    )
    return null_safe_semi_join(unmatched, active_orders).select(
        *ORDER_AND_SKU,
        F.when(F.col("booked").isNull(), "not_booked")
        .otherwise("not_allocated")
        .alias("issue"),
        F.coalesce("allocated", "booked").alias("row_count"),
    )


def unbooked_sales_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lines and sales by feed, business date and reason for having no booked quantity.

    The reason is the first check that all booking rows for the line's order and SKU fail. Lines
    that do have a booked quantity are labelled ``booked``.
    """
    with facts.partitioned_by_order(Warehouse.open(spark, source)) as warehouse:
        return materialize(_sales_by_reason(warehouse))


def _sales_by_reason(warehouse: Warehouse) -> DataFrame:
    is_active_row = is_active_booking(warehouse.rules)
    is_counted_row = is_active_row & is_counted_stock_type(warehouse.rules)
    booking_reason = (
        F.when(F.count_if(is_not_cancelled()) == 0, "cancelled")
        .when(F.count_if(is_active_row) == 0, "novelty")
        .when(F.count_if(is_counted_row) == 0, "uncounted_type")
        .when(total(F.when(is_counted_row, F.col("units"))) == 0, "zero_quantity")
        .otherwise("booked")
    )
    reasons = (
        join_booking_details(warehouse.booking_headers, warehouse.booking_details)
        .groupBy(ORDER_AND_SKU)
        .agg(booking_reason.alias("reason"))
    )
    reason = F.coalesce(
        "reason", F.when(F.col(SKU).isNull(), "no_sku").otherwise("no_booking")
    )
    return (
        salted_join(facts.get_sku_lines(warehouse), reasons, ORDER_AND_SKU, "left")
        .groupBy("feed", "business_date", reason.alias("reason"))
        .agg(line_count().alias("lines"), total_amount().alias("amount"))
    )
