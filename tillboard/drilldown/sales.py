"""Drill-down views showing how report sales amounts are derived from source rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.codes import ITEM_CODE_PARTS, is_active, item_code
from tillboard.functions.measures import line_count, to_money
from tillboard.operators.changes import HEADER_COLUMNS
from tillboard.operators.joins import any_null, union_by_name, count_copies
from tillboard.operators.orders import (
    with_item_code_and_price,
    join_weighted_lines,
    with_lines,
    with_skus,
    with_weighted_skus,
)
from tillboard.plans import facts
from tillboard.plans.report import item_sales
from tillboard.rules import utc_now
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import (
    DEPARTMENT,
    LINE_KEY,
    LINE_PRICE,
    ORDER_KEY,
    REPORT_KEYS,
    SKU,
    STYLE,
)


def source_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count total rows and rows containing a null for each input table."""
    return union_by_name(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(any_null(table.columns)).alias("rows_with_null"),
        )
        for name, table in Warehouse.open(spark, source).report_inputs().items()
    )


def active_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Return order header rows whose status counts as a sale, across all dates."""
    warehouse = Warehouse.open(spark, source)
    return warehouse.headers.filter(is_active(warehouse.rules)).select(HEADER_COLUMNS)


def market_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Count header rows per raw region and brand code, alongside the normalized report codes."""
    return count_copies(
        Warehouse.open(spark, source).headers, "region_code", "brand_code"
    ).select(
        "region_code",
        "brand_code",
        F.upper("region_code").alias("report_region"),
        F.upper("brand_code").alias("report_brand"),
        F.col("copies").alias("header_rows"),
    )


def line_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Select the department, style and price of each detail row, with readable aliases."""
    return Warehouse.open(spark, source).details.select(
        *LINE_KEY,
        F.col(DEPARTMENT).alias("department"),
        F.col(STYLE).alias("style"),
        F.col(LINE_PRICE).alias("price"),
    )


def line_item_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the display item code of each detail row."""
    return with_item_code_and_price(Warehouse.open(spark, source).details).select(
        *LINE_KEY, "item_code"
    )


def item_code_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each combination of the four code parts with its item code (null if a part is null)."""
    parts = count_copies(Warehouse.open(spark, source).details, *ITEM_CODE_PARTS)
    return parts.withColumnRenamed("copies", "detail_rows").withColumn(
        "item_code", item_code()
    )


def header_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Join order headers to their detail rows, without filtering by status or date."""
    warehouse = Warehouse.open(spark, source)
    lines = with_lines(warehouse.headers, warehouse.details)
    return lines.select(*LINE_KEY, "order_status", "item_code", "price")


def line_allocations(spark: SparkSession, source: Source) -> DataFrame:
    """Left join detail rows to their allocated SKUs; ``allocated`` is false for unmatched rows."""
    warehouse = Warehouse.open(spark, source)
    allocations = warehouse.allocations.withColumn("allocated", F.lit(True))
    lines = with_skus(with_item_code_and_price(warehouse.details), allocations).fillna(
        False, "allocated"
    )
    return lines.select(*LINE_KEY, STYLE, "price", SKU, "allocated")


def pooled_allocations(spark: SparkSession, source: Source) -> DataFrame:
    """Union the allocation rows of all feeds with no feed column, as in the booking tables."""
    return union_by_name(
        Warehouse.open(spark, source).stored_tables("allocation").values()
    )


def order_price_sums(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unrounded sum of line prices per order (null if all its prices are null)."""
    details = Warehouse.open(spark, source).details
    return details.groupBy(ORDER_KEY).agg(F.sum(LINE_PRICE).alias("price_sum"))


def order_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's exact price sum and its amount rounded to two decimal places."""
    return order_price_sums(spark, source).withColumn("amount", to_money("price_sum"))


def item_line_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count SKU lines grouped by the seven report keys, across all dates."""
    lines = facts.get_sku_lines(
        Warehouse.open(spark, source), "region_code", "brand_code"
    )
    return lines.groupBy(REPORT_KEYS).agg(line_count().alias("lines"))


def all_feed_sales(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Union item sales as the report does, with no feed column or aggregation across feeds."""
    run_time = run_time or utc_now()
    return item_sales(spark, source, run_time).drop("feed")


def report_funnel(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Count rows per feed at each stage of a run, from order headers to report rows."""
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    scoped_warehouse, orders = facts.get_run_scope(warehouse, run_time)
    sold_lines = join_weighted_lines(
        orders, scoped_warehouse.details, "region_code", "brand_code"
    )
    sku_lines = with_weighted_skus(sold_lines, scoped_warehouse.allocations)
    items = sku_lines.select("feed", *REPORT_KEYS).distinct()
    stages = {
        "headers": (warehouse.headers, F.count("*")),
        "active_orders": (orders, F.count("*")),
        "sold_lines": (sold_lines, line_count()),
        "sku_lines": (sku_lines, line_count()),
        "report_rows": (items, F.count("*")),
    }
    return union_by_name(
        df.groupBy("feed").agg(
            F.lit(stage).alias("stage"), count_expr.alias("row_count")
        )
        for stage, (df, count_expr) in stages.items()
    )
