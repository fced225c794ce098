"""Filter order headers and join them to the order lines used by the report."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillboard.functions.calendar import business_date, window_date, is_in_window
from tillboard.functions.codes import is_active, item_code
from tillboard.functions.measures import zero_if_null
from tillboard.operators.joins import count_copies
from tillboard.rules import DEFAULT_RULES, ReportingWindow, Rules
from tillboard.sources.schemas import (
    LINE_KEY,
    LINE_PRICE,
    ORDER_DATE,
    ORDER_KEY,
    ORDER_TIME,
    SKU,
    get_join_key,
)


def filter_by_window(headers_df: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return the headers whose order time falls within the reporting window.

    Parquet statistics do not prune ``timestamp_ntz`` columns. If the headers are partitioned by
    ``order_date``, that column is filtered too, so a run reads two days instead of all history.
    """
    if ORDER_DATE in headers_df.columns:
        headers_df = headers_df.filter(
            F.col(ORDER_DATE).between(window.start.date(), window.end.date())
        )
    return headers_df.filter(is_in_window(F.col(ORDER_TIME), window))


def filter_by_dates(
    orders_df: DataFrame, date_column: str, dates: Collection[date]
) -> DataFrame:
    """Filter orders by business or window date. Both are within one day of the order date."""
    if ORDER_DATE in orders_df.columns:
        partition_dates = {
            day + timedelta(days=offset) for day in dates for offset in (-1, 0, 1)
        }
        orders_df = orders_df.filter(F.col(ORDER_DATE).isin(*partition_dates))
    return orders_df.filter(F.col(date_column).isin(*dates))


def filter_placed_orders(
    headers_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep active headers with a non-null order time and add their business date.

    Region and brand codes are upper-cased here. No other code is upper-cased in the pipeline.
    """
    return headers_df.filter(
        is_active(rules) & F.col(ORDER_TIME).isNotNull()
    ).withColumns(
        {
            "region_code": F.upper("region_code"),
            "brand_code": F.upper("brand_code"),
            "business_date": business_date(F.col(ORDER_TIME), rules),
        }
    )


def assign_order_windows(
    headers_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``window_date`` to placed orders, dropping those that fall in no reporting window."""
    orders_df = filter_placed_orders(headers_df, rules)
    dated_orders_df = orders_df.withColumn(
        "window_date", window_date(F.col(ORDER_TIME), rules)
    )
    return dated_orders_df.dropna(subset="window_date")


def get_first_order_times(
    orders_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the earliest order time per order number across all feeds, used to date bookings."""
    first_times_df = orders_df.groupBy("order_no").agg(
        F.min(ORDER_TIME).alias(ORDER_TIME)
    )
    return first_times_df.withColumn(
        "business_date", business_date(F.col(ORDER_TIME), rules)
    )


def with_item_code_and_price(details_df: DataFrame) -> DataFrame:
    """Add the display ``item_code`` and rename the line price column to ``price``."""
    return details_df.withColumn("item_code", item_code()).withColumnRenamed(
        LINE_PRICE, "price"
    )


def with_lines(orders_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Inner join orders to their detail rows, dropping orders without lines."""
    return orders_df.join(
        with_item_code_and_price(details_df), get_join_key(details_df, *ORDER_KEY)
    )


def with_skus(lines_df: DataFrame, allocations_df: DataFrame) -> DataFrame:
    """Left join lines to their allocation rows. Unallocated lines get a null SKU."""
    return lines_df.join(
        allocations_df, get_join_key(allocations_df, *LINE_KEY), "left"
    )


def join_weighted_lines(
    orders_df: DataFrame, details_df: DataFrame, *order_columns: str
) -> DataFrame:
    """Join like ``with_lines``, but collapse duplicate headers into a ``copies`` weight.

    The only header columns retained are the order key, the business date and ``order_columns``.
    """
    return with_lines(
        count_copies(orders_df, *ORDER_KEY, "business_date", *order_columns), details_df
    )


def with_weighted_skus(lines_df: DataFrame, allocations_df: DataFrame) -> DataFrame:
    """Apply ``with_skus`` to weighted lines, multiplying ``copies`` by the allocation count."""
    join_key = get_join_key(allocations_df, *LINE_KEY)
    sku_counts_df = count_copies(allocations_df, *join_key, SKU).withColumnRenamed(
        "copies", "allocated"
    )
    copies = F.col("copies") * F.coalesce("allocated", F.lit(1))
    return (
        with_skus(lines_df, sku_counts_df)
        .withColumn("copies", copies)
        .drop("allocated")
    )


def compute_order_totals(details_df: DataFrame) -> DataFrame:
    """Compute each order's detail row count (``lines``) and unrounded ``price_sum``."""
    return details_df.groupBy(ORDER_KEY).agg(
        F.count("*").alias("lines"), F.sum(LINE_PRICE).alias("price_sum")
    )


def with_order_totals(orders_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Add the ``compute_order_totals`` columns, defaulting to 0 for orders without detail rows."""
    return orders_df.join(
        compute_order_totals(details_df), ORDER_KEY, "left"
    ).withColumns(
        {"lines": zero_if_null("lines"), "price_sum": zero_if_null("price_sum")}
    )
