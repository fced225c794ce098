"""Joins and aggregations for the units that orders have booked against stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillboard.functions.codes import (
    is_counted_stock_type,
    is_not_gift,
    is_not_cancelled,
)
from tillboard.functions.measures import total
from tillboard.operators.joins import count_copies
from tillboard.rules import DEFAULT_RULES, Rules
from tillboard.sources.schemas import ORDER_KEY, SKU, get_join_key

BOOKING_ID = "booking_header_id"


def with_booked_skus(bookings: DataFrame, booking_details: DataFrame) -> DataFrame:
    """Join deduplicated booking headers to their details, weighting ``units`` by ``copies``."""
    joined = bookings.join(booking_details, get_join_key(booking_details, BOOKING_ID))
    return joined.withColumn("units", F.col("booking_quantity") * F.col("copies"))


def join_booking_details(
    booking_headers: DataFrame, booking_details: DataFrame
) -> DataFrame:
    """Join booking details to headers, collapsing duplicate headers into a ``copies`` count."""
    return with_booked_skus(
        count_copies(booking_headers, *booking_headers.columns), booking_details
    )


def filter_eligible_details(
    booking_details: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the details that add to booked quantity: non-gift rows with a counted stock type."""
    return booking_details.filter(is_not_gift(rules) & is_counted_stock_type(rules))


def sum_booked_units(
    booking_headers: DataFrame,
    booking_details: DataFrame,
    group_keys: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum ``units`` per group for non-cancelled, non-gift bookings of counted stock types."""
    active_headers = booking_headers.filter(is_not_cancelled()).drop(
        "order_cancel_status"
    )
    joined = join_booking_details(
        active_headers, filter_eligible_details(booking_details, rules)
    )
    return joined.groupBy(*group_keys).agg(total("units").alias("units"))


def aggregate_order_bookings(
    orders: DataFrame,
    booking_headers: DataFrame,
    booking_details: DataFrame,
    rules: Rules = DEFAULT_RULES,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the report's ``item_quantity`` per order and SKU from active, non-gift bookings.

    A booking counts once per header row of its order, and in every feed that uses the order number.
    Uncounted stock types contribute 0. ``extra_keys`` lists additional grouping columns from
    ``orders``, such as the window date; each group is aggregated as if it were a separate run.
    """
    group_keys = [*extra_keys, *ORDER_KEY]
    bookings = (
        booking_headers.filter(is_not_cancelled())
        .join(
            count_copies(orders, *group_keys), get_join_key(booking_headers, "order_no")
        )
        .groupBy(*group_keys, BOOKING_ID)
        .agg(F.sum("copies").alias("copies"))
    )
    joined = with_booked_skus(bookings, booking_details.filter(is_not_gift(rules)))
    counted_units = F.when(is_counted_stock_type(rules), F.col("units")).otherwise(0)
    return joined.groupBy(*group_keys, SKU).agg(
        F.sum(counted_units).alias("item_quantity")
    )
