"""Sales and booked quantity per item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.functions.measures import line_value, to_money, total
from tillboard.operators.joins import salted_join
from tillboard.sources.schemas import DEPARTMENT, ORDER_KEY, REPORT_KEYS, SKU


def aggregate_item_sales(
    lines_df: DataFrame, bookings_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate weighted SKU lines by feed and report keys, leaving ``item_price`` unrounded.

    Each line contributes its order's full booked quantity for the SKU, so two lines with the same
    SKU count it twice. Prices are summed as is and never multiplied by a quantity.
    """
    joined_df = salted_join(
        lines_df, bookings_df, [*per, *ORDER_KEY, SKU], "left", spread_by=["item_code"]
    )
    return joined_df.groupBy(*per, "feed", *REPORT_KEYS).agg(
        F.sum(line_value()).alias("item_price"),
        total(F.col("item_quantity") * F.col("copies")).alias("item_quantity"),
    )


def with_rounded_price(items: DataFrame) -> DataFrame:
    """Round ``item_price`` to the monetary amount shown in the report."""
    return items.withColumn("item_price", to_money("item_price"))


def report_sort_order() -> dict[str, Column]:
    """Return the report's sort expressions, keyed by column name. Nulls sort last."""
    columns = [
        "business_date",
        "region_code",
        "brand_code",
        "item_price",
        DEPARTMENT,
        SKU,
    ]
    return {
        name: F.desc(name) if name == "item_price" else F.asc_nulls_last(name)
        for name in columns
    }
