"""Stock positions and remaining stock per SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillboard.functions.codes import is_backordered_stock, is_on_hand_stock
from tillboard.functions.measures import total
from tillboard.operators.joins import salted_join
from tillboard.rules import DEFAULT_RULES, Rules
from tillboard.sources.schemas import SKU


def join_stock_details(
    stock_headers_df: DataFrame, stock_details_df: DataFrame
) -> DataFrame:
    """Join stock headers to their total ``quantity`` and row count (``copies``) per status."""
    status_totals_df = stock_details_df.groupBy("stock_id", "stock_status").agg(
        F.count("*").alias("copies"), F.sum("quantity").alias("quantity")
    )
    return stock_headers_df.join(status_totals_df, "stock_id")


def with_stock_buckets(stock_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Classify each stock quantity as on hand (``real_stock_qty``), backordered or neither."""
    quantity = F.col("quantity")
    return stock_df.withColumns(
        {
            "real_stock_qty": F.when(is_on_hand_stock(rules), quantity).otherwise(0),
            "backordered_stock_qty": F.when(
                is_backordered_stock(rules), quantity
            ).otherwise(0),
        }
    )


def sum_stock_buckets(buckets_df: DataFrame) -> DataFrame:
    """Sum on-hand and backordered quantities into a stock position per SKU."""
    return buckets_df.groupBy(SKU).agg(
        total("real_stock_qty").alias("real_stock_qty"),
        total("backordered_stock_qty").alias("backordered_stock_qty"),
    )


def compute_total_stock(positions_df: DataFrame) -> DataFrame:
    """Compute ``total_stock`` per SKU as on-hand plus backordered stock."""
    total_qty = F.col("real_stock_qty") + F.col("backordered_stock_qty")
    return positions_df.select(SKU, total_qty.alias("total_stock"))


def with_remaining_stock(sales_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Add ``stock_quantity``: the SKU's total stock minus the row's ``item_quantity``.

    The result is null, not 0, for a SKU without a stock position. The column is non-additive,
    because every row of a SKU subtracts from the same total stock.
    """
    joined_df = salted_join(
        sales_df,
        compute_total_stock(positions_df),
        [SKU],
        "left",
        spread_by=["item_code", "item_name"],
    )
    remaining_qty = F.col("total_stock") - F.col("item_quantity")
    return joined_df.withColumn("stock_quantity", remaining_qty).drop("total_stock")
