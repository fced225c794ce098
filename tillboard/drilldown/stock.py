"""Drill-down views showing how the report's remaining stock is derived from stock records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.drilldown.quantities import sku_booked_quantity
from tillboard.functions.calendar import timestamp_literal
from tillboard.functions.codes import is_backordered_stock, is_on_hand_stock
from tillboard.functions.measures import total
from tillboard.operators.joins import salted_join
from tillboard.operators.stock import (
    compute_total_stock,
    with_stock_buckets,
    with_remaining_stock,
)
from tillboard.plans.report import item_sales, stock_position
from tillboard.rules import utc_now
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import SKU


def stock_record_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each stock record's quantity across all statuses (0 if all quantities are null)."""
    return (
        Warehouse.open(spark, source)
        .stock_details.groupBy("stock_id")
        .agg(
            F.count("quantity").alias("known_rows"), total("quantity").alias("quantity")
        )
    )


def stock_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the on-hand and backordered quantities of each joined stock header and detail row."""
    warehouse = Warehouse.open(spark, source)
    buckets = with_stock_buckets(_join_stock_tables(warehouse), warehouse.rules)
    return buckets.select(SKU, "real_stock_qty", "backordered_stock_qty")


def sellable_stock_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock rows whose status is sellable for their stock type."""
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    is_confirmed = F.col("stock_type") == rules.confirmed_type
    is_sellable = F.when(is_confirmed, is_on_hand_stock(rules)).otherwise(
        is_backordered_stock(rules)
    )
    return _join_stock_tables(warehouse).filter(is_sellable)


def stock_states(spark: SparkSession, source: Source) -> DataFrame:
    """Count SKUs and sum their stock by availability: on hand, backordered, both or neither."""
    on_hand = F.col("real_stock_qty")
    backordered = F.col("backordered_stock_qty")
    return (
        stock_position(spark, source)
        .groupBy(
            (on_hand > 0).alias("has_real"), (backordered > 0).alias("has_backordered")
        )
        .agg(
            F.count(SKU).alias("skus"),
            F.sum(on_hand + backordered).alias("total_stock"),
        )
    )


def stamped_stock_position(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return the stock position with the run timestamp, for use as a stock history snapshot."""
    run_time = run_time or utc_now()
    return stock_position(spark, source).withColumn(
        "updated_datetime", timestamp_literal(run_time)
    )


def sku_stock_balance(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return on-hand plus backordered stock minus a run's booked quantity for each SKU.

    The balance is null if either the stock or the booked quantity is null.
    """
    run_time = run_time or utc_now()
    stock = compute_total_stock(stock_position(spark, source))
    return (
        sku_booked_quantity(spark, source, run_time)
        .join(stock, SKU, "left")
        .withColumn("balance", F.col("total_stock") - F.col("item_quantity"))
    )


def item_stock(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Left join each feed's item sales to on-hand and backordered stock (null if unmatched)."""
    run_time = run_time or utc_now()
    sales = item_sales(spark, source, run_time)
    positions = stock_position(spark, source)
    return salted_join(
        sales, positions, [SKU], "left", spread_by=["item_code", "item_name"]
    )


def remaining_stock(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return each feed's item sales with the stock left after subtracting that row's quantity."""
    run_time = run_time or utc_now()
    return with_remaining_stock(
        item_sales(spark, source, run_time), stock_position(spark, source)
    )


def _join_stock_tables(warehouse: Warehouse) -> DataFrame:
    return warehouse.stock_headers.join(warehouse.stock_details, "stock_id")
