"""Booked demand and stock coverage analytics."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.codes import is_not_gift, is_not_cancelled
from tillboard.functions.measures import zero_if_null, safe_divide, total
from tillboard.operators.bookings import join_booking_details
from tillboard.operators.joins import CATALOG_SALTS, salted_join
from tillboard.operators.ordered import range_partition, with_running_sums
from tillboard.operators.stock import compute_total_stock
from tillboard.plans import facts
from tillboard.rules import utc_now
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import ORDER_TIME, SKU


def sku_net_stock(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return net stock per SKU after subtracting all bookings in the run's window.

    The report subtracts only one row's quantity, so it can show stock for a SKU that is oversold.
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    units = F.col("units")
    real_stock = F.col("real_stock_qty")
    stock_state = (
        F.when(real_stock.isNull(), "no_stock_record")
        .when(F.col("net_stock") < 0, "oversold")
        .when(units > real_stock, "needs_backorder")
        .otherwise("covered")
    )
    return (
        facts.get_window_demand(warehouse, run_time)
        .groupBy(SKU)
        .agg(F.count("*").alias("orders"), F.sum(units).alias("units"))
        .join(facts.get_stock_positions(warehouse), SKU, "left")
        .withColumn("net_stock", real_stock + F.col("backordered_stock_qty") - units)
        .withColumn("stock_state", stock_state)
    )


def booking_fill_sequence(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Allocate real stock, then backordered stock, to the window's orders on a FIFO basis.

    Each allocation depends on the cumulative demand of earlier orders for the same SKU. This is a
    distributed running sum, so even a heavily skewed SKU is processed in parallel.
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    demand_df = range_partition(
        facts.get_window_demand(warehouse, run_time), SKU, ORDER_TIME, "order_no"
    )
    demand_df = salted_join(
        with_running_sums(demand_df, by=[SKU], units_so_far="units"),
        facts.get_stock_positions(warehouse),
        [SKU],
        "left",
        spread_by=["order_no"],
        salts=CATALOG_SALTS,
    )
    units = F.col("units")

    def allocate_from(stock: Column) -> Column:
        return F.least(
            units, _clamp_non_negative(stock - (F.col("units_so_far") - units))
        )

    real_stock = _clamp_non_negative(F.col("real_stock_qty"))
    sellable_stock = real_stock + _clamp_non_negative(F.col("backordered_stock_qty"))
    return demand_df.select(
        SKU,
        "order_no",
        ORDER_TIME,
        units,
        allocate_from(real_stock).alias("from_real"),
        (allocate_from(sellable_stock) - allocate_from(real_stock)).alias(
            "from_backorder"
        ),
        (units - allocate_from(sellable_stock)).alias("short_units"),
    )


def stock_cover_days(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    days: int = 28,
) -> DataFrame:
    """Return days of stock cover per SKU at the sales rate of the last ``days`` business days.

    ``sell_through`` is units sold in that period / (units sold + current stock).
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    today = warehouse.rules.business_date_at(run_time)
    demand_df = (
        facts.get_demand_between(warehouse, today - timedelta(days=days - 1), today)
        .groupBy(SKU)
        .agg(F.sum("units").alias("units"))
    )
    stock_df = compute_total_stock(facts.get_stock_positions(warehouse)).filter(
        F.col(SKU).isNotNull()
    )
    units = zero_if_null("units")
    stock = (
        F.when(F.col("total_stock") < 0, 0)
        .otherwise(F.col("total_stock"))
        .cast("double")
    )
    return demand_df.join(stock_df, SKU, "full").select(
        SKU,
        units.alias("units"),
        "total_stock",
        safe_divide(stock * days, units).alias("cover_days"),
        safe_divide(units, units + stock).alias("sell_through"),
    )


def booking_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Sum active orders' booked units per business day, by stock type or exclusion reason."""
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    stock_type = F.col("stock_type")
    stock_category = (
        F.when(stock_type == rules.confirmed_type, "confirmed")
        .when(stock_type == rules.in_transit_type, "in_transit")
        .when(stock_type == rules.pre_order_type, "pre_order")
        .otherwise("other")
    )
    category = (
        F.when(~is_not_cancelled(), "cancelled")
        .when(is_not_gift(rules), stock_category)
        .otherwise("novelty")
    )
    categories = [
        "confirmed",
        "in_transit",
        "pre_order",
        "other",
        "novelty",
        "cancelled",
    ]
    return (
        join_booking_details(
            facts.get_dated_bookings(warehouse).drop("order_no"),
            warehouse.booking_details,
        )
        .withColumn("kind", category)
        .groupBy("business_date")
        .agg(
            *(
                total(F.when(F.col("kind") == name, F.col("units"))).alias(
                    f"{name}_units"
                )
                for name in categories
            )
        )
    )


def approx_heavy_skus(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter SKUs in the booking lines using a fixed-size frequent-items sketch.

    The result includes every SKU with at least ``share`` of the lines and none below ``share / 2``.
    The sketch is sized for a maximum error of ``share / 4``, so a threshold of ``0.75 * share``
    guarantees both bounds.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(14 / share)
    sketch_df = (
        Warehouse.open(spark, source)
        .booking_details.filter(F.col(SKU).isNotNull())
        .agg(
            F.call_function(
                "approx_top_k", F.col(SKU), F.lit(top_k), F.lit(max_items_tracked)
            ).alias("top"),
            F.count("*").alias("total_rows"),
        )
    )
    estimates_df = sketch_df.select(
        F.inline("top").alias(SKU, "approx_rows"), "total_rows"
    )
    return estimates_df.filter(
        F.col("approx_rows") >= 0.75 * share * F.col("total_rows")
    )


def _clamp_non_negative(value: Column) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))
