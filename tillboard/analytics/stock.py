"""Stock analytics: regional allocation, out-of-stock sizes, valuation, bucket totals and ageing."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillboard.functions.calendar import business_date, timestamp_literal
from tillboard.functions.codes import is_backordered_stock, is_on_hand_stock
from tillboard.functions.measures import MONEY_TYPE, line_count, total
from tillboard.operators.joins import any_null, salted_join, hint_shuffle_join
from tillboard.operators.ledger import aggregate_daily_movements
from tillboard.operators.orders import with_item_code_and_price, with_skus
from tillboard.operators.stock import join_stock_details, compute_total_stock
from tillboard.plans import facts
from tillboard.rules import utc_now
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import ORDER_KEY, ORDER_TIME, SKU, STYLE


def stock_share_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each SKU's stock to regions in whole units, in proportion to their line counts.

    Uses the largest remainder method so that shares sum to the total stock: quotas are rounded
    down and the remaining units go to the largest remainders. Ties go to the lowest region code.
    """
    warehouse = Warehouse.open(spark, source)
    in_stock = compute_total_stock(facts.get_stock_positions(warehouse)).filter(
        F.col("total_stock") > 0
    )
    region_demand = (
        facts.get_allocated_lines(warehouse, "region_code")
        .groupBy(SKU, "region_code")
        .agg(line_count().alias("lines"))
        .join(in_stock, SKU)
    )
    sku_window = Window.partitionBy(SKU)
    quota_numerator = F.col("total_stock").cast("decimal(19,0)") * F.col("lines")
    remainder_window = sku_window.orderBy(
        F.desc("remainder"), F.asc_nulls_last("region_code")
    )
    unallocated_units = F.col("total_stock") - F.sum("quota").over(sku_window)
    extra_unit = (F.row_number().over(remainder_window) <= unallocated_units).cast(
        "bigint"
    )
    return (
        region_demand.withColumn("sku_lines", F.sum("lines").over(sku_window))
        .withColumn(
            "quota", F.call_function("div", quota_numerator, F.col("sku_lines"))
        )
        .withColumn("remainder", quota_numerator % F.col("sku_lines"))
        .select(
            *region_demand.columns, (F.col("quota") + extra_unit).alias("stock_share")
        )
    )


def broken_size_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find style and colour combinations with on-hand stock in some sizes but not in others."""
    warehouse = Warehouse.open(spark, source)
    group_cols = [STYLE, "display_color_code"]
    size_col = "display_size_code"
    variants = facts.get_sku_lines(warehouse).select(*group_cols, size_col, SKU)
    variants = variants.filter(~any_null(variants.columns)).distinct()
    is_stockout = F.col("stock") <= 0
    return (
        salted_join(variants, facts.get_stock_positions(warehouse), [SKU], "left")
        .groupBy(*group_cols, size_col)
        .agg(total("real_stock_qty").alias("stock"))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("sizes"),
            F.count_if(is_stockout).alias("sizes_out"),
            F.array_join(
                F.sort_array(F.collect_list(F.when(is_stockout, F.col(size_col)))), ","
            ).alias("out_list"),
            F.sum(F.when(~is_stockout, F.col("stock"))).alias("stock_left"),
        )
        .filter((F.col("sizes_out") > 0) & (F.col("sizes_out") < F.col("sizes")))
    )


def stock_valuation(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Value on-hand stock at each SKU's latest selling price and count the days since that sale.

    If several prices share the latest timestamp, the lowest is used. SKUs never sold at a positive
    price as of the run time are kept with a null value.
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    orders = (
        facts.get_placed_orders(warehouse)
        .filter(F.col(ORDER_TIME) <= timestamp_literal(run_time))
        .groupBy(ORDER_KEY)
        .agg(F.max(ORDER_TIME).alias("time"))
    )
    paid_lines = with_item_code_and_price(hint_shuffle_join(warehouse.details)).filter(
        F.col("price") > 0
    )
    allocations = hint_shuffle_join(warehouse.allocations).distinct()
    price_sort_key = F.struct("time", -F.col("price"))
    latest_sales = (
        with_skus(salted_join(paid_lines, orders, ORDER_KEY), allocations)
        .groupBy(SKU)
        .agg(
            F.max("time").alias("last_sold"),
            F.max_by("price", price_sort_key).alias("unit_price"),
        )
    )
    on_hand_qty = F.col("real_stock_qty")
    run_date = F.lit(rules.business_date_at(run_time))
    return (
        facts.get_stock_positions(warehouse)
        .filter(F.col(SKU).isNotNull() & (on_hand_qty > 0))
        .select(SKU, on_hand_qty)
        .join(latest_sales, SKU, "left")
        .withColumn(
            "stock_value",
            F.round(on_hand_qty * F.col("unit_price"), 2).cast(MONEY_TYPE),
        )
        .withColumn(
            "idle_days", F.datediff(run_date, business_date(F.col("last_sold"), rules))
        )
    )


def stock_bucket_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all stock by type and status, labelled with its report bucket, if any."""
    warehouse = Warehouse.open(spark, source)
    group_cols = ["stock_type", "stock_status"]
    bucket = (
        F.when(is_on_hand_stock(warehouse.rules), "real")
        .when(is_backordered_stock(warehouse.rules), "backordered")
        .otherwise("neither")
    )
    return (
        join_stock_details(warehouse.stock_headers, warehouse.stock_details)
        .groupBy(group_cols)
        .agg(
            bucket.alias("bucket"),
            F.sum("copies").alias("stock_rows"),
            F.count_distinct(SKU).alias("skus"),
            total("quantity").alias("quantity"),
        )
    )


def stock_ageing(
    spark: SparkSession, source: Source, last_day: date | None = None
) -> DataFrame:
    """Break down the closing stock on ``last_day`` (default: today) by receipt date.

    Assumes FIFO, so a SKU's balance is attributed to its most recent receipts.
    """
    warehouse = Warehouse.open(spark, source)
    last_day = last_day or warehouse.rules.business_date_at(utc_now())
    recency_window = Window.partitionBy(SKU).orderBy(F.desc("business_date"))
    full_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    balance = F.sum(F.col("units_in") - F.col("units_out")).over(full_window)
    units_received_later = F.sum("units_in").over(recency_window) - F.col("units_in")
    return (
        aggregate_daily_movements(warehouse.movements, last_day, warehouse.rules)
        .select(
            SKU,
            "business_date",
            "units_in",
            F.least("units_in", balance - units_received_later).alias("units_left"),
            F.datediff(F.lit(last_day), "business_date").alias("age_days"),
        )
        .filter(F.col("units_left") > 0)
    )
