"""Estimate distinct counts for any period from daily sketches, since the counts are not additive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.calendar import week_start
from tillboard.functions.measures import line_count
from tillboard.operators.orders import join_weighted_lines, with_weighted_skus
from tillboard.plans import facts
from tillboard.session import new_scratch_path
from tillboard.sinks import DailyTable
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import DEPARTMENT, ORDER_KEY, SKU

# 2^14 registers: at most 16 KB per HyperLogLog sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

DAILY_SKETCHES_SCHEMA = {
    "business_date": "date",
    DEPARTMENT: "string",
    "lines": "bigint",
    "order_sketch": "binary",
    "sku_sketch": "binary",
}


def build_daily_sketches(lines: DataFrame) -> DataFrame:
    """Aggregate weighted SKU lines into bounded-size sketches per business date and department."""
    # Hash the SKU because sketches skip empty strings. Guard nulls, whose hash is not null.
    sku_hash = F.when(F.col(SKU).isNotNull(), F.xxhash64(SKU))
    return lines.groupBy("business_date", DEPARTMENT).agg(
        line_count().alias("lines"),
        F.hll_sketch_agg(F.xxhash64(*ORDER_KEY), SKETCH_BITS).alias("order_sketch"),
        F.hll_sketch_agg(sku_hash, SKETCH_BITS).alias("sku_sketch"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders and SKUs per department by day, week and month."""
    day = F.col("business_date")
    periods = {"day": day, "week": week_start(day), "month": F.trunc(day, "month")}
    id_cols = [name for name in DAILY_SKETCHES_SCHEMA if name != "business_date"]
    return (
        sketches.withColumns(periods)
        .unpivot(id_cols, list(periods), "grain", "period_start")
        .groupBy("grain", "period_start", DEPARTMENT)
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias(
                "approx_orders"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sku_sketch")).alias("approx_skus"),
        )
    )


def approx_distinct_rollup(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Write daily sketches and estimate distinct orders and SKUs per period from them alone.

    If ``days`` is given, only those business dates are recomputed; other stored dates are reused.
    """
    warehouse = Warehouse.open(spark, source)
    path = target or new_scratch_path(spark, "sketches")
    table = DailyTable(spark, path, DAILY_SKETCHES_SCHEMA, "business_date")
    orders = facts.get_placed_orders(warehouse)
    warehouse, orders = facts.get_date_scope(warehouse, orders, "business_date", days)
    lines = with_weighted_skus(
        join_weighted_lines(orders, warehouse.details), warehouse.allocations
    )
    table.reload(build_daily_sketches(lines), days)
    return roll_up_sketches(table.read())
