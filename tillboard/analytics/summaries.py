"""Report rollups and week-over-week comparison."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.measures import safe_divide, to_money, total
from tillboard.operators.joins import union_by_name
from tillboard.operators.sales import with_rounded_price
from tillboard.plans import facts
from tillboard.plans.report import compute_exact_item_totals, item_sales
from tillboard.rules import utc_now
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import DEPARTMENT, SKU


def report_rollup(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Roll up the report by business date, region, brand and department, with a grand total.

    ``total_level`` is the number of grouping columns in use, which distinguishes a subtotal from a
    null in the data. Stock is non-additive and is excluded.
    """
    run_time = run_time or utc_now()
    dimensions = ["business_date", "region_code", "brand_code", DEPARTMENT]
    measures = ["report_rows", "item_price", "item_quantity"]
    agg_exprs = [total(name).alias(name) for name in measures]
    report = item_sales(spark, source, run_time).withColumn("report_rows", F.lit(1))
    # A rollup over empty input has no grand total, so add a zero-count row to guarantee one.
    placeholder_row = spark.range(1, numPartitions=1).select(
        F.col("id").alias("report_rows")
    )
    return (
        union_by_name([report.groupBy(dimensions).agg(*agg_exprs), placeholder_row])
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("total_level"),
            *agg_exprs,
        )
        .filter((F.col("report_rows") > 0) | (F.col("total_level") == 0))
        .select("total_level", *dimensions, *measures)
        .transform(with_rounded_price)
    )


def report_week_over_week(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Compare the report with the same weekday of the prior week, per region, brand and SKU.

    Both reports are computed in a single pass over the sources.
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    orders = union_by_name(
        facts.get_window_orders(warehouse, as_of).withColumn(
            "is_current", F.lit(as_of == run_time)
        )
        for as_of in (run_time, run_time - timedelta(weeks=1))
    )
    scoped_warehouse = facts.filter_warehouse_by_orders(warehouse, orders)
    item_totals = with_rounded_price(
        compute_exact_item_totals(scoped_warehouse, orders, per=["is_current"])
    )

    def sum_where(condition: Column, measure: str) -> Column:
        return total(F.when(condition, F.col(measure)))

    is_current = F.col("is_current")
    presence = (
        F.when(F.bool_and(is_current), "new")
        .when(F.bool_or(is_current), "both")
        .otherwise("gone")
    )
    prior_price = F.col("prior_price")
    growth = safe_divide(F.col("item_price") - prior_price, prior_price)
    return (
        item_totals.groupBy("region_code", "brand_code", SKU)
        .agg(
            presence.alias("presence"),
            to_money(sum_where(is_current, "item_price")).alias("item_price"),
            to_money(sum_where(~is_current, "item_price")).alias("prior_price"),
            sum_where(is_current, "item_quantity").alias("item_quantity"),
            sum_where(~is_current, "item_quantity").alias("prior_quantity"),
        )
        .withColumn("price_growth", F.when(prior_price > 0, growth))
    )
