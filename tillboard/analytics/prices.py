"""Price history and price quantiles derived from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillboard.functions.measures import most_frequent, line_count
from tillboard.operators.quantiles import approximate_quantiles, percentile_fractions
from tillboard.plans import facts
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import DEPARTMENT, STYLE


def price_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each style's price history as date intervals with a constant daily price.

    The daily price is the most frequent price on the style's lines; ties resolve to the lowest.
    Days without lines do not end an interval.
    """
    daily_prices_df = (
        facts.get_paid_lines(Warehouse.open(spark, source))
        .groupBy(STYLE, "business_date", "price")
        .agg(line_count().alias("lines"))
        .groupBy(STYLE, "business_date")
        .agg(
            most_frequent("price", "lines").alias("price"),
            F.sum("lines").alias("lines"),
        )
    )
    style_window = Window.partitionBy(STYLE).orderBy("business_date")
    change_date = F.when(
        ~F.col("price").eqNullSafe(F.col("price_before")), F.col("business_date")
    )
    return (
        daily_prices_df.withColumn("price_before", F.lag("price").over(style_window))
        .withColumn("first_date", F.max(change_date).over(style_window))
        .groupBy(STYLE, "first_date")
        .agg(
            F.max("business_date").alias("last_date"),
            F.max("price").alias("price"),
            F.min_by("price_before", "business_date").alias("previous_price"),
            F.sum("lines").alias("lines"),
        )
    )


def approx_price_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Estimate price quantiles per region and department, with rank error <= 1 / ``accuracy``."""
    lines_df = facts.get_sold_lines(Warehouse.open(spark, source), "region_code")
    quantiles_df = approximate_quantiles(
        lines_df,
        ["region_code", DEPARTMENT],
        "price",
        percentile_fractions(10, 50, 90, 99),
        accuracy,
    )
    return quantiles_df.withColumnRenamed("copies", "lines")
