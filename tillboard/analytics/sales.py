"""Sales analytics over all order history: top SKUs, ABC classes, size curves and order values."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillboard.functions.measures import (
    total_amount,
    line_count,
    zero_if_null,
    safe_divide,
)
from tillboard.operators.joins import null_safe_join
from tillboard.operators.ordered import (
    range_partition,
    top_n_per_group,
    with_running_sums,
)
from tillboard.operators.quantiles import exact_quantiles, percentile_fractions
from tillboard.plans import facts
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import ORDER_KEY, SKU, STYLE


def top_items(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the top SKUs by sales per business date, region and brand, breaking ties by SKU."""
    group_cols = ["business_date", "region_code", "brand_code"]
    sales = (
        facts.get_allocated_lines(
            Warehouse.open(spark, source), "region_code", "brand_code"
        )
        .groupBy(*group_cols, SKU)
        .agg(line_count().alias("lines"), total_amount().alias("amount"))
    )
    top_skus = top_n_per_group(
        sales, group_cols, [F.desc("amount"), SKU], count, "sales_rank"
    )
    return top_skus.select(*group_cols, "sales_rank", SKU, "lines", "amount")


def sku_abc_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs with positive sales by amount and assign each an ABC class.

    The class depends on the cumulative sales share of all higher-ranked SKUs: A if it is below
    ``a_percent``, B if it is below ``b_percent``, and C otherwise.
    """
    sales = (
        facts.get_allocated_lines(Warehouse.open(spark, source))
        .groupBy(SKU)
        .agg(total_amount().alias("amount"))
        .filter(F.col("amount") > 0)
    )
    sorted_sales = range_partition(sales, F.desc("amount"), SKU)
    ranked = with_running_sums(sorted_sales, sales_rank=F.lit(1), so_far="amount")
    scaled_preceding_amount = (F.col("so_far") - F.col("amount")) * 100
    abc_class = (
        F.when(scaled_preceding_amount < F.col("so_far_total") * a_percent, "A")
        .when(scaled_preceding_amount < F.col("so_far_total") * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        SKU,
        "amount",
        "sales_rank",
        safe_divide(F.col("so_far"), F.col("so_far_total")).alias("running_share"),
        abc_class.alias("abc_class"),
    )


def size_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each style's regional and overall size distribution, for allocating purchases.

    A size sold in any region appears in all of the style's regions, with 0 lines where unsold.
    """
    size_col = "display_size_code"
    line_counts = (
        facts.get_style_lines(Warehouse.open(spark, source), "region_code")
        .filter(F.col(size_col).isNotNull())
        .groupBy(STYLE, "region_code", size_col)
        .agg(line_count().alias("lines"))
    )
    regions = line_counts.groupBy(STYLE, "region_code").agg(
        F.sum("lines").alias("region_lines")
    )
    sizes = line_counts.groupBy(STYLE, size_col).agg(F.sum("lines").alias("size_lines"))
    sizes = sizes.withColumn(
        "style_lines", F.sum("size_lines").over(Window.partitionBy(STYLE))
    )
    size_grid = regions.join(sizes, STYLE)
    return null_safe_join(
        size_grid, line_counts, [STYLE, "region_code", size_col], "left"
    ).select(
        STYLE,
        "region_code",
        size_col,
        zero_if_null("lines").alias("lines"),
        (zero_if_null("lines") / F.col("region_lines")).alias("region_share"),
        (F.col("size_lines") / F.col("style_lines")).alias("overall_share"),
    )


def order_value_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median, p90, p99 and maximum order value per business date and region."""
    group_cols = ["business_date", "region_code"]
    orders = (
        facts.get_sold_lines(Warehouse.open(spark, source), "region_code")
        .groupBy(*group_cols, *ORDER_KEY)
        .agg(total_amount().alias("value"), F.lit(1).alias("copies"))
    )
    quantiles = {**percentile_fractions(50, 90, 99), "max_value": Fraction(1)}
    return exact_quantiles(orders, group_cols, "value", quantiles).withColumnRenamed(
        "copies", "orders"
    )
