"""Sales time series analytics.

Lines are pre-aggregated by day or hour, so the number of periods bounds each window partition.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillboard.functions.calendar import timestamp_literal, trading_hour
from tillboard.functions.measures import (
    total_amount,
    line_count,
    line_value,
    safe_divide,
    to_money,
    total,
)
from tillboard.operators.orders import join_weighted_lines
from tillboard.plans import facts
from tillboard.rules import utc_now
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import DEPARTMENT, ORDER_TIME, STYLE


def hourly_sales_pace(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each region's cumulative hourly sales with the same day of the prior week."""
    warehouse = Warehouse.open(spark, source)
    group_cols = ["business_date", "region_code"]
    orders = facts.get_placed_orders(warehouse).withColumn(
        "trading_hour", trading_hour(F.col(ORDER_TIME), warehouse.rules)
    )
    amount_by_hour = F.map_from_entries(
        F.collect_list(F.struct("trading_hour", "amount"))
    )
    hourly_grid = (
        join_weighted_lines(orders, warehouse.details, "region_code", "trading_hour")
        .groupBy(*group_cols, "trading_hour")
        .agg(total_amount().alias("amount"))
        .groupBy(group_cols)
        .agg(amount_by_hour.alias("by_hour"))
        .withColumn("trading_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    cumulative_window = Window.partitionBy(group_cols).orderBy("trading_hour")
    prior_week_window = (
        Window.partitionBy("region_code", "trading_hour")
        .orderBy(F.unix_date("business_date"))
        .rangeBetween(-7, -7)
    )
    return (
        hourly_grid.withColumn(
            "amount", to_money(F.try_element_at("by_hour", "trading_hour"))
        )
        .drop("by_hour")
        .withColumn("running_amount", to_money(F.sum("amount").over(cumulative_window)))
        .withColumn(
            "prior_running_amount", F.max("running_amount").over(prior_week_window)
        )
    )


def day_end_projection(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    history_days: int = 28,
) -> DataFrame:
    """Project each region's end-of-day sales as of the run time.

    ``usual_share`` is the share of sales made by this time of day over the prior ``history_days``.
    The projection is today's sales so far divided by that share, or null if it is not positive.
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    run_date = warehouse.rules.business_date_at(run_time)
    days_ago = F.datediff(F.lit(run_date), "business_date")
    within_cutoff = F.col(ORDER_TIME) + F.make_dt_interval(
        days_ago
    ) <= timestamp_literal(run_time)
    orders = (
        facts.get_placed_orders(warehouse)
        .withColumn("early", within_cutoff)
        .filter(within_cutoff | (days_ago > 0))
    )
    dates = [run_date - timedelta(days=offset) for offset in range(history_days + 1)]
    warehouse, orders = facts.get_date_scope(warehouse, orders, "business_date", dates)

    def sum_sales(condition: Column) -> Column:
        return total(F.when(condition, line_value()))

    share = F.col("usual_share")
    return (
        join_weighted_lines(orders, warehouse.details, "region_code", "early")
        .groupBy("region_code")
        .agg(
            to_money(sum_sales(days_ago == 0)).alias("amount_so_far"),
            safe_divide(
                sum_sales((days_ago > 0) & F.col("early")), sum_sales(days_ago > 0)
            ).alias("usual_share"),
        )
        .withColumn(
            "projected_amount", F.when(share > 0, F.col("amount_so_far") / share)
        )
    )


def style_moving_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date sales per style, rounding after summing."""
    daily_sales = (
        facts.get_style_lines(Warehouse.open(spark, source))
        .groupBy(STYLE, "business_date")
        .agg(line_count().alias("lines"), F.sum(line_value()).alias("price_sum"))
    )
    window_7d = (
        Window.partitionBy(STYLE)
        .orderBy(F.unix_date("business_date"))
        .rangeBetween(-6, 0)
    )
    window_mtd = Window.partitionBy(STYLE, F.trunc("business_date", "month")).orderBy(
        "business_date"
    )
    return daily_sales.select(
        STYLE,
        "business_date",
        "lines",
        to_money("price_sum").alias("amount"),
        F.sum("lines").over(window_7d).alias("lines_7d"),
        to_money(F.sum("price_sum").over(window_7d)).alias("amount_7d"),
        to_money(F.sum("price_sum").over(window_mtd)).alias("amount_month"),
    )


def daily_sales_anomalies(
    spark: SparkSession, source: Source, history_days: int = 14, threshold: float = 5.0
) -> DataFrame:
    """Detect spikes and drops in daily line counts per region and department.

    ``baseline`` is the median of the prior ``history_days`` and ``spread`` is their median absolute
    deviation (MAD), so an earlier spike does not mask the next. ``score`` is the deviation from the
    baseline divided by ``max(spread, 1)``. Missing days between a series' first and last date
    count as 0.
    """
    series_cols = ["region_code", DEPARTMENT]
    series_window = Window.partitionBy(series_cols)
    daily_counts = (
        facts.get_sold_lines(Warehouse.open(spark, source), "region_code")
        .groupBy(*series_cols, F.col("business_date").alias("sold_on"))
        .agg(line_count().alias("sold"))
        .withColumns(
            {
                "first_scored": F.date_add(
                    F.min("sold_on").over(series_window), history_days
                ),
                "last_scored": F.max("sold_on").over(series_window),
            }
        )
    )
    # Explode each count to its own date and every date whose lookback period includes it.
    # Any other date has a zero count and an all-zero history, so it can be skipped.
    lag_days = F.col("age")
    counts_with_history = (
        daily_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(history_days)))
        )
        .withColumn("business_date", F.date_add("sold_on", lag_days))
        .filter(
            F.col("business_date").between(F.col("first_scored"), F.col("last_scored"))
        )
        .groupBy(*series_cols, "business_date")
        .agg(
            total(F.when(lag_days == 0, F.col("sold"))).alias("lines"),
            F.collect_list(F.when(lag_days > 0, F.col("sold").cast("double"))).alias(
                "sold_before"
            ),
        )
    )
    zero_padding = F.array_repeat(F.lit(0.0), history_days - F.size("sold_before"))
    history = F.concat("sold_before", zero_padding)
    baseline = F.col("baseline")
    abs_deviations = F.transform(history, lambda x: F.abs(x - baseline))
    return (
        counts_with_history.withColumn("baseline", _median(history, history_days))
        .withColumn("spread", _median(abs_deviations, history_days))
        .withColumn(
            "score", (F.col("lines") - baseline) / F.greatest("spread", F.lit(1.0))
        )
        .filter(F.abs("score") >= threshold)
        .drop("sold_before")
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2
