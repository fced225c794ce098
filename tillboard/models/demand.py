"""Demand models: smoothed demand rate per SKU, weekly forecast per style, and replenishment."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillboard.functions.measures import line_count, zero_if_null
from tillboard.operators.stock import compute_total_stock
from tillboard.plans import facts
from tillboard.rules import utc_now
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import SKU, STYLE

# Half-life of the exponential decay applied to daily sales when computing a style's share.
HALF_LIFE_DAYS = 5
# Lookback for each weekday's baseline sales. The baseline is a median, so it ignores promotions.
TRAFFIC_WEEKS = 4


def intermittent_demand_rate(
    spark: SparkSession, source: Source, smoothing: float = 0.1
) -> DataFrame:
    """Estimate the daily demand rate per SKU using Croston's method for intermittent demand.

    Demand size and the interval between demand days are smoothed separately, and only on days with
    demand. A SKU's first interval starts on the day before the earliest demand across all SKUs.
    """
    daily_demand = materialize(
        facts.get_demand_entries(Warehouse.open(spark, source))
        .groupBy(SKU, F.unix_date("business_date").alias("day"))
        .agg(F.sum("units").alias("units"))
    )
    sku_window = Window.partitionBy(SKU).orderBy("day")
    origin_day = daily_demand.agg(F.min("day") - 1).scalar()
    # Exponential smoothing as a weighted sum: the weight decays once per subsequent demand day.
    decay_steps = F.count("*").over(Window.partitionBy(SKU)) - F.row_number().over(
        sku_window
    )
    base_weight = F.when(F.row_number().over(sku_window) == 1, 1.0).otherwise(smoothing)
    return (
        daily_demand.withColumns(
            {
                "day_before": F.lag("day").over(sku_window),
                "weight": base_weight * F.pow(F.lit(1 - smoothing), decay_steps),
            }
        )
        .withColumn("interval", F.col("day") - F.coalesce("day_before", origin_day))
        .groupBy(SKU)
        .agg(
            F.count("*").alias("demand_days"),
            F.sum(F.col("weight") * F.col("units")).alias("smoothed_size"),
            F.sum(F.col("weight") * F.col("interval")).alias("smoothed_interval"),
        )
        .withColumn("daily_rate", F.col("smoothed_size") / F.col("smoothed_interval"))
    )


def forecast_week(daily_sales: DataFrame, learn_until: date) -> DataFrame:
    """Forecast each style's daily ``lines`` for the seven days after the training cutoff.

    Expected lines are the style's recency-weighted share of all lines since its first sale, times
    the median total for that weekday. The forecast is the median of a Poisson distribution with
    that mean, which minimises absolute error. Both broadcast tables have at most one row per date.
    """
    age_days = F.datediff(F.lit(learn_until), "business_date")
    weight = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    history = daily_sales.filter(age_days >= 0).withColumn(
        "weighted", F.col("lines") * weight
    )
    daily_totals = history.groupBy("business_date").agg(
        F.sum("lines").alias("lines"), F.sum("weighted").alias("weighted")
    )
    date_desc_window = Window.orderBy(F.desc("business_date"))
    exposure = daily_totals.select(
        F.col("business_date").alias("launched"),
        F.sum("weighted").over(date_desc_window).alias("exposure"),
    )
    traffic = (
        daily_totals.filter(age_days < 7 * TRAFFIC_WEEKS)
        .groupBy(F.weekday("business_date").alias("weekday"))
        .agg(F.median("lines").alias("traffic"))
    )
    forecast_dates = [learn_until + timedelta(days=offset) for offset in range(1, 8)]
    expected_lines = zero_if_null(
        F.try_divide("weighted", "exposure") * F.col("traffic")
    )
    return (
        history.groupBy(STYLE)
        .agg(
            F.min("business_date").alias("launched"),
            F.sum("weighted").alias("weighted"),
        )
        .join(F.broadcast(exposure), "launched")
        .withColumn("business_date", F.explode(F.lit(forecast_dates)))
        .withColumn("weekday", F.weekday("business_date"))
        .join(F.broadcast(traffic), "weekday", "left")
        .select(
            STYLE,
            "business_date",
            _poisson_median(expected_lines).alias("forecast_lines"),
        )
    )


def demand_forecast(
    spark: SparkSession, source: Source, learn_until: date
) -> DataFrame:
    """Return forecast and actual daily lines per style for the week after ``learn_until``.

    ``naive_lines`` is the seasonal naive baseline: the lines sold seven days earlier.
    """
    keys = [STYLE, "business_date"]
    lines = facts.get_style_lines(Warehouse.open(spark, source))
    daily_sales = materialize(lines.groupBy(keys).agg(line_count().alias("lines")))
    actuals = daily_sales.filter(
        F.datediff("business_date", F.lit(learn_until)).between(-6, 7)
    )
    naive_forecast = actuals.withColumn("business_date", F.date_add("business_date", 7))
    return (
        forecast_week(daily_sales, learn_until)
        .join(actuals.withColumnRenamed("lines", "actual_lines"), keys, "left")
        .join(naive_forecast.withColumnRenamed("lines", "naive_lines"), keys, "left")
        .fillna(0, ["actual_lines", "naive_lines"])
    )


def replenishment_plan(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    history_days: int = 28,
    lead_days: int = 14,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the order quantity per SKU needed to cover a lead time of ``lead_days``.

    ``target_stock`` covers lead-time demand with probability ``service_level``, based on the mean
    and standard deviation of daily units over the last ``history_days`` complete business days.
    The order raises stock to that level net of the run window's ``booked_units``, so it also covers
    any deficit. Backordered stock counts as inbound. A SKU with no stock position has zero stock.
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    today = warehouse.rules.business_date_at(run_time)
    # Zero-demand days have no row, so derive the mean and variance from sums.
    units = F.col("units").cast("double")
    mean = F.sum(units) / history_days
    variance = F.greatest(F.sum(units * units) / history_days - mean * mean, F.lit(0.0))
    safety_stock = (
        NormalDist().inv_cdf(service_level)
        * math.sqrt(lead_days)
        * F.col("daily_spread")
    )
    demand_stats = (
        facts.get_demand_between(
            warehouse, today - timedelta(history_days), today - timedelta(1)
        )
        .groupBy(SKU, "business_date")
        .agg(F.sum("units").alias("units"))
        .groupBy(SKU)
        .agg(mean.alias("daily_units"), F.sqrt(variance).alias("daily_spread"))
    )
    bookings_by_sku = facts.get_window_demand(warehouse, run_time).groupBy(SKU)
    stock = compute_total_stock(facts.get_stock_positions(warehouse)).dropna(subset=SKU)
    net_stock = zero_if_null("total_stock") - F.col("booked_units")
    return (
        demand_stats.join(stock, SKU, "full")
        .join(bookings_by_sku.agg(F.sum("units").alias("booked_units")), SKU, "full")
        .fillna(0, ["daily_units", "daily_spread", "booked_units"])
        .withColumn(
            "target_stock", F.ceil(lead_days * F.col("daily_units") + safety_stock)
        )
        .withColumn("order_units", F.col("target_stock") - net_stock)
        .filter(F.col("order_units") > 0)
    )


def _poisson_median(mean: Column) -> Column:
    median = F.floor(mean + 1 / 3 - F.try_divide(F.lit(0.02), mean))
    return F.greatest(median, F.lit(0)).cast("double")
