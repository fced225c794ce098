"""Daily stock levels derived from the stock movement ledger.

Movements are first aggregated by SKU and day, so a window partition has at most one row per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillboard.functions.calendar import business_date
from tillboard.rules import DEFAULT_RULES, Rules
from tillboard.sources.schemas import SKU


def deduplicate_valid_movements(ledger_df: DataFrame) -> DataFrame:
    """Drop movements with a null ID, timestamp, SKU or quantity, and deduplicate the rest."""
    return (
        ledger_df.select("movement_id", "moved_datetime", SKU, "quantity")
        .dropna()
        .distinct()
    )


def aggregate_daily_movements(
    ledger_df: DataFrame, end_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum ``units_in`` and ``units_out`` by SKU and business date, through ``end_date``."""
    quantity = F.col("quantity")
    return (
        deduplicate_valid_movements(ledger_df)
        .withColumn("business_date", business_date(F.col("moved_datetime"), rules))
        .filter(F.col("business_date") <= end_date)
        .groupBy(SKU, "business_date")
        .agg(
            F.sum(F.greatest(quantity, F.lit(0))).alias("units_in"),
            F.sum(F.greatest(-quantity, F.lit(0))).alias("units_out"),
        )
    )


def compute_daily_stock(
    daily_df: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Compute each SKU's daily stock from its first movement, or from ``start_date`` if later.

    A SKU is out of stock on a day with no positive opening balance and no inbound units.
    ``days_out`` counts consecutive out-of-stock days.
    """
    date_col = F.col("business_date")
    sku_window = Window.partitionBy(SKU).orderBy("business_date")
    net_change = F.col("units_in") - F.col("units_out")
    fill_start = F.greatest(date_col, F.lit(start_date).cast("date"))
    fill_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(sku_window), 1), F.lit(end_date)
    )
    zero_filled_units = {
        name: F.when(F.col("day") == date_col, F.col(name)).otherwise(0)
        for name in ("units_in", "units_out")
    }
    is_in_stock = (F.col("opening_qty") > 0) | (F.col("units_in") > 0)
    day_before_start = F.date_sub(F.min(date_col).over(sku_window), 1)
    last_in_stock_date = F.coalesce(
        F.max(F.when(is_in_stock, date_col)).over(sku_window), day_before_start
    )
    return (
        daily_df.withColumns(
            {"closing_qty": F.sum(net_change).over(sku_window), "ends": fill_end}
        )
        .filter(fill_start <= F.col("ends"))
        .withColumn("day", F.explode(F.sequence(fill_start, "ends")))
        .withColumns({**zero_filled_units, "business_date": F.col("day")})
        .withColumn("opening_qty", F.col("closing_qty") - net_change)
        .withColumn("days_out", F.datediff(date_col, last_in_stock_date))
        .drop("day", "ends")
    )
