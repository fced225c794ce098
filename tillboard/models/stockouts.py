"""Estimate demand lost to stockouts from the out-of-stock days in the stock ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.measures import safe_divide, total
from tillboard.operators.ledger import aggregate_daily_movements, compute_daily_stock
from tillboard.plans import facts
from tillboard.rules import utc_now
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import SKU


def stockout_losses(
    spark: SparkSession, source: Source, first_day: date, last_day: date | None = None
) -> DataFrame:
    """Estimate missed demand for each SKU that was out of stock between two business dates.

    ``expected_units`` applies the SKU's share of all booked units on in-stock days to its
    ``out_days``, so high-volume days carry more weight. ``missed_units`` subtracts the actual
    ``booked_units`` on those days, floored at 0. Both are null if the SKU was never in stock.
    """
    warehouse = Warehouse.open(spark, source)
    last_day = last_day or warehouse.rules.business_date_at(utc_now())
    keys = [SKU, "business_date"]
    is_stockout = F.col("days_out") > 0
    demand = facts.get_demand_between(warehouse, first_day, last_day)
    daily_demand = materialize(demand.groupBy(keys).agg(F.sum("units").alias("units")))
    traffic = daily_demand.groupBy("business_date").agg(F.sum("units").alias("traffic"))

    def sum_if(condition: Column, measure: str) -> Column:
        return total(F.when(condition, F.col(measure)))

    share = safe_divide(sum_if(~is_stockout, "units"), sum_if(~is_stockout, "traffic"))
    shortfall = F.col("expected_units") - F.col("booked_units")
    movements = aggregate_daily_movements(
        warehouse.movements, last_day, warehouse.rules
    )
    return (
        compute_daily_stock(movements, first_day, last_day)
        .join(daily_demand, keys, "left")
        # Safe to broadcast: one row per business date.
        .join(F.broadcast(traffic), "business_date", "left")
        .groupBy(SKU)
        .agg(
            F.count_if(is_stockout).alias("out_days"),
            sum_if(is_stockout, "units").alias("booked_units"),
            (share * sum_if(is_stockout, "traffic")).alias("expected_units"),
        )
        .filter(F.col("out_days") > 0)
        .withColumn("missed_units", F.when(shortfall < 0, 0.0).otherwise(shortfall))
    )
