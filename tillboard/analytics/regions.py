"""Sales by each region's local business date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.calendar import business_date
from tillboard.functions.measures import total_amount, line_count, line_value, to_money
from tillboard.operators.joins import hint_shuffle_join
from tillboard.operators.orders import join_weighted_lines
from tillboard.plans import facts
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import ORDER_KEY, ORDER_TIME

# Time zone overrides by region. All other regions use Rules.time_zone.
REGION_TIME_ZONES = {
    "AU": "Australia/Adelaide",
    "CA": "America/St_Johns",
    "EU": "Europe/Berlin",
    "KR": "Asia/Seoul",
    "SG": "Asia/Singapore",
    "TW": "Asia/Taipei",
    "US": "America/New_York",
}


def local_day_sales(
    spark: SparkSession, source: Source, zones: Mapping[str, str] = REGION_TIME_ZONES
) -> DataFrame:
    """Aggregate sales by region and local business date, using the time zones in ``zones``.

    ``shifted_amount`` is the amount that the report assigns to a different business date.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    time_zone = F.lit(warehouse.rules.time_zone)
    for region, zone_id in zones.items():
        time_zone = F.when(F.col("region_code") == region.upper(), zone_id).otherwise(
            time_zone
        )
    local_date = business_date(F.col(ORDER_TIME), rules, time_zone)
    orders_df = facts.get_placed_orders(warehouse).withColumn("local_date", local_date)
    shifted_value = F.when(F.col("local_date") != F.col("business_date"), line_value())
    return (
        join_weighted_lines(
            orders_df, hint_shuffle_join(warehouse.details), "region_code", "local_date"
        )
        .groupBy("region_code", "local_date")
        .agg(
            time_zone.alias("time_zone"),
            F.count_distinct(*ORDER_KEY).alias("orders"),
            line_count().alias("lines"),
            total_amount().alias("amount"),
            to_money(F.sum(shifted_value)).alias("shifted_amount"),
        )
    )
