"""Order status transition analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.calendar import seconds_between
from tillboard.operators.changes import build_status_intervals
from tillboard.operators.quantiles import exact_quantiles, percentile_fractions
from tillboard.sources import Source, Warehouse


def status_dwell_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return percentiles of seconds spent in the previous status, per feed and status transition.

    Use this to find fulfilment bottlenecks and how long reported sales are at risk of cancellation.
    Each order's current status interval is still open and is excluded.
    """
    intervals_df = build_status_intervals(Warehouse.open(spark, source).changes).filter(
        ~F.col("is_current")
    )
    seconds = F.floor(seconds_between(F.col("valid_from"), F.col("valid_to"))).cast(
        "bigint"
    )
    transitions_df = intervals_df.withColumns({"seconds": seconds, "copies": F.lit(1)})
    group_cols = ["feed", "state", "next_state"]
    quantiles_df = exact_quantiles(
        transitions_df, group_cols, "seconds", percentile_fractions(50, 90, 99)
    )
    return quantiles_df.withColumnRenamed("copies", "moves")
