"""Reconciliation of the stock tables against the stock movement ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.calendar import timestamp_literal
from tillboard.functions.measures import zero_if_null
from tillboard.operators.ledger import deduplicate_valid_movements
from tillboard.plans import facts
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import SKU


def stock_ledger_reconcile(
    spark: SparkSession, source: Source, copied_at: datetime
) -> DataFrame:
    """Find SKUs whose on-hand stock differs from their ledger balance as of the snapshot time.

    If a SKU is missing from one side, that quantity is null and counts as 0 in ``difference``.
    """
    warehouse = Warehouse.open(spark, source)
    ledger_balances = (
        deduplicate_valid_movements(warehouse.movements)
        .filter(F.col("moved_datetime") <= timestamp_literal(copied_at))
        .groupBy(SKU)
        .agg(
            F.sum("quantity").alias("ledger_qty"),
            F.max("moved_datetime").alias("last_moved"),
        )
    )
    difference = zero_if_null("real_stock_qty") - zero_if_null("ledger_qty")
    return (
        ledger_balances.join(
            facts.get_stock_positions(warehouse).dropna(subset=SKU), SKU, "full"
        )
        .select(
            SKU,
            "ledger_qty",
            "real_stock_qty",
            difference.alias("difference"),
            "last_moved",
        )
        .filter(F.col("difference") != 0)
    )
