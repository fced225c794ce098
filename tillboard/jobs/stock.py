"""Derive daily stock history, which the stock tables do not retain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillboard.operators.ledger import aggregate_daily_movements, compute_daily_stock
from tillboard.rules import utc_now
from tillboard.session import new_scratch_path
from tillboard.sinks import SnapshotTable
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import SKU

STOCK_HISTORY_SCHEMA = {
    SKU: "string",
    "business_date": "date",
    "opening_qty": "bigint",
    "units_in": "bigint",
    "units_out": "bigint",
    "closing_qty": "bigint",
    "days_out": "int",
}


def stock_history_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write and return stock levels per SKU and business day, computed from the ledger.

    Dates range from a SKU's first movement, or ``first_day``, to ``last_day`` (default: today). A
    backdated movement affects all later days, so each load overwrites the whole table.
    """
    warehouse = Warehouse.open(spark, source)
    last_day = last_day or warehouse.rules.business_date_at(utc_now())
    path = target or new_scratch_path(spark, "stock")
    table = SnapshotTable(
        spark, path, STOCK_HISTORY_SCHEMA, partition_by="business_date"
    )
    daily_movements = aggregate_daily_movements(
        warehouse.movements, last_day, warehouse.rules
    )
    table.publish(compute_daily_stock(daily_movements, first_day, last_day))
    return table.read()
