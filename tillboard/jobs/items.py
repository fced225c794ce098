"""Derive an item master, which the sources do not provide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillboard.operators.items import resolve_item_attributes
from tillboard.plans import facts
from tillboard.session import new_scratch_path
from tillboard.sinks import SnapshotTable
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import DEPARTMENT, SKU

SKU_CATALOG_SCHEMA = {
    SKU: "string",
    "item_code": "string",
    "item_name": "string",
    DEPARTMENT: "string",
    "lines": "bigint",
    "first_business_date": "date",
    "last_business_date": "date",
}


def sku_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return the canonical item code, name and department for each sold SKU.

    Each attribute independently takes its mode over the SKU's lines; ties go to the smallest value.
    """
    lines = facts.get_allocated_lines(Warehouse.open(spark, source))
    table = SnapshotTable(
        spark, target or new_scratch_path(spark, "catalog"), SKU_CATALOG_SCHEMA
    )
    table.publish(
        resolve_item_attributes(lines, SKU, ["item_code", "item_name", DEPARTMENT])
    )
    return table.read()
