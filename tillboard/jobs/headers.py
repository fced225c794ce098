"""Maintain a consolidated order header table for all feeds, and the order status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.codes import is_active
from tillboard.operators.changes import (
    HEADER_COLUMNS,
    is_delete,
    get_latest_changes,
    build_status_intervals,
)
from tillboard.session import new_scratch_path
from tillboard.sinks import SnapshotTable, UpsertTable
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import ORDER_DATE, ORDER_HEADER, ORDER_KEY, ORDER_TIME

STATUS_HISTORY_SCHEMA = {
    "change_id": "bigint",
    "feed": "string",
    "order_no": "string",
    "state": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "next_state": "string",
    "is_current": "boolean",
}


def header_table(spark: SparkSession, target: str | None = None) -> UpsertTable:
    """Return the header table for all feeds, partitioned by the UTC date of the order time.

    A merged order records the ``change_id`` last applied to it. Deletes are kept as tombstones,
    flagged ``removed``. Use ``current_headers`` to read the table.
    """
    cdc_fields = {"change_id": "bigint", "removed": "boolean"}
    schema = {"feed": "string", **ORDER_HEADER, **cdc_fields, ORDER_DATE: "date"}
    path = target or new_scratch_path(spark, "headers")
    return UpsertTable(spark, path, schema, ORDER_KEY, partition_by=ORDER_DATE)


def current_headers(table: UpsertTable) -> DataFrame:
    """Return non-deleted headers. A run on ``warehouse.replacing(order_header=...)`` scans two days."""
    return table.read().filter(~F.col("removed")).select(*HEADER_COLUMNS, ORDER_DATE)


def order_history_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load all headers into one date-partitioned table and return counts per feed and date.

    Rows without an order time go to the null partition. Each load overwrites the previous one.
    """
    warehouse = Warehouse.open(spark, source)
    table = header_table(spark, target)
    _load_headers(table, warehouse.headers)
    return (
        current_headers(table)
        .groupBy("feed", ORDER_DATE)
        .agg(
            F.count("*").alias("header_rows"),
            F.count_if(is_active(warehouse.rules)).alias("active_rows"),
            F.count_distinct("order_no").alias("orders"),
            F.min(ORDER_TIME).alias("first_time"),
            F.max(ORDER_TIME).alias("last_time"),
        )
    )


def order_header_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the change log into the order header table and return the current headers.

    If the target does not exist, it is first initialized from the source header tables. Each
    order's change with the highest ID is then applied as an insert, update or delete, unless the
    target already has a higher one. Batches of the log can therefore be applied out of order and
    replayed safely. Only changed orders are written.
    """
    warehouse = Warehouse.open(spark, source)
    table = header_table(spark, target)
    if table.next_batch() == 0:
        _load_headers(table, warehouse.headers)
    applied_changes = (
        table.read().select(*ORDER_KEY, F.col("change_id").alias("applied")).dropna()
    )
    pending_changes = (
        get_latest_changes(warehouse.changes)
        .join(applied_changes, ORDER_KEY, "left")
        .filter(F.isnull("applied") | (F.col("change_id") > F.col("applied")))
    )
    table.upsert(
        _with_order_date(pending_changes.withColumn("removed", is_delete())),
        table.next_batch(),
    )
    return current_headers(table).select(HEADER_COLUMNS)


def order_status_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return each order's status history with validity intervals (SCD Type 2)."""
    table = SnapshotTable(
        spark, target or new_scratch_path(spark, "statuses"), STATUS_HISTORY_SCHEMA
    )
    table.publish(build_status_intervals(Warehouse.open(spark, source).changes))
    return table.read()


def _load_headers(table: UpsertTable, headers: DataFrame) -> None:
    cdc_defaults = {"change_id": F.lit(None).cast("bigint"), "removed": F.lit(False)}
    table.load(_with_order_date(headers.withColumns(cdc_defaults)))


def _with_order_date(headers: DataFrame) -> DataFrame:
    return headers.withColumn(ORDER_DATE, F.col(ORDER_TIME).cast("date"))
