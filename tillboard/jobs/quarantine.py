"""Validate order lines and quarantine the invalid ones for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.codes import ITEM_CODE_PARTS
from tillboard.operators.joins import any_null, any_of, salted_join, count_copies
from tillboard.session import new_scratch_path, temporary_tables
from tillboard.sinks import SnapshotTable
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import (
    FEED_TABLES,
    LINE_KEY,
    LINE_PRICE,
    ORDER_KEY,
    STYLE,
)


def read_clean_and_quarantined(
    spark: SparkSession, target: str
) -> tuple[DataFrame, DataFrame]:
    """Return the clean and quarantine tables from the latest run written to ``target``."""
    lines = _outcome_table(spark, target).read()
    outcome = F.col("outcome")
    return (
        lines.filter(outcome == "clean").drop("outcome", "reason"),
        lines.filter(outcome == "quarantine").drop("outcome"),
    )


def find_invalid_line_keys(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Return line keys that are duplicated or have no header, with the reason in ``fault``."""
    key_counts = count_copies(details.filter(~any_null(LINE_KEY)), *LINE_KEY)
    header_counts = count_copies(headers, *ORDER_KEY).withColumnRenamed(
        "copies", "header_rows"
    )
    fault = F.when(F.col("copies") > 1, "repeated_key").when(
        F.isnull("header_rows"), "no_header"
    )
    joined = salted_join(key_counts, header_counts, ORDER_KEY, "left")
    return joined.select(*LINE_KEY, fault.alias("fault")).filter(F.isnotnull("fault"))


def with_rejection_reason(details: DataFrame, invalid_keys: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each detail row's first failed check, or null if it is valid."""
    has_blank_part = any_null(ITEM_CODE_PARTS) | any_of(
        F.col(part) == "" for part in ITEM_CODE_PARTS
    )
    reason = (
        F.when(any_null(LINE_KEY), "null_key")
        .when(F.isnotnull("fault"), F.col("fault"))
        .when(has_blank_part, "incomplete_item_code")
        .when(F.isnull(LINE_PRICE) | (F.col(LINE_PRICE) < 0), "bad_price")
    )
    joined = salted_join(details, invalid_keys, LINE_KEY, "left", spread_by=[STYLE])
    return joined.select(*details.columns, reason.alias("reason"))


def order_line_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split all order lines into clean and quarantine tables and return the quarantined lines.

    Every input row goes to exactly one table. Both are written in one pass and published
    atomically, so a rerun replaces both and a failed run replaces neither.
    """
    warehouse = Warehouse.open(spark, source)
    target = target or new_scratch_path(spark, "lines")
    with temporary_tables(spark) as store:
        # Check the key columns alone. As long as few keys are invalid, full rows are not shuffled.
        invalid_keys = store(
            find_invalid_line_keys(warehouse.details, warehouse.headers)
        )
        lines = with_rejection_reason(warehouse.details, invalid_keys)
        outcome = F.when(F.isnull("reason"), "clean").otherwise("quarantine")
        _outcome_table(spark, target).publish(
            lines.withColumn("outcome", outcome), rebalance=False
        )
    _, quarantine = read_clean_and_quarantined(spark, target)
    return quarantine.select(
        *LINE_KEY, STYLE, F.col(LINE_PRICE).alias("price"), "reason"
    )


def _outcome_table(spark: SparkSession, target: str) -> SnapshotTable:
    schema = {"feed": "string", **FEED_TABLES["order_detail"], "reason": "string"}
    return SnapshotTable(
        spark, target, {**schema, "outcome": "string"}, partition_by="outcome"
    )
