"""Resolve canonical item attributes from order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.functions.measures import most_frequent


def resolve_item_attributes(
    lines: DataFrame,
    item_col: str,
    attributes: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per item with its attributes, ``lines`` and first and last business date.

    Each string attribute independently takes its most frequent non-null value, weighted by
    ``copies``, with ties broken by the smallest value. ``sum_cols`` are additional columns to sum
    per item. All outputs come from the same aggregation, so ``lines`` is scanned once and is
    pre-aggregated before the attribute values are counted.
    """
    measures = ["copies", *sum_cols]
    sums = [F.sum(name).alias(name) for name in measures]
    value_counts = (
        lines.groupBy(item_col, *attributes)
        .agg(
            *sums,
            F.min("business_date").alias("first"),
            F.max("business_date").alias("last"),
        )
        .unpivot(
            [item_col, "first", "last", *measures],
            list(attributes),
            "attribute",
            "value",
        )
        .groupBy(item_col, "attribute", "value")
        .agg(*sums, F.min("first").alias("first"), F.max("last").alias("last"))
    )

    def when_attribute(attribute: str, column: str) -> Column:
        return F.when(F.col("attribute") == attribute, F.col(column))

    items = value_counts.groupBy(item_col).agg(
        *(
            most_frequent(when_attribute(name, "value"), "copies").alias(name)
            for name in attributes
        ),
        *(F.sum(when_attribute(attributes[0], name)).alias(name) for name in measures),
        F.min("first").alias("first_business_date"),
        F.max("last").alias("last_business_date"),
    )
    return items.withColumnRenamed("copies", "lines")
