"""Aggregates and monetary expressions for unweighted rows and rows weighted by ``copies``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(27,2)"
EXACT_MONEY_TYPE = "decimal(38,4)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def to_money(amount: Column | str) -> Column:
    """Round an amount to two decimal places, half away from zero. Null becomes 0.00."""
    return F.round(zero_if_null(amount), 2).cast(MONEY_TYPE)


def line_value() -> Column:
    """Return a line's price multiplied by its ``copies`` weight."""
    return F.col("price") * F.col("copies")


def line_count() -> Column:
    """Count the underlying lines by summing the ``copies`` weights."""
    return total("copies")


def total_amount() -> Column:
    """Sum the weighted line prices, rounding only the final total."""
    return to_money(F.sum(line_value()))


def most_frequent(value: Column | str, count: str) -> Column:
    """Return the most frequent non-null value per group, breaking ties by the smallest value.

    The input must have one row per value and group, with its frequency in the ``count`` column.
    """
    candidate = F.named_struct(F.lit("rarity"), -F.col(count), F.lit("value"), value)
    return F.min(F.when(F.isnotnull(value), candidate))["value"]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
