"""Weighted quantiles per group, computed without sending an entire group to one task.

Spark's ``percentile`` keeps a whole group in memory, while ``percentile_approx`` does not support
weights and casts decimals to doubles. Both quantile functions here return the grouping columns, the
value count as ``copies``, and one column per named fraction. Quantiles are never interpolated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillboard.operators.ordered import range_partition, with_running_sums

MEDIAN = Fraction(1, 2)


def percentile_fractions(*percentiles: int) -> dict[str, Fraction]:
    """Convert percentiles to fractions keyed by ``p10``, ``p50`` and so on."""
    return {f"p{percentile}": Fraction(percentile, 100) for percentile in percentiles}


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """For each fraction p, return the value at 1-based ascending rank ceil(p * n) of n values."""
    partitioned_df = range_partition(
        _build_histogram(df, by, value_column), *by, value_column
    )
    cumulative_df = with_running_sums(partitioned_df, by, weight="copies")
    return _select_quantiles(cumulative_df, by, value_column, fractions)


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    fractions: Mapping[str, Fraction],
    accuracy: int = 1000,
    shards: int = 256,
) -> DataFrame:
    """Compute quantiles with a rank error of at most n / ``accuracy``, without a global sort.

    Each group's values are hashed into ``shards`` shards. Each shard is summarised by at most
    ``accuracy`` values that split its weight evenly, and only the summaries are merged in one task.
    """
    shard_id = F.pmod(F.xxhash64(value_column), F.lit(shards))
    sharded_df = _build_histogram(df, by, value_column).withColumn("shard", shard_id)
    weight_bucket = F.ceil(F.col("weight") / F.col("weight_total") * accuracy)
    summaries_df = (
        _with_cumulative_weights(sharded_df, [*by, "shard"], value_column)
        .groupBy(*by, "shard", weight_bucket)
        .agg(F.min(value_column).alias(value_column), F.sum("copies").alias("copies"))
    )
    return _select_quantiles(
        _with_cumulative_weights(summaries_df, by, value_column),
        by,
        value_column,
        fractions,
    )


def _build_histogram(df: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    non_null_df = df.filter(F.col(value_column).isNotNull())
    return non_null_df.groupBy(*by, value_column).agg(F.sum("copies").alias("copies"))


def _with_cumulative_weights(
    df: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    running_window = Window.partitionBy(*by).orderBy(value_column)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.sum("copies")
    return df.withColumns(
        {
            "weight": weight.over(running_window),
            "weight_total": weight.over(full_window),
        }
    )


def _select_quantiles(
    cumulative_df: DataFrame,
    by: Sequence[str],
    value_column: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    def build_quantile_expr(fraction: Fraction) -> Column:
        meets_threshold = (
            F.col("weight") * fraction.denominator
            >= F.col("weight_total") * fraction.numerator
        )
        return F.min(F.when(meets_threshold, F.col(value_column)))

    return cumulative_df.groupBy(*by).agg(
        F.sum("copies").alias("copies"),
        *(
            build_quantile_expr(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )
