"""Running totals, lag/lead and top-N for groups that are too large for a single task.

``Window.partitionBy(group)`` sends an entire group to one task. Here, rows are first range
partitioned by their sort order into partitions of roughly equal size. Window functions run within
each partition, and the boundary state needed from other partitions is joined in. Only groups that
cross a partition boundary need that state, and each partition has at most two of them, so the
broadcast size is bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillboard.functions.measures import zero_if_null
from tillboard.operators.joins import null_safe_join
from tillboard.session import materialize

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_place"


def range_partition(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range partition and sort by ``order``, adding a partition ID and an increasing row ID.

    The sort order must start with the columns that later steps group by. The result is materialised
    because the partition boundaries are sampled and would change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                POSITION_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )


def with_running_sums(
    partitioned_df: DataFrame, by: Sequence[str] = (), **values: Column | str
) -> DataFrame:
    """Add each value's running sum as ``<name>`` and its group total as ``<name>_total``."""
    running_frame = Window.unboundedPreceding, Window.currentRow
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    group_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    local_window = Window.partitionBy(SLICE_COLUMN, *by).orderBy(POSITION_COLUMN)
    carry_columns, output_columns = {}, {}
    for name, value in values.items():
        offset_name = f"_{name}_before"
        total_name = f"_{name}_overall"
        carry_columns[offset_name] = F.sum(name).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_columns[total_name] = F.sum(name).over(
            group_window.rowsBetween(*full_frame)
        )
        output_columns[name] = zero_if_null(offset_name) + F.sum(value).over(
            local_window.rowsBetween(*running_frame)
        )
        output_columns[f"{name}_total"] = F.coalesce(
            total_name, F.sum(value).over(local_window.rowsBetween(*full_frame))
        )
    carry_df = (
        partitioned_df.groupBy(SLICE_COLUMN, *by)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .withColumns(
            {
                **carry_columns,
                "_slices": F.count("*").over(group_window.rowsBetween(*full_frame)),
            }
        )
        .filter(F.col("_slices") > 1)
        .select(SLICE_COLUMN, *by, *carry_columns)
    )
    joined_df = null_safe_join(
        partitioned_df, F.broadcast(carry_df), [SLICE_COLUMN, *by], "left"
    )
    return joined_df.withColumns(output_columns).drop(*carry_columns)


def with_adjacent_row(
    partitioned_df: DataFrame,
    columns: Sequence[str],
    output_column: str,
    by: Sequence[str],
    *,
    following: bool,
) -> DataFrame:
    """Add a struct of ``columns`` from the group's previous or next row, or null if none exists."""
    direction = F.desc if following else F.asc
    boundary_agg = F.min_by if following else F.max_by
    values = F.struct(*columns)
    # Shift each partition's boundary row to the adjacent partition, where it joins to its group.
    boundary_df = (
        partitioned_df.groupBy(SLICE_COLUMN)
        .agg(
            boundary_agg(F.struct(*by, values.alias("_edge")), POSITION_COLUMN).alias(
                "row"
            )
        )
        .withColumn("row", F.lag("row").over(Window.orderBy(direction(SLICE_COLUMN))))
        .select(SLICE_COLUMN, "row.*")
    )
    local_adjacent_row = F.lag(values).over(
        Window.partitionBy(SLICE_COLUMN, *by).orderBy(direction(POSITION_COLUMN))
    )
    joined_df = null_safe_join(
        partitioned_df, F.broadcast(boundary_df), [SLICE_COLUMN, *by], "left"
    )
    return joined_df.withColumn(
        output_column, F.coalesce(local_adjacent_row, "_edge")
    ).drop("_edge")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1.

    Spark applies the limit within each input partition before the shuffle, so group size does not
    matter as long as ``count`` is at most ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= count)
