"""Process the change data capture (CDC) log for order headers.

Changes can be late, out of order or duplicated. Only ``change_id`` determines which is the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.operators.joins import null_safe_anti_join
from tillboard.operators.ordered import range_partition, with_adjacent_row
from tillboard.sources.schemas import ORDER_HEADER, ORDER_KEY

INSERT = "I"
DELETE = "D"
DELETED_STATE = "DELETED"

HEADER_COLUMNS = ["feed", *ORDER_HEADER]
HEADER_VALUES = [name for name in HEADER_COLUMNS if name not in ORDER_KEY]


def is_delete() -> Column:
    """Return whether a change deletes its order."""
    return F.col("change_type") == DELETE


def get_latest_changes(changes: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the change with the highest ``change_id`` for each order.

    ``extra_aggs`` are additional aggregates computed over all of the order's changes.
    """
    value_cols = [name for name in changes.columns if name not in ORDER_KEY]
    latest_changes = changes.groupBy(ORDER_KEY).agg(
        F.max_by(F.struct(*value_cols), "change_id").alias("latest"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return latest_changes.select(*ORDER_KEY, "latest.*", *extra_aggs)


def apply_changes(headers: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply one upsert or delete per order, replacing or removing all of its header rows."""
    unchanged = null_safe_anti_join(
        headers.select(HEADER_COLUMNS), latest_changes.select(ORDER_KEY)
    )
    return unchanged.unionByName(
        latest_changes.filter(~is_delete()).select(HEADER_COLUMNS)
    )


def build_status_intervals(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order status history, merging consecutive changes with the same state.

    The state is the order's status, or ``DELETED``. Each interval has the ``change_id`` of its
    first change and is valid until the next interval starts.
    """
    state = F.when(is_delete(), DELETED_STATE).otherwise(F.col("order_status"))
    states = changes.select(
        "change_id",
        *ORDER_KEY,
        state.alias("state"),
        F.col("changed_datetime").alias("valid_from"),
    )
    partitioned = range_partition(states.distinct(), *ORDER_KEY, "change_id")
    starts = with_adjacent_row(
        partitioned, ["state"], "before", ORDER_KEY, following=False
    ).filter(
        F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before.state"))
    )
    intervals = with_adjacent_row(
        starts, ["state", "valid_from"], "after", ORDER_KEY, following=True
    )
    return intervals.select(
        *states.columns,
        F.col("after.valid_from").alias("valid_to"),
        F.col("after.state").alias("next_state"),
        F.col("after").isNull().alias("is_current"),
    )
