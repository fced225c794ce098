"""Incremental join of the order line and allocation streams."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillboard.functions.measures import total
from tillboard.operators.joins import any_null, union_by_name, explode_copies
from tillboard.operators.orders import with_item_code_and_price
from tillboard.session import estimate_partitions
from tillboard.sinks import RollingTally
from tillboard.sources import Warehouse
from tillboard.sources.schemas import LINE_KEY, SKU, STYLE
from tillboard.streaming.base import LiveTable


class LiveLineAllocation(LiveTable):
    """Order lines left-joined to allocations; a line is unallocated until its first match arrives.

    A stream-stream outer join would delay an unmatched line until the watermark passed. Instead,
    both inputs and the result are stored as row counts, so duplicates are joined by multiplying
    their counts, and each micro-batch writes only count deltas.
    """

    ROW = {
        "feed": "string",
        "order_no": "string",
        "order_detail_no": "bigint",
        STYLE: "string",
        "price": "decimal(18,4)",
        SKU: "string",
        "allocated": "boolean",
    }

    @cached_property
    def seen(self) -> RollingTally:
        """Counts of the lines and allocations received so far, distinguished by ``allocated``."""
        return RollingTally(
            self.spark, f"{self.target}/seen", self.ROW, LINE_KEY, self.parts
        )

    @cached_property
    def table(self) -> RollingTally:
        return RollingTally(
            self.spark, f"{self.target}/lines", self.ROW, [*self.ROW], self.parts
        )

    def writer(self, streams: Warehouse) -> DataStreamWriter:
        lines = with_item_code_and_price(streams.details).withColumn(
            "allocated", F.lit(False)
        )
        allocations = streams.allocations.withColumn("allocated", F.lit(True))
        return (
            union_by_name([lines, allocations])
            .select(*self.ROW)
            .writeStream.foreachBatch(self._update)
        )

    def read(self) -> DataFrame:
        return explode_copies(self.table.read())

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_rows = self.seen.add(
            batch_df.withColumn("copies", F.lit(1).cast("bigint")), batch_id
        )
        keyed_rows = new_rows.dropna(subset=LINE_KEY)
        previous_rows = self.seen.entries_near(keyed_rows, before=batch_id)
        combined = union_by_name(
            [keyed_rows, previous_rows.withColumn("earlier", F.col("copies"))]
        )
        deltas = _compute_deltas(
            combined.repartition(estimate_partitions(keyed_rows), *LINE_KEY)
        )
        null_key_lines = new_rows.filter(any_null(LINE_KEY) & ~F.col("allocated"))
        self.table.add(union_by_name([deltas, null_key_lines]), batch_id)


def _compute_deltas(df: DataFrame) -> DataFrame:
    """Compute count deltas for the join result, retracting unallocated rows that now have a match.

    ``earlier`` is the number of a row's ``copies`` that came from previous batches. Every step
    groups by the line key, so input already partitioned by that key needs no further shuffle.
    """

    def aggregate_counts(
        side_df: DataFrame, count_col: str, *group_cols: str
    ) -> DataFrame:
        sums = total("copies").alias(count_col), total("earlier").alias(
            f"earlier_{count_col}"
        )
        return side_df.groupBy(*LINE_KEY, *group_cols).agg(*sums)

    lines = aggregate_counts(df.filter(~F.col("allocated")), "lines", STYLE, "price")
    skus = aggregate_counts(df.filter("allocated"), "times", SKU)
    row_number = F.row_number().over(
        Window.partitionBy(LINE_KEY).orderBy(F.desc("earlier_times"))
    )
    skus = skus.withColumn(
        "ends_wait", (row_number == 1) & (F.col("earlier_times") == 0)
    )

    current_count = F.col("lines")
    previous_count = F.col("earlier_lines")
    matched_delta = current_count * F.col("times") - previous_count * F.col(
        "earlier_times"
    )
    unmatched_delta = F.when(F.isnull("times"), current_count - previous_count).when(
        F.col("ends_wait"), -previous_count
    )
    is_allocated = F.col("allocated")
    return (
        lines.join(skus, LINE_KEY, "left")
        .withColumn("allocated", F.explode(F.lit([True, False])))
        .withColumn(SKU, F.when(is_allocated, F.col(SKU)))
        .withColumn(
            "copies", F.when(is_allocated, matched_delta).otherwise(unmatched_delta)
        )
        .filter(F.col("copies") != 0)
        .select(*LiveLineAllocation.ROW, "copies")
    )
