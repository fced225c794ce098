"""Partition orders and bookings by reporting window, so a run reads one day of each table."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.files import qualify_path
from tillboard.functions.calendar import window_date
from tillboard.functions.measures import to_money, total
from tillboard.operators.bookings import BOOKING_ID
from tillboard.operators.joins import hint_shuffle_join, union_by_name, count_copies
from tillboard.operators.sales import with_rounded_price
from tillboard.plans import facts
from tillboard.plans.report import compute_exact_item_totals, flash_report
from tillboard.rules import utc_now
from tillboard.session import (
    enable_copartitioning,
    materialize,
    new_scratch_path,
    estimate_partitions,
)
from tillboard.sinks.folders import VersionFolders
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import (
    FEED_TABLES,
    ORDER_KEY,
    ORDER_TIME,
    SCHEMAS,
    WINDOW_DATE,
    Schema,
    to_ddl,
)

PARTITIONED_TABLES = [*FEED_TABLES, "booking_header", "booking_detail"]


class PartitionedSources:
    """The order and booking tables, partitioned by window date and published together.

    Order headers are partitioned by their own window. Every other row is written once to each
    window that contains a header for its order. Rows without a window go to the null partition.

    Within a partition, rows are bucketed by order number, and booking details by booking ID. A load
    therefore shuffles each table once and joins the written tables without reshuffling them.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.versions = VersionFolders(spark, path)

    def load(self, warehouse: Warehouse) -> None:
        """Overwrite all tables with the data in ``warehouse``."""
        with self.loading(warehouse):
            pass

    @contextmanager
    def loading(self, warehouse: Warehouse) -> Iterator[dict[str, DataFrame]]:
        """Load a warehouse and yield the published, bucketed tables keyed by kind.

        Spark only tracks bucketing for catalog tables, so uniquely named tables are registered
        until the context exits. They are external tables, so dropping them keeps their files.
        """
        spark = self.spark
        folder = self.versions.new_folder(self.versions.next_number())
        num_buckets = estimate_partitions(*map(warehouse.table, PARTITIONED_TABLES))
        tables, cleanup = {}, ExitStack()

        def write_table(
            kind: str,
            df: DataFrame,
            join_keys: list[str],
            parent_kind: str | None = None,
        ) -> None:
            bucket_col = join_keys[-1]
            table_name = f"temporary_{uuid4().hex}"
            keyed_rows = df.filter(F.isnotnull(bucket_col)).repartition(
                num_buckets, bucket_col
            )
            if parent_kind:
                parent_windows = tables[parent_kind].select(*join_keys, WINDOW_DATE)
                if parent_kind == "order_header":
                    parent_windows = parent_windows.dropna(subset=WINDOW_DATE)
                keyed_rows = keyed_rows.join(
                    hint_shuffle_join(parent_windows.distinct()), join_keys, "left"
                )
            df = union_by_name([keyed_rows, df.filter(F.isnull(bucket_col))]).select(
                *_partitioned_schema(kind)
            )
            writer = df.write.partitionBy(WINDOW_DATE).bucketBy(num_buckets, bucket_col)
            cleanup.callback(spark.sql, f"DROP TABLE IF EXISTS {table_name}")
            writer.saveAsTable(
                table_name, "parquet", path=qualify_path(spark, f"{folder}/{kind}")
            )
            tables[kind] = spark.table(table_name)

        order_window_date = window_date(F.col(ORDER_TIME), warehouse.rules)
        with cleanup, enable_copartitioning(spark, num_buckets):
            write_table(
                "order_header",
                warehouse.headers.withColumn(WINDOW_DATE, order_window_date),
                ORDER_KEY,
            )
            write_table("order_detail", warehouse.details, ORDER_KEY, "order_header")
            write_table("allocation", warehouse.allocations, ORDER_KEY, "order_header")
            write_table(
                "booking_header",
                warehouse.booking_headers,
                ["order_no"],
                "order_header",
            )
            write_table(
                "booking_detail",
                warehouse.booking_details,
                [BOOKING_ID],
                "booking_header",
            )
            self.versions.publish(folder)
            yield tables

    def tables(self, predicate: Column | None = None) -> dict[str, DataFrame]:
        """Return the latest load's tables keyed by kind, optionally filtered by ``predicate``."""
        _, folder = self.versions.latest()
        if folder is None:
            raise FileNotFoundError(
                f"no sources have been loaded at {self.versions.path}"
            )
        predicate = F.lit(True) if predicate is None else predicate
        return {
            kind: self._read(folder, kind).filter(predicate)
            for kind in PARTITIONED_TABLES
        }

    def of_window(self, warehouse: Warehouse, day: date) -> Warehouse:
        """Return ``warehouse`` with its orders and bookings replaced by one window's partitions."""
        tables = self.tables(F.col(WINDOW_DATE) == day).items()
        return warehouse.replacing(
            **{kind: df.drop(WINDOW_DATE) for kind, df in tables}
        )

    def _read(self, folder: str, kind: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(_partitioned_schema(kind))).parquet(
            f"{folder}/{kind}"
        )


def dated_source_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Partition orders, lines, allocations and bookings by window and return per-window totals.

    The control totals are computed from the written tables: their row counts (a booking row is a
    header joined to a detail), and the row count and sums of the window's report. Each load
    overwrites the previous one.
    """
    warehouse = Warehouse.open(spark, source)
    partitioned_sources = PartitionedSources(
        spark, target or new_scratch_path(spark, "dated")
    )
    with partitioned_sources.loading(warehouse) as tables:
        return materialize(_control_totals(warehouse, tables))


def _control_totals(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    booking_counts = count_copies(
        tables["booking_header"], BOOKING_ID, F.col(WINDOW_DATE).alias("booked_in")
    )
    booking_rows = (
        tables["booking_detail"]
        .join(hint_shuffle_join(booking_counts), BOOKING_ID)
        .filter(F.col(WINDOW_DATE).eqNullSafe(F.col("booked_in")))
    )
    counts = {
        "header_rows": count_copies(tables["order_header"], WINDOW_DATE),
        "detail_rows": count_copies(tables["order_detail"], WINDOW_DATE),
        "allocation_rows": count_copies(tables["allocation"], WINDOW_DATE),
        "booking_rows": booking_rows.select(WINDOW_DATE, "copies"),
    }

    dated_tables = {
        kind: hint_shuffle_join(df.dropna(subset=WINDOW_DATE))
        for kind, df in tables.items()
    }
    partitioned_warehouse = warehouse.replacing(**dated_tables)
    item_totals = compute_exact_item_totals(
        partitioned_warehouse,
        facts.get_placed_orders(partitioned_warehouse),
        per=[WINDOW_DATE],
    )
    reports = with_rounded_price(item_totals).withColumn("report_rows", F.lit(1))
    return (
        union_by_name(
            [
                reports,
                *(df.withColumnRenamed("copies", name) for name, df in counts.items()),
            ]
        )
        .groupBy(WINDOW_DATE)
        .agg(
            *(total(name).alias(name) for name in [*counts, "report_rows"]),
            to_money(F.sum("item_price")).alias("item_price"),
            total("item_quantity").alias("item_quantity"),
        )
        .filter(F.greatest(*counts) > 0)
    )


def dated_report(
    spark: SparkSession, source: Source, dated: str, run_time: datetime | None = None
) -> DataFrame:
    """Build the flash report from one ``dated_source_load`` partition and the source's stock."""
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    window_warehouse = PartitionedSources(spark, dated).of_window(
        warehouse, warehouse.rules.window_for(run_time).date
    )
    return flash_report(spark, window_warehouse, run_time)


def _partitioned_schema(kind: str) -> Schema:
    feed_field = {"feed": "string"} if kind in FEED_TABLES else {}
    return {**feed_field, **SCHEMAS[kind], WINDOW_DATE: "date"}
