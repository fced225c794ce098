"""The main job: rebuild the flash report and publish it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.calendar import timestamp_literal
from tillboard.functions.measures import to_money, total
from tillboard.operators.joins import union_by_name
from tillboard.operators.sales import report_sort_order
from tillboard.plans.report import build_report_rows, report_run
from tillboard.rules import utc_now
from tillboard.session import new_scratch_path
from tillboard.sinks import CsvExport, UpsertTable
from tillboard.sinks.catalog import register_snapshot
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import REPORT, REPORT_KEYS


def report_table(
    spark: SparkSession, target: str | UpsertTable | None = None
) -> UpsertTable:
    """Return the report table for ``target``, defaulting to a new scratch path."""
    if isinstance(target, UpsertTable):
        return target
    return UpsertTable(
        spark, target or new_scratch_path(spark, "report"), REPORT, REPORT_KEYS
    )


def published_report(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest report with its corrections; raise ``FileNotFoundError`` if there is none."""
    table = report_table(spark, target)
    if table.next_batch() == 0:
        raise FileNotFoundError(f"no report has been published at {target}")
    return table.read()


def refresh_report(
    spark: SparkSession,
    source: Source,
    target: str | UpsertTable | None = None,
    run_time: datetime | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Run a full refresh of the published report and return the new report.

    ``run_time`` defaults to the current UTC time, captured once. Readers see the previous report
    until the new one is complete, and a failed run is safe to retry. If ``table_name`` is given, a
    catalog table with that name is pointed at the new snapshot.
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    warehouse.check_schemas()
    table = report_table(spark, target)
    with report_run(warehouse, run_time) as report:
        table.load(report.sortWithinPartitions(*report_sort_order().values()))
    if table_name:
        register_snapshot(table.snapshot, table_name)
    return table.read()


def refresh_schedule(
    spark: SparkSession,
    source: Source,
    run_times: Sequence[datetime],
    target: str | None = None,
) -> DataFrame:
    """Refresh one target for each run time in sequence and return control totals per run."""
    warehouse = Warehouse.open(spark, source)
    table = report_table(spark, target)

    def refresh_and_summarize(run_time: datetime) -> DataFrame:
        window = warehouse.rules.window_for(run_time)
        return refresh_report(spark, warehouse, table, run_time).agg(
            timestamp_literal(run_time).alias("run_time"),
            timestamp_literal(window.start).alias("window_start"),
            timestamp_literal(window.end).alias("window_end"),
            F.count("*").alias("report_rows"),
            to_money(F.sum("item_price")).alias("item_price"),
            total("item_quantity").alias("item_quantity"),
            F.min("business_date").alias("first_business_date"),
            F.max("business_date").alias("last_business_date"),
        )

    return union_by_name(refresh_and_summarize(run_time) for run_time in run_times)


def report_export_files(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export the report as CSV files partitioned by business date and return the exported rows.

    Each export fully overwrites the previous one.
    """
    run_time = run_time or utc_now()
    export = CsvExport(
        spark, target or new_scratch_path(spark, "export"), REPORT, "business_date"
    )
    with report_run(Warehouse.open(spark, source), run_time) as report:
        export.publish(report)
    return export.read()
