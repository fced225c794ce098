"""Batch jobs that write tables.

Each job reads its output back and returns it. If no ``target`` is given, it writes to a new
directory under ``spark.checkpoint.dir``.
"""

from tillboard.jobs.corrections import correct_report
from tillboard.jobs.dated import dated_report, dated_source_load
from tillboard.jobs.headers import (
    order_header_merge,
    order_history_load,
    order_status_history,
)
from tillboard.jobs.history import business_day_close, merge_report_run, report_backfill
from tillboard.jobs.items import sku_catalog
from tillboard.jobs.quarantine import order_line_quarantine
from tillboard.jobs.refresh import refresh_report, refresh_schedule, report_export_files
from tillboard.jobs.sketches import approx_distinct_rollup
from tillboard.jobs.stock import stock_history_load

__all__ = [
    "approx_distinct_rollup",
    "business_day_close",
    "correct_report",
    "dated_report",
    "dated_source_load",
    "merge_report_run",
    "order_header_merge",
    "order_history_load",
    "order_line_quarantine",
    "order_status_history",
    "refresh_report",
    "refresh_schedule",
    "report_backfill",
    "report_export_files",
    "sku_catalog",
    "stock_history_load",
]
