"""A retail flash report on Spark: sales, booked quantity and remaining stock per item."""

from tillboard.jobs.refresh import published_report, refresh_report
from tillboard.plans.report import flash_report
from tillboard.rules import Rules
from tillboard.session import build_session
from tillboard.sources import SchemaError, Warehouse

__all__ = [
    "Rules",
    "SchemaError",
    "Warehouse",
    "build_session",
    "flash_report",
    "published_report",
    "refresh_report",
]
