"""Output sinks that tolerate failed and retried writes."""

from tillboard.sinks.batches import AppendTable, UpsertTable
from tillboard.sinks.daily import DailyTable
from tillboard.sinks.rolling import RollingTable, RollingTally
from tillboard.sinks.snapshots import CsvExport, SnapshotTable

__all__ = [
    "AppendTable",
    "CsvExport",
    "DailyTable",
    "RollingTable",
    "RollingTally",
    "SnapshotTable",
    "UpsertTable",
]
