"""Tables updated incrementally by Structured Streaming as source data arrives."""

from tillboard.streaming.base import LiveTable
from tillboard.streaming.changes import ChangeLanding, LiveStatusBoard
from tillboard.streaming.lines import LiveLineAllocation
from tillboard.streaming.report import LiveFlashReport
from tillboard.streaming.sales import LiveHourlySales, LiveTrendingStyles
from tillboard.streaming.stock import LiveStockPosition, OversellAlerts

__all__ = [
    "ChangeLanding",
    "LiveFlashReport",
    "LiveHourlySales",
    "LiveLineAllocation",
    "LiveStatusBoard",
    "LiveStockPosition",
    "LiveTable",
    "LiveTrendingStyles",
    "OversellAlerts",
]
