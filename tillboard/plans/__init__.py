"""Warehouse query plans for the flash report and its stages."""

from tillboard.plans.report import (
    active_orders,
    booked_quantity,
    flash_report,
    item_sales,
    order_lines,
    sort_report,
    stock_position,
)

__all__ = [
    "active_orders",
    "booked_quantity",
    "flash_report",
    "item_sales",
    "order_lines",
    "sort_report",
    "stock_position",
]
