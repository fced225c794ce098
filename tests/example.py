"""Synthetic one-day dataset of ten orders, with a manually calculated expected report."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from functools import partial

RUN_TIME = datetime(2024, 1, 15, 12)

TEE = ("D1", "100", "09", "M", "000", "Tee")

TABLES = {
    "order_header_a": [
        # Exactly at the window start, which still falls on the previous business date.
        ("x1", "ORDER_ACCEPTANCE", "2024-01-14 17:00:00", "jp", "xx"),
        ("x2", "SHIPMENT_PENDING", "2024-01-14 18:00:00", "jp", "xx"),
        # Exactly at the inclusive window end, and half a second after it.
        ("x3", "DELIVERY_COMPLETE", "2024-01-15 16:59:59", "JP", "Xx"),
        ("x4", "ORDER_ACCEPTANCE", "2024-01-15 16:59:59.5", "jp", "xx"),
        ("x5", "CANCELLED", "2024-01-15 01:00:00", "jp", "xx"),
        ("x6", "ORDER_CONFIRMATION", "2024-01-15 02:00:00", "jp", "xx"),
        ("x7", "SHIPMENT_ORDERED", "2024-01-15 17:00:00", "jp", "xx"),
        ("x8", "SHIPMENT_ORDER_WAIT", "2024-01-15 03:00:00", "jp", "xx"),
        ("x9", "ORDER_ACCEPTANCE", None, "jp", "xx"),
    ],
    "order_header_b": [("y1", "SHIPMENT_CONFIRMED", "2024-01-15 05:00:00", "jp", "yy")],
    "order_detail_a": [
        ("x1", 1, *TEE, "10.0000"),
        ("x2", 1, *TEE, "10.0025"),
        ("x2", 2, *TEE, "10.0025"),
        ("x3", 1, *TEE, "10.0000"),
        ("x3", 2, "D2", "200", "01", "L", None, "Coat", "50.0000"),
        ("x3", 3, "D3", "300", "00", "F", "000", "Gift", None),
        ("x4", 1, *TEE, "10.0000"),
        ("x5", 1, *TEE, "10.0000"),
        ("x6", 1, "D2", "400", "02", "S", "000", "Cap", "50.0000"),
        ("x7", 1, *TEE, "10.0000"),
        ("x9", 1, *TEE, "10.0000"),
    ],
    "order_detail_b": [
        ("y1", 1, *TEE, "8.0000"),
        ("y1", 2, "D4", "500", "03", "M", "000", "Sock", "3.0000"),
    ],
    "allocation_a": [
        ("x1", 1, "K1"),
        ("x2", 1, "K1"),
        ("x2", 2, "K1"),
        ("x3", 1, "K1"),
        ("x3", 3, "K3"),
        ("x4", 1, "K1"),
        ("x5", 1, "K1"),
        ("x6", 1, "K2"),
        ("x7", 1, "K1"),
        ("x9", 1, "K1"),
    ],
    "allocation_b": [("y1", 1, "K1"), ("y1", 2, "K4")],
    "booking_header": [
        (1, "x1", None),
        (2, "x2", None),
        (3, "x3", None),
        (4, "x6", "CANCELLED"),
        (5, "y1", None),
        (6, "x7", None),
    ],
    "booking_detail": [
        (1, "K1", "CONFIRMED_STOCK", 1, "N"),
        (2, "K1", "CONFIRMED_STOCK", 1, "N"),
        (2, "K1", "STOCK_IN_TRANSIT", 1, "N"),
        (3, "K1", "PRE_ORDER_STOCK", 3, "N"),
        (3, "K3", "CONFIRMED_STOCK", 1, "Y"),
        (4, "K2", "CONFIRMED_STOCK", 5, "N"),
        (5, "K1", "CONFIRMED_STOCK", 30, "N"),
        (5, "K4", "CONFIRMED_STOCK", 2, None),
        (5, "K4", "OTHER", 9, "N"),
        (6, "K1", "CONFIRMED_STOCK", 4, "N"),
    ],
    "stock_header": [
        (1, "K1", "CONFIRMED_STOCK"),
        (2, "K1", "STOCK_IN_TRANSIT"),
        (3, "K1", "PRE_ORDER_STOCK"),
        (4, "K2", "CONFIRMED_STOCK"),
        (5, "K3", "CONFIRMED_STOCK"),
        (6, "K5", "CONFIRMED_STOCK"),
        (7, None, "CONFIRMED_STOCK"),
    ],
    "stock_detail": [
        (1, "AVAILABLE_STOCK", 10),
        (1, "LAYAWAY_STOCK", 5),
        (1, "DAMAGED", 99),
        (2, "AVAILABLE_STOCK", 4),
        (2, "LAYAWAY_STOCK", 99),
        (3, "AVAILABLE_STOCK", 1),
        (4, "AVAILABLE_STOCK", None),
        (6, "AVAILABLE_STOCK", 8),
        (7, "AVAILABLE_STOCK", 6),
    ],
}


def report_row(
    day: int, brand: str, item: tuple, price: str, quantity: int, stock: int | None
):
    """Build a report row for region JP in January 2024, without the run time."""
    return date(2024, 1, day), "JP", brand, *item, Decimal(price), quantity, stock


TEE_ITEM = ("D1", "100-09-M-000", "K1", "Tee")

# Rows are listed in the report's display order.
EXPECTED_REPORT = [
    report_row(14, "XX", TEE_ITEM, "10.00", 1, 19),
    report_row(15, "XX", ("D2", "400-02-S-000", "K2", "Cap"), "50.00", 0, 0),
    report_row(15, "XX", ("D2", None, None, "Coat"), "50.00", 0, None),
    report_row(15, "XX", TEE_ITEM, "30.01", 7, 13),
    report_row(15, "XX", ("D3", "300-00-F-000", "K3", "Gift"), "0.00", 0, None),
    report_row(15, "YY", TEE_ITEM, "8.00", 30, -10),
    report_row(15, "YY", ("D4", "500-03-M-000", "K4", "Sock"), "3.00", 0, None),
]

NEXT_RUN_TIME = datetime(2024, 1, 15, 18)
EXPECTED_NEXT_REPORT = [report_row(15, "XX", TEE_ITEM, "10.00", 4, 16)]

SCHEDULE = [
    RUN_TIME,
    datetime(2024, 1, 15, 17, 59, 59),
    NEXT_RUN_TIME,
    datetime(2024, 2, 1, 12),
]

# Dates hard-coded in the queries' reference SQL, keyed by parameter name.
DATE_PARAMS = {
    "run_time": RUN_TIME,
    "run_times": SCHEDULE,
    "copied_at": datetime(2024, 1, 16, 18),
    "first_run": datetime(2024, 1, 14, 18),
    "first_day": date(2023, 12, 4),
    "last_day": date(2024, 1, 16),
    "learn_until": date(2024, 1, 6),
    "new_from": date(2023, 12, 25),
}


def bind_date_params(query: Callable) -> Callable:
    """Return ``query`` with its matching parameters bound from ``DATE_PARAMS``."""
    params = inspect.signature(query).parameters
    return partial(
        query, **{name: value for name, value in DATE_PARAMS.items() if name in params}
    )


def with_run_time(rows: list[tuple], run_time: datetime = RUN_TIME) -> list[tuple]:
    return [(*row, run_time) for row in rows]


def tables_with_extra_rows(**extra_rows: list[tuple]) -> dict[str, list[tuple]]:
    """Return the example tables with extra rows appended to the named tables."""
    return {
        **TABLES,
        **{name: TABLES.get(name, []) + rows for name, rows in extra_rows.items()},
    }
