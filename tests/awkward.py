"""Generate a small test warehouse with frequent data quality issues in its source tables.

All rows are synthetic, and the malformed codes and names are intentional. Values are drawn from
small pools to produce key collisions, duplicate rows and ties.
"""

from __future__ import annotations

import random
from datetime import datetime, time, timedelta

from tests.support import Tables
from tillboard.rules import DEFAULT_RULES

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_CODES = [None, "", " ", "Ｚ", "𠮷"]
CUT_OFF_TIMES = [
    time(0),
    time(6),
    time(12),
    time(14, 59, 59),
    time(15),
    time(16, 59, 59),
    time(16, 59, 59, 1),
    time(16, 59, 59, 999999),
    time(17),
    time(17, 59, 59, 500000),
    time(18),
    time(18, 0, 0, 1),
]
STOCK_STATUSES = ["AVAILABLE_STOCK", "AVAILABLE_STOCK", "LAYAWAY_STOCK", "DAMAGED"]
PRICES = [
    "10.0025",
    "10.0050",
    "19.9900",
    "19.9900",
    "99.9500",
    "3.9980",
    "0.0049",
    "1999.0000",
]
EDGE_CASE_PRICES = [None, "0.0000", "-0.0050", "-10.0050", "99999999999999.9999"]
NAMES = ["Rib Tee", "rib  tee ", "Ｒｉｂ　Ｔｅｅ", "Wool Coat", "ｺｰﾄ", "コート"]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "null",
    '""',
    'a,"b"\\',
    "two\r\nlines\r",
    "\ttab\n",
    "#",
    "x" * 5000,
]


def generate_edge_case_tables(seed: int, num_orders: int = 150) -> Tables:
    """Generate the source tables, change log and stock ledger for the given seed."""
    rng = random.Random(seed)

    def pick(values: list, edge_cases: list = EDGE_CASE_CODES):
        return rng.choice(edge_cases if rng.random() < 0.12 else values)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_timestamp(days_back: list[int]) -> datetime:
        time_of_day = rng.choice(
            [*CUT_OFF_TIMES, time(rng.randrange(24), rng.randrange(60))]
        )
        return datetime.combine(
            datetime(2024, 1, 17) - timedelta(rng.choice(days_back)), time_of_day
        )

    order_numbers = [f"o{i}" for i in range(num_orders)]
    skus = [f"k{i}" for i in range(12)]
    stock_types = [
        *DEFAULT_RULES.counted_types,
        DEFAULT_RULES.confirmed_type,
        "STORE_STOCK",
    ]
    statuses = [*DEFAULT_RULES.active_statuses, "CANCELLED"]
    ids = list(range(2 * num_orders))

    def make_order_header() -> tuple:
        return (
            pick(
                statuses,
                [None, "", "order_acceptance", "DELIVERY_COMPLETE ", "DELETED"],
            ),
            pick(
                [
                    make_timestamp([2, 2, 3, 3, 1, 4, 9, 10]),
                    make_timestamp(list(range(45))),
                ],
                [None],
            ),
            pick(["jp", "JP", "us", "é"], [None, "", "jp "]),
            pick(["kv", "Kv", "mz"]),
        )

    def make_line_key() -> tuple:
        return pick(order_numbers), pick([1, 2, 3, 4], [None, 0, -1])

    def make_item() -> tuple:
        style = pick([f"s{i}" for i in range(6)])
        variant = pick(["01", "09"]), pick(["S", "M", "m"]), pick(["000"])
        return (
            pick(["04", "21"]),
            style,
            *variant,
            pick(NAMES, EDGE_CASE_NAMES),
            pick(PRICES, EDGE_CASE_PRICES),
        )

    def make_quantity() -> int | None:
        return pick([1, 1, 2, 5], [None, 0, -1, -7])

    def make_booking_detail() -> tuple:
        return (
            pick(ids, [None]),
            pick(skus),
            pick(stock_types),
            make_quantity(),
            pick(["N"], [None, "Y", "n"]),
        )

    def make_stock_header() -> tuple:
        return pick(ids[:30], [None]), pick(skus[2:]), pick(stock_types)

    def make_stock_detail() -> tuple:
        return (
            pick(ids[:32], [None]),
            pick(STOCK_STATUSES),
            rng.choice([make_quantity(), 9, -3]),
        )

    def make_order_change(change_id: int) -> tuple:
        operation = rng.choice("IIUUUD")
        header = (
            (None,) * 4
            if operation == "D" and rng.random() < 0.8
            else make_order_header()
        )
        timestamps = make_timestamp([0, 1, 2, 3, 4]), make_timestamp(
            [0, 1, 2, 2, 3, 3, 4]
        )
        return (
            change_id,
            rng.choice("ab"),
            operation,
            *timestamps,
            pick(order_numbers, ["", "new"]),
            *header,
        )

    def make_stock_movement(movement_id: int) -> tuple:
        units = rng.choice([make_quantity(), 6, -2, -5])
        return (
            movement_id,
            make_timestamp(list(range(50))),
            pick(skus),
            pick(["ISSUE", "RECEIPT"]),
            units,
        )

    def make_table(num_rows: int, make_row) -> list[tuple]:
        return with_duplicates([make_row() for _ in range(num_rows)])

    tables = {}
    for feed in "ab":
        tables[f"order_header_{feed}"] = make_table(
            2 * num_orders, lambda: (pick(order_numbers), *make_order_header())
        )
        tables[f"order_detail_{feed}"] = make_table(
            5 * num_orders, lambda: (*make_line_key(), *make_item())
        )
        tables[f"allocation_{feed}"] = make_table(
            5 * num_orders, lambda: (*make_line_key(), pick(skus))
        )
    tables["booking_header"] = make_table(
        3 * num_orders,
        lambda: (
            pick(ids, [None]),
            pick(order_numbers),
            pick([None], ["", "CANCELLED"]),
        ),
    )
    tables["booking_detail"] = make_table(10 * num_orders, make_booking_detail)
    tables["stock_header"] = make_table(40, make_stock_header)
    tables["stock_detail"] = make_table(90, make_stock_detail)
    tables["order_change"] = with_duplicates(
        [make_order_change(7 * i) for i in range(5 * num_orders)]
    )
    tables["stock_movement"] = with_duplicates(
        [make_stock_movement(i) for i in range(3 * num_orders)]
    )
    return tables
