"""The live tables on awkward rows, with stops between batches and a batch that is run twice."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.example import RUN_TIME, TABLES, TEE_ITEM, report_row
from tests.support import (
    TABLE_SCHEMAS,
    create_arrow_table,
    row_multiset,
    count_runtime_filters,
    select,
    get_shuffle_partitionings,
    collect_tuples,
    write_warehouse,
)
from tillboard import Warehouse, drilldown, plans, streaming


class StreamingHarness:
    """Drops files into a landing folder, and lets a newly built live table catch up with them."""

    def __init__(self, spark, folder, make_table):
        self.landing = folder / "landing"
        self.target = folder / "target"
        self.spark, self.make_table = spark, make_table
        self.count = 0

    def deliver(self, **tables):
        self.count += 1
        for name in TABLE_SCHEMAS:
            (self.landing / name).mkdir(parents=True, exist_ok=True)
        for name, rows in tables.items():
            file = self.landing / name / f"{self.count}.parquet"
            pq.write_table(create_arrow_table(TABLE_SCHEMAS[name], rows), file)
        arriving = Warehouse.from_landing(self.spark, self.landing)
        return collect_tuples(self.make_table(self.target).catch_up(arriving))

    def forget_last_commit(self):
        """Leave the target as a crash does between a batch's writes and its commit."""
        commits = self.target / "progress" / "commits"
        last = max(
            int(file.name) for file in commits.glob("[0-9]*") if file.name.isdigit()
        )
        for name in (f"{last}", f".{last}.crc"):
            (commits / name).unlink(missing_ok=True)

    def deliver_in_thirds(self, tables):
        for third in range(3):
            result = self.deliver(
                **{name: rows[third::3] for name, rows in tables.items()}
            )
            if third == 1:
                self.forget_last_commit()
        return result


@pytest.fixture
def deliveries(spark, tmp_path):
    def to(kind, source, *arguments):
        return StreamingHarness(
            spark, tmp_path, lambda target: kind(spark, source, target, *arguments)
        )

    return to


@pytest.fixture
def streamed(deliveries, awkward):
    """The rows of a live table once all awkward rows have reached it."""
    return lambda kind, *arguments: row_multiset(
        deliveries(kind, awkward, *arguments).deliver_in_thirds(
            generate_edge_case_tables(1)
        )
    )


@pytest.fixture(scope="module")
def sold_lines(awkward):
    columns = "date_trunc('hour', order_confirmed_datetime), region_code, brand_code, l1_item_code"
    return select(awkward, f"SELECT {columns}, price FROM sold_lines")


def test_the_live_report_ends_up_as_the_report(spark, awkward, streamed):
    report = plans.flash_report(spark, awkward, RUN_TIME).drop("updated_datetime")
    assert streamed(streaming.LiveFlashReport, RUN_TIME) == row_multiset(report)


def test_a_batch_of_headers_filters_the_items_it_scans(
    cluster, example, tmp_path, stored_plans
):
    table = partial(streaming.LiveFlashReport, cluster, example, run_time=RUN_TIME)
    live = StreamingHarness(cluster, tmp_path, table)
    header = TABLES["order_header_a"][1:2]
    assert live.deliver(order_header_a=header) == [
        report_row(15, "XX", TEE_ITEM, "20.01", 4, 16)
    ]
    assert count_runtime_filters(stored_plans)["order_no"] >= 1
    assert len(get_shuffle_partitionings(stored_plans[:1], "item_name")) == 1


def test_live_stock_ends_up_as_the_stock_position(spark, awkward, streamed):
    assert streamed(streaming.LiveStockPosition) == row_multiset(
        plans.stock_position(spark, awkward)
    )


def test_lines_meet_their_allocations_whichever_comes_first(spark, awkward, streamed):
    assert streamed(streaming.LiveLineAllocation) == row_multiset(
        drilldown.line_allocations(spark, awkward)
    )


def test_hourly_sales(streamed, sold_lines):
    prices = defaultdict(list)
    for hour, region, brand, _, price in sold_lines:
        prices[hour, region, brand].append(price or Decimal(0))
    assert streamed(streaming.LiveHourlySales) == row_multiset(
        (*key, len(lines), sum(lines).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for key, lines in prices.items()
    )


def test_trending_styles(streamed, sold_lines):
    spans = defaultdict(Counter)
    for hour, _, _, style, _ in sold_lines:
        for back in range(3 if style is not None else 0):
            spans[hour - timedelta(hours=back)][style] += 1
    assert streamed(streaming.LiveTrendingStyles) == row_multiset(
        (span, rank, style, lines[style])
        for span, lines in spans.items()
        for rank, style in enumerate(
            sorted(lines, key=lambda one: (-lines[one], one))[:5], 1
        )
    )


def test_a_key_that_is_hot_on_both_sides_is_not_paired_out(spark, tmp_path):
    # Row by row, each of the two joins would give 10^10 pairs.
    rows = 100_000
    standing = {
        "order_detail_a": [
            ("x1", 1, None, f"s{number}", *[None] * 5) for number in range(rows)
        ],
        "stock_header": [
            (1, f"k{number}", "CONFIRMED_STOCK") for number in range(rows)
        ],
    }
    source = write_warehouse(tmp_path / "source", standing)

    def live(kind):
        return StreamingHarness(
            spark, tmp_path / kind.__name__, partial(kind, spark, source)
        )

    headers = TABLES["order_header_a"][:1] * rows
    stock = [(1, "AVAILABLE_STOCK", 1)] * rows
    board = live(streaming.LiveTrendingStyles).deliver(order_header_a=headers)
    assert row_multiset(row[3] for row in board) == {rows: 15}
    positions = live(streaming.LiveStockPosition).deliver(stock_detail=stock)
    assert row_multiset(row[1:] for row in positions) == {(rows, 0): rows}


def test_hot_orders_bookings_and_lines_are_tallied_before_they_are_joined(
    spark, tmp_path
):
    rows = 100_000
    order_no, status, time, _, brand = TABLES["order_header_a"][0]
    standing = {
        "order_header_a": [
            (order_no, status, time, f"r{n}", brand) for n in range(rows)
        ],
        "booking_header": TABLES["booking_header"][:1] * rows,
    }
    source = write_warehouse(tmp_path / "source", standing)

    def live(kind, **options):
        return StreamingHarness(
            spark, tmp_path / kind.__name__, partial(kind, spark, source, **options)
        )

    lines = TABLES["order_detail_a"][:1] * rows
    hours = live(streaming.LiveHourlySales).deliver(order_detail_a=lines)
    assert row_multiset(row[3:] for row in hours) == {(rows, 10 * rows): rows}

    booked = [(1, f"k{number}", "CONFIRMED_STOCK", 1, "N") for number in range(rows)]
    alerts = live(streaming.OversellAlerts, run_time=RUN_TIME).deliver(
        booking_detail=booked
    )
    assert row_multiset(row[1:] for row in alerts) == {(0, rows): rows}

    allocation = live(streaming.LiveLineAllocation)
    assert row_multiset(
        row[5:] for row in allocation.deliver(order_detail_a=lines)
    ) == {(None, False): rows}
    matched = allocation.deliver(allocation_a=TABLES["allocation_a"][:1] * 2)
    assert row_multiset(row[5:] for row in matched) == {("K1", True): 2 * rows}


def test_a_batch_writes_only_the_lines_that_leave_the_waiting_list(deliveries, example):
    live = deliveries(streaming.LiveLineAllocation, example)
    live.deliver(order_detail_a=[("x1", number, *[None] * 7) for number in range(1600)])
    live.deliver(allocation_a=[("x1", 1, "K1")])
    batches = live.make_table(live.target).table.batches
    written = batches.read_folders(batches.versions.published(since=1))
    assert written.filter("batch = 1").count() == 2 and written.count() < 150


def test_a_batch_shuffles_its_lines_once(cluster, example, tmp_path, stored_plans):
    live = StreamingHarness(
        cluster, tmp_path, partial(streaming.LiveLineAllocation, cluster, example)
    )
    line = ("x1", 1, *[None] * 7)
    assert row_multiset(row[5:] for row in live.deliver(order_detail_a=[line] * 2)) == {
        (None, False): 2
    }
    # The second shuffle is that of the stored lines, among which the batch finds its partners.
    assert len(get_shuffle_partitionings(stored_plans, "price")) == 2
    skus = [("x1", 1, "K1"), ("x1", 1, None)]
    matched = live.deliver(order_detail_a=[line], allocation_a=skus)
    assert row_multiset(row[5:] for row in matched) == {
        ("K1", True): 3,
        (None, True): 3,
    }


def test_a_target_keeps_its_window_and_its_parts(deliveries, example):
    deliveries(streaming.OversellAlerts, example, RUN_TIME).deliver()
    with pytest.raises(ValueError, match="window=2024-01-14, not 2024-01-15"):
        deliveries(
            streaming.OversellAlerts, example, RUN_TIME + timedelta(days=1)
        ).deliver()
    with pytest.raises(ValueError, match="parts=16, not 4"):
        deliveries(streaming.OversellAlerts, example, RUN_TIME, 4).deliver()


def test_every_change_lands_once(spark, awkward, streamed):
    changes = set(collect_tuples(Warehouse.open(spark, awkward).changes))
    assert streamed(streaming.ChangeLanding) == row_multiset(
        (*row, row[4].date()) for row in changes
    )


def test_the_status_board_counts_each_order_by_its_newest_change(streamed):
    states = {}
    for change in sorted(
        generate_edge_case_tables(1)["order_change"], key=lambda change: change[0]
    ):
        _, feed, kind, _, _, order_no, status, time, _, _ = change
        business_date = time and (time + timedelta(hours=6)).date()
        states[feed, order_no] = None if kind == "D" else (feed, business_date, status)
    counts = Counter(filter(None, states.values()))
    assert streamed(streaming.LiveStatusBoard) == row_multiset(
        (*cell, n) for cell, n in counts.items()
    )


def test_a_header_copy_in_a_later_batch_squares_quantity_and_is_rounded_once(
    deliveries, example
):
    live = deliveries(streaming.LiveFlashReport, example, RUN_TIME)
    header = TABLES["order_header_a"][1:2]
    assert live.deliver() == []
    assert live.deliver(order_header_a=header) == [
        report_row(15, "XX", TEE_ITEM, "20.01", 4, 16)
    ]
    assert live.deliver(order_header_a=header) == [
        report_row(15, "XX", TEE_ITEM, "40.01", 16, 4)
    ]


def test_an_alert_is_raised_once_in_the_batch_that_passes_the_stock(
    deliveries, example
):
    live = deliveries(streaming.OversellAlerts, example, RUN_TIME)

    def book(units):
        return live.deliver(booking_detail=[(1, "K1", "CONFIRMED_STOCK", units, "N")])

    assert book(20) == []
    assert book(1) == [("K1", 20, 21)]
    live.forget_last_commit()
    assert book(5) == [("K1", 20, 21)]


def test_alerts_are_raised_for_exactly_the_oversold_skus(awkward, streamed):
    assert_alerts_correct(
        list(streamed(streaming.OversellAlerts, RUN_TIME).elements()), awkward
    )


def assert_alerts_correct(alerts, source):
    in_window = "SELECT order_no FROM placed_orders WHERE window_date = '2024-01-14'"
    numbers = {order_no for (order_no,) in select(source, in_window)} - {None}
    stock = Counter(
        dict(select(source, "SELECT l3_item_code, total_stock FROM positions"))
    )
    booked = Counter()
    rows = "SELECT order_no, l3_item_code, booking_quantity FROM booking_rows"
    for order_no, sku, units in select(source, f"{rows} WHERE live AND counted"):
        if order_no in numbers and sku is not None and (units or 0) > 0:
            booked[sku] += units
    oversold = [sku for sku in booked if booked[sku] > stock[sku]]
    assert oversold and row_multiset(sku for sku, _, _ in alerts) == row_multiset(
        oversold
    )
    assert all(
        stock[sku] == limit < units <= booked[sku] for sku, limit, units in alerts
    )
