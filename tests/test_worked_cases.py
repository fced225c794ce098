"""Tests on small synthetic datasets with manually calculated expected results."""

from __future__ import annotations

from datetime import date, datetime

from tests.example import RUN_TIME, TEE
from tests.support import row_multiset, collect_tuples, write_warehouse
from tillboard import analytics, audits, jobs

ACTIVE = "ORDER_ACCEPTANCE"
SHIPPED = "SHIPMENT_ORDERED"


def at(day, time_str):
    return datetime.fromisoformat(f"2024-01-{day} {time_str}")


def make_order_tables(*rows):
    """Build header and detail tables with one single-line order per (time, region, price)."""
    return {
        "order_header_a": [
            (f"o{i}", ACTIVE, *row[:2], "kv") for i, row in enumerate(rows)
        ],
        "order_detail_a": [(f"o{i}", 1, *TEE, row[2]) for i, row in enumerate(rows)],
    }


def header_row(order_no, status):
    return order_no, status, at(15, "01:00"), "jp", "kv"


def change_row(change_id, operation, order_no, status, changed="01:00", loaded="01:30"):
    return (
        change_id,
        "a",
        operation,
        at(15, changed),
        at(15, loaded),
        *header_row(order_no, status),
    )


def test_reconciles_headers_with_change_log(spark, tmp_path):
    statuses_by_order = {
        "right": [SHIPPED],
        "stale": [ACTIVE],
        "both": [ACTIVE, SHIPPED],
        "gone": [ACTIVE],
    }
    change_log = [
        change_row(i, "U", order_no, SHIPPED)
        for i, order_no in enumerate([*statuses_by_order, "lost"])
    ]
    change_log += [
        change_row(7, "D", "gone", None),
        change_row(8, "D", "right", None, loaded="03:00"),
    ]
    headers = [
        header_row(order_no, status)
        for order_no in statuses_by_order
        for status in statuses_by_order[order_no]
    ]
    source = write_warehouse(
        tmp_path, {"order_header_a": headers, "order_change": change_log}
    )
    assert sorted(
        collect_tuples(audits.header_log_reconcile(spark, source, at(15, "02:00")))
    ) == [
        ("a", "both", 2, "old_versions", 2, 1),
        ("a", "gone", 7, "not_deleted", 1, 0),
        ("a", "lost", 4, "missing", 0, 0),
        ("a", "stale", 1, "stale", 1, 0),
    ]


def test_replication_lag_and_dwell_times(spark, tmp_path):
    change_log = [
        change_row(1, "I", "x", ACTIVE, "01:00:00", "01:00:10"),
        change_row(2, "U", "x", ACTIVE, "01:01:00", "01:01:20"),
        change_row(3, "U", "x", SHIPPED, "01:02:00", "01:02:30"),
        change_row(4, "I", "y", ACTIVE, "01:00:00", "01:50:00"),
        change_row(5, "U", "y", SHIPPED, "01:10:00", "02:10:00"),
    ]
    source = write_warehouse(
        tmp_path, {"order_change": change_log + change_log[:1] * 3}
    )
    assert sorted(collect_tuples(audits.replication_lag(spark, source))) == [
        ("a", at(15, "01:00"), 4, 20, 3000, 3000),
        ("a", at(15, "02:00"), 1, 3600, 3600, 3600),
    ]
    dwell_times_df = analytics.status_dwell_times(spark, source)
    assert collect_tuples(dwell_times_df) == [("a", ACTIVE, SHIPPED, 2, 120, 600, 600)]


def test_day_end_projection_uses_historical_share_of_sales_by_noon(spark, tmp_path):
    sales = [
        (14, "12:00", "10"),
        (14, "12:01", "30"),
        (15, "03:00", "25"),
        (15, "13:00", "99"),
    ]
    tables = make_order_tables(
        *((at(day, time_str), "jp", price) for day, time_str, price in sales)
    )
    projection_df = analytics.day_end_projection(
        spark, write_warehouse(tmp_path, tables), RUN_TIME
    )
    assert collect_tuples(projection_df) == [("JP", 25, 0.25, 100)]


def test_local_business_day_starts_at_3am_local_time(spark, tmp_path):
    # St. John's is three and a half hours behind UTC in January.
    sales = [
        ("06:29", "ca", "1"),
        ("06:30", "CA", "2"),
        ("18:00", "ca", "4"),
        ("18:00", None, "8"),
    ]
    source = write_warehouse(
        tmp_path,
        make_order_tables(*((at(15, time_str), *rest) for time_str, *rest in sales)),
    )
    assert row_multiset(analytics.local_day_sales(spark, source)) == row_multiset(
        [
            ("CA", date(2024, 1, 14), "America/St_Johns", 1, 1, 1, 1),
            ("CA", date(2024, 1, 15), "America/St_Johns", 2, 2, 6, 4),
            (None, date(2024, 1, 16), "Asia/Tokyo", 1, 1, 8, 0),
        ]
    )


def test_feed_freshness_is_relative_to_run_time_not_latest_event(
    spark, tmp_path, monkeypatch
):
    times_by_region = {
        "jp": [at(14, "17:00"), at(15, "16:00")],
        "us": [at(12, "16:59:59.5")],
        None: [at(16, "00:00"), None],
    }
    tables = make_order_tables(
        *(
            (time, region, "1")
            for region in times_by_region
            for time in times_by_region[region]
        )
    )
    source = write_warehouse(tmp_path, {"order_header_a": tables["order_header_a"] * 2})
    monkeypatch.setattr("tillboard.audits.arrivals.utc_now", iter([RUN_TIME]).__next__)
    sunday = date(2024, 1, 14)
    assert row_multiset(audits.feed_freshness(spark, source)) == row_multiset(
        [
            ("a", "JP", sunday, at(14, "17:00"), 0, 2),
            ("a", "US", sunday, at(12, "16:59:59.5"), 3, 0),
            ("a", None, sunday, None, None, 0),
        ]
    )
    rows_before_rollover = row_multiset(
        audits.feed_freshness(spark, source, at(14, "17:30"))
    )
    assert ("a", "JP", date(2024, 1, 13), at(14, "17:00"), 0, 0) in rows_before_rollover


def test_stock_history_ageing_and_reconciliation_include_backdated_movements(
    spark, tmp_path
):
    movements = [(10, 5), (11, -7), (14, 4), (15, 3), (15, -1)]
    ledger = [
        (i, at(day, "17:59"), "k", "RECEIPT", units)
        for i, (day, units) in enumerate(movements)
    ]
    last_day = date(2024, 1, 16)
    for batch_name, rows in (("early", ledger[1:]), ("late", ledger * 2)):
        source = write_warehouse(tmp_path / batch_name, {"stock_movement": rows})
        history_df = jobs.stock_history_load(
            spark, source, tmp_path / "history", last_day=last_day
        )
    assert [(row[1].day, *row[2:]) for row in sorted(collect_tuples(history_df))] == [
        (10, 0, 5, 0, 5, 0),
        (11, 5, 0, 7, -2, 0),
        (12, -2, 0, 0, -2, 1),
        (13, -2, 0, 0, -2, 2),
        (14, -2, 4, 0, 2, 0),
        (15, 2, 3, 1, 4, 0),
        (16, 4, 0, 0, 4, 0),
    ]
    lots = sorted(collect_tuples(analytics.stock_ageing(spark, source, last_day)))
    assert lots == [
        ("k", date(2024, 1, 14), 4, 1, 2),
        ("k", date(2024, 1, 15), 3, 3, 1),
    ]
    differences_df = audits.stock_ledger_reconcile(spark, source, at(14, "17:59"))
    assert collect_tuples(differences_df) == [("k", 2, None, -2, at(14, "17:59"))]
