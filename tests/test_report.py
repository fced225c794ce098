"""Tests for the report against a hand-computed day, plus invariants that hold for any input."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tests.awkward import generate_edge_case_tables
from tests.example import (
    EXPECTED_NEXT_REPORT,
    NEXT_RUN_TIME,
    EXPECTED_REPORT,
    RUN_TIME,
    TABLES,
    TEE_ITEM,
    report_row,
    with_run_time,
    tables_with_extra_rows,
)
from tests.support import (
    row_multiset,
    get_physical_plan,
    collect_tuples,
    write_warehouse,
)
from tillboard import Rules, Warehouse, plans
from tillboard.sources import schemas


def test_report_has_expected_schema_rows_and_sort_order(spark, example):
    report = plans.flash_report(spark, example, RUN_TIME)
    assert report.dtypes == list(schemas.REPORT.items())
    assert collect_tuples(report) == with_run_time(EXPECTED_REPORT)


def test_intermediate_stages_return_expected_rows(spark, example):
    orders = plans.active_orders(spark, example, RUN_TIME)
    assert sorted(row[1] for row in collect_tuples(orders)) == [
        "x1",
        "x2",
        "x3",
        "x6",
        "x8",
        "y1",
    ]
    assert row_multiset(
        plans.booked_quantity(spark, example, RUN_TIME).drop("feed")
    ) == row_multiset(
        [
            ("x1", "K1", 1),
            ("x2", "K1", 2),
            ("x3", "K1", 3),
            ("y1", "K1", 30),
            ("y1", "K4", 0),
        ]
    )
    assert row_multiset(plans.stock_position(spark, example)) == row_multiset(
        [("K1", 15, 5), ("K2", 0, 0), ("K5", 8, 0), (None, 6, 0)]
    )


@pytest.mark.parametrize(
    ("run_time", "expected"),
    [
        (datetime(2024, 1, 15, 17, 59, 59), EXPECTED_REPORT),
        (NEXT_RUN_TIME, EXPECTED_NEXT_REPORT),
        (datetime(2024, 2, 1, 12), []),
    ],
    ids=["before the switch", "at the switch", "no orders"],
)
def test_run_time_determines_reporting_window(spark, example, run_time, expected):
    assert collect_tuples(
        plans.flash_report(spark, example, run_time)
    ) == with_run_time(expected, run_time)


@pytest.mark.parametrize(
    ("added", "first_rows"),
    [
        (
            {"allocation_a": [("x1", 1, "K1")]},
            [report_row(14, "XX", TEE_ITEM, "20.00", 2, 18)],
        ),
        (
            {"order_header_a": TABLES["order_header_a"][:1]},
            [report_row(14, "XX", TEE_ITEM, "20.00", 4, 16)],
        ),
        (
            {f"{kind}_b": TABLES[f"{kind}_a"][:1] for kind in schemas.FEED_TABLES},
            EXPECTED_REPORT[:1] * 2,
        ),
    ],
    ids=["allocation twice", "header twice", "order in both feeds"],
)
def test_source_rows_are_not_deduplicated(spark, tmp_path, added, first_rows):
    source = write_warehouse(tmp_path, tables_with_extra_rows(**added))
    assert collect_tuples(plans.flash_report(spark, source, RUN_TIME)) == with_run_time(
        first_rows + EXPECTED_REPORT[1:]
    )


def test_item_name_case_variants_get_separate_rows_with_same_rank(cluster, tmp_path):
    name_overrides = {("x2", 1): "tee", ("x2", 2): "TEE"}
    details = [
        (*row[:7], name_overrides.get(row[:2], row[7]), row[8])
        for row in TABLES["order_detail_a"]
    ]
    source = write_warehouse(tmp_path, {**TABLES, "order_detail_a": details})
    rows = collect_tuples(plans.sort_report(cluster, source, RUN_TIME))
    assert [row[0] for row in rows] == [1, 2, 3, 4, 4, 4, 7, 8, 9]
    assert row_multiset(row[1:-1] for row in rows[3:6]) == row_multiset(
        report_row(15, "XX", (*TEE_ITEM[:3], name), "10.00", quantity, 20 - quantity)
        for name, quantity in [("Tee", 3), ("tee", 2), ("TEE", 2)]
    )


def test_duplicates_in_every_table_are_counted_without_join_explosion(
    cluster, tmp_path
):
    # Joining these duplicates directly would produce 10^9 lines and as many booking rows.
    copies = 1000
    tables = {
        name: rows[:1] * copies
        for name, rows in TABLES.items()
        if not name.endswith("_b")
    }
    report = plans.flash_report(cluster, write_warehouse(tmp_path, tables), RUN_TIME)
    price = 10 * copies**3
    quantity = copies**6
    stock = 10 * copies**2
    assert collect_tuples(report) == with_run_time(
        [report_row(14, "XX", TEE_ITEM, str(price), quantity, stock - quantity)]
    )


def test_custom_rules_change_order_selection(spark, example):
    rules = Rules(
        active_statuses=("CANCELLED",), window_start_hour=0, window_switch_hour=0
    )
    warehouse = Warehouse.from_parquet(spark, example, rules=rules)
    report = plans.flash_report(spark, warehouse, RUN_TIME)
    assert collect_tuples(report) == with_run_time(
        [report_row(15, "XX", TEE_ITEM, "10.00", 0, 20)]
    )


def test_feeds_are_independent_and_row_order_does_not_matter(
    spark, cluster, awkward, tmp_path
):
    shuffled_tables = {
        name: random.Random(0).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables(1).items()
    }
    source = write_warehouse(tmp_path, shuffled_tables)
    warehouse_a, warehouse_b = (
        Warehouse.from_parquet(spark, source, [feed]) for feed in "ab"
    )
    combined_rows = row_multiset(plans.flash_report(cluster, awkward, RUN_TIME))
    rows_a, rows_b = (
        row_multiset(plans.flash_report(spark, warehouse, RUN_TIME))
        for warehouse in (warehouse_a, warehouse_b)
    )
    assert combined_rows == rows_a + rows_b
    assert len({row[0] for row in combined_rows}) == 2


def test_plan_pushes_down_filters_and_avoids_slow_operators(cluster, sample):
    plan = get_physical_plan(plans.flash_report(cluster, sample, RUN_TIME))
    assert not any(
        operator in plan for operator in ("Python", "CartesianProduct", "NestedLoop")
    )
    assert "GreaterThanOrEqual(order_confirmed_datetime,2024-01-14T17:00)" in plan
    assert "EqualTo(novelty_item_flag,N)" in plan
    assert "IsNull(order_cancel_status)" in plan
