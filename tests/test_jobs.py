"""Tests for batch jobs writing to a target that already contains data."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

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
    count_runtime_filters,
    get_shuffle_partitionings,
    write_warehouse,
)
from tillboard import Warehouse, flash_report, jobs, plans, published_report
from tillboard.jobs.dated import PARTITIONED_TABLES
from tillboard.jobs.headers import current_headers, header_table
from tillboard.jobs.quarantine import read_clean_and_quarantined
from tillboard.jobs.refresh import report_table
from tillboard.sinks.folders import VersionFolders

COPIED_AT = datetime(2024, 1, 16, 18)
SUNDAY = date(2024, 1, 14)
MONDAY = date(2024, 1, 15)


def test_refresh_overwrites_previous_report(spark, example, tmp_path):
    assert row_multiset(
        jobs.refresh_report(spark, example, tmp_path, RUN_TIME)
    ) == row_multiset(with_run_time(EXPECTED_REPORT))
    jobs.refresh_report(spark, example, tmp_path, NEXT_RUN_TIME, table_name="flash")
    assert row_multiset(spark.table("flash")) == row_multiset(
        with_run_time(EXPECTED_NEXT_REPORT, NEXT_RUN_TIME)
    )


def assert_history_is_filtered(plan):
    """Assert runtime filters on both feeds' lines and allocations, and on both booking tables."""
    filter_counts = count_runtime_filters([plan])
    assert filter_counts["order_no"] >= 5 and filter_counts["booking_header_id"] >= 1


def test_refresh_filters_history_before_shuffle(cluster, example, stored_plans):
    assert row_multiset(
        jobs.refresh_report(cluster, example, run_time=RUN_TIME)
    ) == row_multiset(with_run_time(EXPECTED_REPORT))
    assert_history_is_filtered(stored_plans[-1])


def test_refresh_shuffles_lines_allocations_and_stock_once(
    cluster, example, stored_plans, monkeypatch
):
    monkeypatch.setattr("tillboard.session.ROWS_PER_TASK", 16)
    assert row_multiset(
        jobs.refresh_report(cluster, example, run_time=RUN_TIME)
    ) == row_multiset(with_run_time(EXPECTED_REPORT))
    assert len(get_shuffle_partitionings(stored_plans, "stock_id", "quantity")) == 1
    # One shuffle for each of the two feeds.
    assert len(get_shuffle_partitionings(stored_plans, "order_no", "item_name")) == 2
    assert (
        len(get_shuffle_partitionings(stored_plans, "order_detail_no", "l3_item_code"))
        == 2
    )


@pytest.mark.parametrize(("lines", "tasks"), [(250, 10), (750, 30)])
def test_refresh_scales_task_count_and_balances_unallocated_lines(
    spark, tmp_path, monkeypatch, lines, tasks
):
    monkeypatch.setattr("tillboard.session.ROWS_PER_TASK", 100)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    *line_fields, _, price = TABLES["order_detail_a"][0]
    tables = {
        "order_header_a": TABLES["order_header_a"][:1],
        "order_detail_a": [(*line_fields, f"name {i}", price) for i in range(lines)],
        **{name: TABLES[name] for name in ("stock_header", "stock_detail")},
    }
    report = jobs.refresh_report(
        spark, write_warehouse(tmp_path, tables), run_time=RUN_TIME
    )
    rows_per_file = row_multiset(report.select(F.input_file_name()))
    assert rows_per_file.total() == lines
    assert len(rows_per_file) == tasks and max(rows_per_file.values()) < 50


def test_refresh_reads_current_time_once(spark, example, monkeypatch):
    timestamps = iter([NEXT_RUN_TIME])
    monkeypatch.setattr("tillboard.jobs.refresh.utc_now", lambda: next(timestamps))
    assert row_multiset(jobs.refresh_report(spark, example)) == row_multiset(
        with_run_time(EXPECTED_NEXT_REPORT, NEXT_RUN_TIME)
    )


def test_refresh_can_be_retried_after_publish_failure(
    spark, example, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise OSError("made to fail")

    jobs.refresh_report(spark, example, tmp_path, RUN_TIME)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(VersionFolders, "publish", fail_publish)
        jobs.refresh_report(spark, example, tmp_path, NEXT_RUN_TIME)
    assert row_multiset(published_report(spark, tmp_path)) == row_multiset(
        with_run_time(EXPECTED_REPORT)
    )
    retried_report = jobs.refresh_report(spark, example, tmp_path, NEXT_RUN_TIME)
    assert row_multiset(retried_report) == row_multiset(
        with_run_time(EXPECTED_NEXT_REPORT, NEXT_RUN_TIME)
    )


def test_failed_refresh_restores_session_conf_and_retry_filters_history(
    cluster, example, tmp_path, stored_plans, monkeypatch
):
    def fail_publish(*_):
        raise OSError("made to fail")

    original_conf = cluster.conf.getAll
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(VersionFolders, "publish", fail_publish)
        jobs.refresh_report(cluster, example, tmp_path, RUN_TIME)
    assert cluster.conf.getAll == original_conf
    assert row_multiset(
        jobs.refresh_report(cluster, example, tmp_path, RUN_TIME)
    ) == row_multiset(with_run_time(EXPECTED_REPORT))
    assert_history_is_filtered(stored_plans[-1])


def test_report_merge_filters_history_before_shuffle(
    cluster, example, tmp_path, stored_plans
):
    history = jobs.merge_report_run(cluster, example, tmp_path, RUN_TIME)
    assert row_multiset(history.drop("window_date")) == row_multiset(
        with_run_time(EXPECTED_REPORT)
    )
    assert_history_is_filtered(stored_plans[-1])


def test_report_merge_keeps_latest_run_per_window(spark, example, empty, tmp_path):
    later_run_time = datetime(2024, 1, 15, 17, 30)
    for run_time in (RUN_TIME, NEXT_RUN_TIME, later_run_time, later_run_time):
        history = jobs.merge_report_run(spark, example, tmp_path, run_time)
    monday_rows = [
        (MONDAY, *row) for row in with_run_time(EXPECTED_NEXT_REPORT, NEXT_RUN_TIME)
    ]
    assert row_multiset(history) == row_multiset(
        [(SUNDAY, *row) for row in with_run_time(EXPECTED_REPORT, later_run_time)]
        + monday_rows
    )
    assert row_multiset(
        jobs.merge_report_run(spark, empty, tmp_path, later_run_time)
    ) == row_multiset(monday_rows)


@pytest.mark.parametrize(
    "job", [jobs.report_backfill, jobs.business_day_close, jobs.approx_distinct_rollup]
)
def test_reprocessing_one_day_matches_full_recompute(spark, example, tmp_path, job):
    corrected = tables_with_extra_rows(order_detail_a=TABLES["order_detail_a"][:1])
    corrected = write_warehouse(tmp_path / "corrected", corrected)
    before = row_multiset(job(spark, example, tmp_path / "target"))
    after = row_multiset(job(spark, corrected, tmp_path / "target", days=[SUNDAY]))
    assert before != after == row_multiset(job(spark, corrected))


@pytest.mark.parametrize(
    "job", [jobs.report_backfill, jobs.business_day_close, jobs.approx_distinct_rollup]
)
def test_full_rerun_matches_fresh_run(spark, example, empty, tmp_path, job):
    # Cancel the only order on one business date and the only order in one reporting window.
    headers = [
        (order_no, "CANCELLED" if order_no in ("x1", "x7") else status, *rest)
        for order_no, status, *rest in TABLES["order_header_a"]
    ]
    cancelled_source = write_warehouse(
        tmp_path / "cancelled", {**TABLES, "order_header_a": headers}
    )
    before = row_multiset(job(spark, example, tmp_path / "target"))
    assert (
        before
        != row_multiset(job(spark, cancelled_source, tmp_path / "target"))
        == row_multiset(job(spark, cancelled_source))
    )
    assert not row_multiset(job(spark, empty, tmp_path / "target"))


def test_active_orders_prunes_stored_headers_to_two_partitions(
    spark, awkward, tmp_path
):
    warehouse = Warehouse.open(spark, awkward)
    jobs.order_history_load(spark, warehouse, tmp_path)
    jobs.order_history_load(spark, warehouse, tmp_path)
    stored_headers = current_headers(header_table(spark, tmp_path))
    assert row_multiset(stored_headers.drop("order_date")) == row_multiset(
        warehouse.headers
    )

    orders = plans.active_orders(
        spark, warehouse.replacing(order_header=stored_headers), RUN_TIME
    )
    assert row_multiset(orders) == row_multiset(
        plans.active_orders(spark, warehouse, RUN_TIME)
    )
    assert re.search(
        r"PartitionFilters: .*>= 2024-01-14\).*<= 2024-01-15\)",
        get_physical_plan(orders),
    )


def test_backfill_shuffles_lines_by_order_once(
    cluster, example, stored_plans, monkeypatch
):
    monkeypatch.setattr("tillboard.session.ROWS_PER_TASK", 16)
    history = jobs.report_backfill(cluster, example)
    assert row_multiset(
        history.filter(F.col("window_date") == SUNDAY).drop("window_date")
    ) == row_multiset(EXPECTED_REPORT)
    assert len(get_shuffle_partitionings(stored_plans, "order_no", "item_name")) == 1


def test_business_day_close_scales_partitions_with_line_count(
    cluster, tmp_path, stored_plans, monkeypatch
):
    monkeypatch.setattr("tillboard.session.ROWS_PER_TASK", 10)
    header = TABLES["order_header_a"][:1]
    line = TABLES["order_detail_a"][:1]
    source = write_warehouse(
        tmp_path, {"order_header_a": header, "order_detail_a": line * 1000}
    )
    assert row_multiset(
        jobs.business_day_close(cluster, source).select("orders", "lines")
    ) == {(1, 1000): 1}
    shuffles = get_shuffle_partitionings(stored_plans, "order_no")
    assert len(shuffles) == 3 and all(
        ", 100)" in partitioning for partitioning in shuffles
    )
    assert (
        len(get_shuffle_partitionings(stored_plans, "order_no", "g_department_code"))
        == 1
    )


def test_dated_report_prunes_each_partitioned_table_to_one_day(
    spark, awkward, tmp_path
):
    jobs.dated_source_load(spark, awkward, tmp_path)
    for run_time in (NEXT_RUN_TIME, RUN_TIME):
        report = jobs.dated_report(spark, awkward, tmp_path, run_time)
        plan = get_physical_plan(report)
        assert row_multiset(report) == row_multiset(
            flash_report(spark, awkward, run_time)
        )
    pruned_tables = re.findall(
        r"/(\w+)\]\nPartitionFilters: .*window_date#\d+ = 2024-01-14\)", plan
    )
    assert set(pruned_tables) == set(PARTITIONED_TABLES) and len(
        pruned_tables
    ) == plan.count("/version=")


def test_dated_load_shuffles_lines_at_most_twice(cluster, example, stored_plans):
    tables_before = cluster.catalog.listTables()
    totals = jobs.dated_source_load(cluster, example)
    assert (
        1
        <= len(
            get_shuffle_partitionings(
                [*stored_plans, get_physical_plan(totals)], "item_name"
            )
        )
        <= 2
    )
    assert cluster.catalog.listTables() == tables_before


def test_dated_load_totals_are_independent_of_bucket_count(spark, example, monkeypatch):
    expected = row_multiset(jobs.dated_source_load(spark, example))
    monkeypatch.setattr("tillboard.session.ROWS_PER_TASK", 16)
    assert row_multiset(jobs.dated_source_load(spark, example)) == expected


def test_dated_load_reflects_changed_dates_and_deleted_orders(spark, example, tmp_path):
    first_header, _, *other_headers = TABLES["order_header_a"]
    moved_headers = [
        (*first_header[:2], f"2024-01-{day} 20:00:00", *first_header[3:])
        for day in (10, 15)
    ]
    changed_source = write_warehouse(
        tmp_path / "changed",
        {**TABLES, "order_header_a": moved_headers + other_headers},
    )
    with pytest.raises(FileNotFoundError, match="no sources"):
        jobs.dated_report(spark, example, tmp_path / "dated")
    before = row_multiset(jobs.dated_source_load(spark, example, tmp_path / "dated"))
    after = row_multiset(
        jobs.dated_source_load(spark, changed_source, tmp_path / "dated")
    )
    assert (
        before != after == row_multiset(jobs.dated_source_load(spark, changed_source))
    )
    assert (date(2024, 1, 10), 1, 1, 1, 1, 1, 10, 1) in after


def test_header_merge_is_idempotent(spark, awkward, tmp_path):
    first_result = row_multiset(jobs.order_header_merge(spark, awkward, tmp_path))
    assert (
        row_multiset(jobs.order_header_merge(spark, awkward, tmp_path)) == first_result
    )


def test_header_merge_handles_out_of_order_change_batches(spark, awkward, tmp_path):
    warehouse = Warehouse.open(spark, awkward)
    change_id = F.col("change_id")
    for batch_filter in (
        change_id > 4000,
        change_id < 2000,
        change_id.between(1000, 4500),
    ):
        batch_source = warehouse.replacing(
            order_change=warehouse.changes.filter(batch_filter)
        )
        merged = jobs.order_header_merge(spark, batch_source, tmp_path)
    assert row_multiset(merged) == row_multiset(
        jobs.order_header_merge(spark, warehouse)
    )


def test_union_of_clean_and_quarantined_lines_matches_input(
    spark, awkward, example, tmp_path
):
    jobs.order_line_quarantine(spark, example, tmp_path)
    jobs.order_line_quarantine(spark, awkward, tmp_path)
    clean_rows, quarantined_rows = (
        row_multiset(df.drop("reason"))
        for df in read_clean_and_quarantined(spark, tmp_path)
    )
    assert clean_rows and quarantined_rows
    assert clean_rows + quarantined_rows == row_multiset(
        Warehouse.open(spark, awkward).details
    )


def test_correction_applies_new_changes_and_is_idempotent(spark, awkward, tmp_path):
    warehouse = Warehouse.open(spark, awkward)
    jobs.refresh_report(spark, warehouse, tmp_path, RUN_TIME)
    early_changes = warehouse.changes.filter(
        F.col("loaded_datetime").cast("date") <= SUNDAY
    )
    merged_warehouse = warehouse.replacing(
        order_header=jobs.order_header_merge(spark, warehouse)
    )
    expected = row_multiset(flash_report(spark, merged_warehouse, RUN_TIME))

    def apply_corrections(source):
        return row_multiset(
            jobs.correct_report(spark, source, tmp_path, datetime(2024, 1, 1), RUN_TIME)
        )

    assert (
        apply_corrections(warehouse.replacing(order_change=early_changes)) != expected
    )
    assert apply_corrections(warehouse) == expected
    assert apply_corrections(warehouse) == expected


def test_correction_recomputes_only_affected_rows(spark, tmp_path):
    def make_change(change_id, operation, loaded_at, order_no, *header_fields):
        return (
            change_id,
            "a",
            operation,
            loaded_at,
            loaded_at,
            order_no,
            *(header_fields or [None] * 4),
        )

    at_cutoff = "2024-01-16 18:00:00"
    after_cutoff = "2024-01-16 18:00:01"
    change_log = [
        make_change(1, "D", after_cutoff, "x3"),
        make_change(2, "D", at_cutoff, "x1"),
        make_change(
            3,
            "U",
            after_cutoff,
            "x6",
            "SHIPMENT_ORDERED",
            "2024-01-15 02:00:00",
            "jp",
            "xx",
        ),
    ]
    source = write_warehouse(
        tmp_path / "source", tables_with_extra_rows(order_change=change_log)
    )
    jobs.refresh_report(spark, source, tmp_path / "report", RUN_TIME)

    # Use a different run time in the same window to identify the rewritten rows.
    later_run_time = datetime(2024, 1, 15, 13)
    corrected = jobs.correct_report(
        spark, source, tmp_path / "report", COPIED_AT, later_run_time
    )
    recomputed_rows = [report_row(15, "XX", TEE_ITEM, "20.01", 4, 16)]
    assert row_multiset(corrected) == row_multiset(
        with_run_time(EXPECTED_REPORT[:2] + EXPECTED_REPORT[5:])
        + with_run_time(recomputed_rows, later_run_time)
    )

    # The deleted order had three report keys, one of which still has lines from other orders.
    table = report_table(spark, tmp_path / "report")
    assert table.snapshot.versions.next_number() == 1
    assert row_multiset(table.changes.read().select("deleted")) == {
        (True,): 3,
        (False,): 1,
    }

    jobs.correct_report(
        spark, source, tmp_path / "report", COPIED_AT, later_run_time, "corrected"
    )
    assert row_multiset(spark.table("corrected")) == row_multiset(corrected)
    refreshed = jobs.refresh_report(spark, source, tmp_path / "report", RUN_TIME)
    assert row_multiset(refreshed) == row_multiset(with_run_time(EXPECTED_REPORT))


def test_correction_requires_published_report_for_same_window(spark, example, tmp_path):
    with pytest.raises(FileNotFoundError, match="no report"):
        jobs.correct_report(spark, example, tmp_path, COPIED_AT, RUN_TIME)
    jobs.refresh_report(spark, example, tmp_path, RUN_TIME)
    with pytest.raises(ValueError, match="not of the same window"):
        jobs.correct_report(spark, example, tmp_path, COPIED_AT, NEXT_RUN_TIME)


def test_export_overwrites_previous_files_and_preserves_microseconds(
    spark, example, tmp_path
):
    jobs.report_export_files(spark, example, tmp_path, RUN_TIME)
    run_time = NEXT_RUN_TIME.replace(microsecond=123456)
    exported = jobs.report_export_files(spark, example, tmp_path, run_time)
    assert row_multiset(exported) == row_multiset(
        with_run_time(EXPECTED_NEXT_REPORT, run_time)
    )
