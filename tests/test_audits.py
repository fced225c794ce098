"""Tests for shuffle partitioning in the full-history audits."""

from __future__ import annotations

from tests.example import TABLES
from tests.support import (
    row_multiset,
    get_physical_plan,
    get_shuffle_partitionings,
    write_warehouse,
)
from tillboard import audits


def test_unbooked_sales_reasons_scales_partitions_with_line_count(
    cluster, tmp_path, stored_plans, monkeypatch
):
    monkeypatch.setattr("tillboard.session.ROWS_PER_TASK", 10)
    header = TABLES["order_header_a"][:1]
    line = TABLES["order_detail_a"][:1]
    tables = {"order_header_a": header, "order_detail_a": line * 1000}
    source = write_warehouse(
        tmp_path, {**tables, "allocation_a": TABLES["allocation_a"][:1]}
    )
    reasons_df = audits.unbooked_sales_reasons(cluster, source)
    shuffles = get_shuffle_partitionings(
        [*stored_plans, get_physical_plan(reasons_df)], "order_detail_no"
    )
    assert len(shuffles) == 2 and all(
        ", 100)" in partitioning for partitioning in shuffles
    )
    assert row_multiset(reasons_df.select("reason", "lines")) == {
        ("no_booking", 1000): 1
    }
