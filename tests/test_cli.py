from __future__ import annotations

import inspect
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.example import (
    EXPECTED_NEXT_REPORT,
    NEXT_RUN_TIME,
    EXPECTED_REPORT,
    TABLES,
    with_run_time,
)
from tests.support import TABLE_SCHEMAS, create_arrow_table, row_multiset
from tillboard import cli, published_report


@pytest.fixture
def run(spark, example):
    return lambda command, *options: cli.main(
        [command, "--source", example, *map(str, options)]
    )


def test_refresh_with_local_run_time(run, spark, tmp_path, capsys):
    run("refresh_report", "--target", tmp_path, "--run-time", "2024-01-15T21:00+09:00")
    assert "100-09-M-000" in capsys.readouterr().out
    assert row_multiset(published_report(spark, tmp_path)) == row_multiset(
        with_run_time(EXPECTED_REPORT)
    )


def test_run_time_defaults_to_now(run, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "utc_now", lambda: NEXT_RUN_TIME)
    run("flash_report", "--output", tmp_path / "out")
    assert row_multiset(pq.read_table(tmp_path / "out")) == row_multiset(
        with_run_time(EXPECTED_NEXT_REPORT, NEXT_RUN_TIME)
    )


def test_refresh_schedule_requires_run_times(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("refresh_schedule", "--target", tmp_path)
    assert "required: --run-times" in capsys.readouterr().err


def test_no_command_defaults_to_fixed_date():
    for command in {**cli.QUERIES, **cli.LIVE_TABLES}.values():
        for parameter in inspect.signature(command).parameters.values():
            assert not isinstance(parameter.default, date), command


def test_loads_rules_from_file(run, tmp_path):
    (tmp_path / "rules.json").write_text('{"active_statuses": ["SHIPMENT_CONFIRMED"]}')
    options = ["--rules", tmp_path / "rules.json", "--run-time", "2024-01-15 12:00"]
    run("flash_report", *options, "--output", tmp_path / "out")
    assert row_multiset(pq.read_table(tmp_path / "out")) == row_multiset(
        with_run_time(EXPECTED_REPORT[-2:])
    )


def test_reports_single_feed_from_stored_headers(run, tmp_path):
    options = [
        "--headers",
        tmp_path / "headers",
        "--feeds",
        "b",
        "--run-time",
        "2024-01-15 12:00",
    ]
    with pytest.raises(SystemExit, match="no order headers"):
        run("flash_report", *options)
    run("order_history_load", "--target", tmp_path / "headers")
    run("flash_report", *options, "--output", tmp_path / "out")
    assert row_multiset(pq.read_table(tmp_path / "out")) == row_multiset(
        with_run_time(EXPECTED_REPORT[-2:])
    )


def test_live_table_processes_existing_landing_files(run, tmp_path, capsys):
    (tmp_path / "stock_detail").mkdir()
    table = create_arrow_table(TABLE_SCHEMAS["stock_detail"], TABLES["stock_detail"])
    pq.write_table(table, tmp_path / "stock_detail" / "first.parquet")
    run("live_stock_position", "--landing", tmp_path, "--target", tmp_path / "live")
    assert "|K1|15|5|" in capsys.readouterr().out.replace(" ", "")


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {*cli.QUERIES, *cli.LIVE_TABLES} <= set(capsys.readouterr().out.split())
