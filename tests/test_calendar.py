from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_tuples
from tillboard.functions import calendar
from tillboard.rules import DEFAULT_RULES, Rules

# Each case is (timestamp, reporting window date for a run at that time, business date).
BOUNDARIES = [
    ("2024-01-15 00:00:00", "2024-01-14", "2024-01-15"),
    ("2024-01-15 14:59:59", "2024-01-14", "2024-01-15"),
    ("2024-01-15 15:00:00", "2024-01-14", "2024-01-15"),
    ("2024-01-15 17:00:00", "2024-01-14", "2024-01-15"),
    ("2024-01-15 17:59:59.500", "2024-01-14", "2024-01-15"),
    ("2024-01-15 18:00:00", "2024-01-15", "2024-01-16"),
    ("2024-02-28 18:00:00", "2024-02-28", "2024-02-29"),
    ("2024-03-01 00:00:00", "2024-02-29", "2024-03-01"),
    ("2024-12-31 23:59:59", "2024-12-31", "2025-01-01"),
]


def evaluate(spark, *columns):
    return collect_tuples(spark.range(1).select(*columns))[0]


@pytest.mark.parametrize(("moment", "window_date", "business_date"), BOUNDARIES)
def test_windows_and_business_dates_near_cutoffs(
    spark, moment, window_date, business_date
):
    moment = datetime.fromisoformat(moment)
    business_date = date.fromisoformat(business_date)
    window = DEFAULT_RULES.window_for(moment)
    assert window.start == datetime.fromisoformat(f"{window_date} 17:00:00")
    assert window.end - window.start == timedelta(hours=23, minutes=59, seconds=59)
    assert DEFAULT_RULES.business_date_at(moment) == business_date
    order_time = calendar.timestamp_literal(moment)
    assert evaluate(spark, calendar.business_date(order_time)) == (business_date,)


@given(st.datetimes(datetime(2000, 1, 1), datetime(2100, 1, 1)))
def test_reporting_window_starts_1_to_25_hours_before_run_time(run_time):
    elapsed = run_time - DEFAULT_RULES.window_for(run_time).start
    assert timedelta(hours=1) <= elapsed < timedelta(hours=25)


def test_calendar_functions_are_unaffected_by_session_time_zone_dst_gap(spark):
    day = date(2024, 3, 10)
    timestamp_col = calendar.at_hour(F.lit(day), 0) + F.make_dt_interval(
        secs=F.col("id") / 2
    )
    df = spark.range(2 * 86400).select(
        timestamp_col,
        calendar.business_date(timestamp_col),
        calendar.trading_hour(timestamp_col),
        calendar.window_date(timestamp_col),
        calendar.hour_start(timestamp_col),
        calendar.format_timestamp(timestamp_col),
    )
    for (
        timestamp,
        business_date,
        trading_hour,
        window_date,
        hour_start,
        formatted,
    ) in collect_tuples(df):
        jst_time = timestamp + timedelta(hours=9)
        assert business_date == jst_time.date() - timedelta(days=jst_time.hour < 3)
        assert trading_hour == (jst_time.hour - 3) % 24
        in_window_gap = timestamp == datetime(2024, 3, 10, 16, 59, 59, 500000)
        assert window_date == (
            None if in_window_gap else day - timedelta(days=timestamp.hour < 17)
        )
        assert hour_start == timestamp.replace(minute=0, second=0, microsecond=0)
        assert formatted == timestamp.isoformat(" ", "seconds")


def test_timezone_aware_run_time_is_converted_to_utc(spark):
    jst_time = datetime(2024, 1, 16, 2, 59, tzinfo=timezone(timedelta(hours=9)))
    assert DEFAULT_RULES.window_for(jst_time).date == date(2024, 1, 14)
    assert evaluate(spark, calendar.timestamp_literal(jst_time)) == (
        datetime(2024, 1, 15, 17, 59),
    )


def test_rules_reject_rollover_before_window_start():
    with pytest.raises(ValueError, match="window_start_hour"):
        Rules(window_start_hour=19)


@pytest.mark.parametrize(
    ("zone", "day_starts"),
    [
        ("America/New_York", "2024-03-09 08:00"),
        ("America/New_York", "2024-03-10 07:00"),
        ("America/St_Johns", "2024-01-15 06:30"),
        ("Europe/Berlin", "2024-10-27 02:00"),
    ],
)
def test_business_day_start_follows_configured_time_zone(spark, zone, day_starts):
    rules = Rules(time_zone=zone)
    start = datetime.fromisoformat(day_starts)
    for offset in (0, 1):
        timestamp = start - timedelta(microseconds=offset)
        expected_date = start.date() - timedelta(days=offset)
        assert rules.business_date_at(timestamp) == expected_date
        timestamp_col = calendar.timestamp_literal(timestamp)
        assert evaluate(spark, calendar.business_date(timestamp_col, rules)) == (
            expected_date,
        )
