"""Column expressions for the reporting calendar.

Timestamps are ``timestamp_ntz`` values in UTC. All helpers use arithmetic or explicit time zones,
because ``date_format``, ``date_trunc`` and ``F.lit(datetime)`` use the session time zone and
would shift a timestamp that falls in its daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillboard.rules import DEFAULT_RULES, ReportingWindow, Rules, as_utc


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal."""
    return F.lit(as_utc(dt).isoformat(" ")).cast("timestamp_ntz")


def hours_interval(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def at_hour(day: Column, hour: Column | int) -> Column:
    """Return the timestamp at ``hour`` on ``day``, which may be a date or a timestamp."""
    return day.cast("date").cast("timestamp_ntz") + hours_interval(hour)


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(ts, F.hour(ts))


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def format_timestamp(ts: Column) -> Column:
    """A time as sortable text such as ``2024-01-15 02:00:00``, fractions of a second cut off."""
    return F.substring_index(ts.cast("string"), ".", 1)


def to_local_time(
    ts: Column, rules: Rules = DEFAULT_RULES, zone: Column | None = None
) -> Column:
    """Convert a UTC timestamp to local time in ``zone`` (default: the trading time zone)."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(rules.time_zone) if zone is None else zone, ts
    )


def business_date(
    ts: Column, rules: Rules = DEFAULT_RULES, zone: Column | None = None
) -> Column:
    """Return the business date. Local times before ``day_start_hour`` map to the previous day."""
    return (to_local_time(ts, rules, zone) - hours_interval(rules.day_start_hour)).cast(
        "date"
    )


def trading_hour(ts: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the whole wall-clock hours since the start of the trading day (0 to 23)."""
    return F.hour(to_local_time(ts, rules) - hours_interval(rules.day_start_hour))


def is_in_window(ts: Column, window: ReportingWindow) -> Column:
    """Check whether a timestamp is within a reporting window, inclusive of both bounds."""
    return ts.between(timestamp_literal(window.start), timestamp_literal(window.end))


def window_date(ts: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return a timestamp's reporting window date, or null in the one-second gap between windows."""
    start_date = (ts - hours_interval(rules.window_start_hour)).cast("date")
    end_offset = timedelta(days=1, hours=rules.window_start_hour, seconds=-1)
    return F.when(
        ts <= start_date.cast("timestamp_ntz") + F.lit(end_offset), start_date
    )


def first_run_time(day: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the earliest run time that reports on the given window date."""
    return at_hour(day, rules.window_switch_hour)
