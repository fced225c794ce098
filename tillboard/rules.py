"""Business rules for the report: qualifying codes and daily cut-off times."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class ReportingWindow:
    """The inclusive UTC range of order times covered by one run."""

    start: datetime
    end: datetime

    @property
    def date(self) -> date:
        """The UTC date on which the window starts."""
        return self.start.date()


@dataclass(frozen=True)
class Rules:
    """Code lists and cut-off hours. Code matching is case- and whitespace-sensitive."""

    # Order statuses that count as a sale.
    active_statuses: tuple[str, ...] = (
        "ORDER_ACCEPTANCE",
        "SHIPMENT_PENDING",
        "ORDER_CONFIRMATION",
        "SHIPMENT_ORDER_WAIT",
        "SHIPMENT_ORDERED",
        "SHIPMENT_CONFIRMED",
        "DELIVERY_COMPLETE",
    )
    # Status of a cancelled order.
    cancelled_status: str = "CANCELLED"
    # Stock types: on hand, in transit, and pre-order (not yet manufactured).
    confirmed_type: str = "CONFIRMED_STOCK"
    in_transit_type: str = "STOCK_IN_TRANSIT"
    pre_order_type: str = "PRE_ORDER_STOCK"
    # Stock statuses: available for sale, and reserved (layaway).
    available_status: str = "AVAILABLE_STOCK"
    layaway_status: str = "LAYAWAY_STOCK"
    # The novelty flag of a booking line that is not a free gift.
    regular_flag: str = "N"

    # UTC hours at which a window starts, and at which runs switch to reporting it.
    window_start_hour: int = 17
    window_switch_hour: int = 18
    # Business time zone, and the local hour at which the business day starts.
    time_zone: str = "Asia/Tokyo"
    day_start_hour: int = 3

    def __post_init__(self) -> None:
        if not 0 <= self.window_start_hour <= self.window_switch_hour < 24:
            raise ValueError("need 0 <= window_start_hour <= window_switch_hour < 24")

    @classmethod
    def from_json(cls, path: str) -> Rules:
        """Load rules from a JSON file whose fields override the defaults."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        statuses = tuple(overrides.pop("active_statuses", cls.active_statuses))
        return cls(active_statuses=statuses, **overrides)

    @property
    def backorder_types(self) -> tuple[str, ...]:
        """Stock types that can be sold but not yet shipped."""
        return (self.in_transit_type, self.pre_order_type)

    @property
    def counted_types(self) -> tuple[str, ...]:
        """Stock types whose bookings count towards the booked quantity."""
        return (self.confirmed_type, *self.backorder_types)

    @property
    def real_statuses(self) -> tuple[str, ...]:
        """Statuses in which confirmed stock counts towards ``real_stock_qty``."""
        return (self.available_status, self.layaway_status)

    def window_on(self, window_date: date) -> ReportingWindow:
        """Return the window starting on ``window_date``. It ends one second before the next."""
        start = datetime.combine(window_date, time(self.window_start_hour))
        return ReportingWindow(start, start + timedelta(days=1, seconds=-1))

    def window_for(self, run_time: datetime) -> ReportingWindow:
        """Return a run's reporting window. Runs before the switch hour use the previous day's."""
        return self.window_on(
            (as_utc(run_time) - timedelta(hours=self.window_switch_hour)).date()
        )

    def business_date_at(self, timestamp: datetime) -> date:
        """Return the business date for a timestamp."""
        local_time = (
            as_utc(timestamp)
            .replace(tzinfo=timezone.utc)
            .astimezone(ZoneInfo(self.time_zone))
        )
        return (local_time - timedelta(hours=self.day_start_hour)).date()


DEFAULT_RULES = Rules()


def as_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))
