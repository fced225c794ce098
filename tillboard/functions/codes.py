"""Column expressions that interpret the source tables' status, type and flag codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillboard.rules import DEFAULT_RULES, Rules

ITEM_CODE_PARTS = (
    "l1_item_code",
    "display_color_code",
    "display_size_code",
    "display_pattern_length_code",
)


def item_code() -> Column:
    """Concatenate style, colour, size and pattern length with hyphens (null if any is null)."""
    style, *other_parts = ITEM_CODE_PARTS
    return F.concat(style, *(F.concat(F.lit("-"), part) for part in other_parts))


def is_active(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether an order header's status counts as a sale."""
    return F.col("order_status").isin(*rules.active_statuses)


def is_not_cancelled() -> Column:
    """Check whether a booking's cancel status is null. Even an empty string means cancelled."""
    return F.col("order_cancel_status").isNull()


def is_not_gift(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a booking line is explicitly flagged as a regular (non-gift) item."""
    return F.col("novelty_item_flag") == rules.regular_flag


def is_active_booking(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a booking row is neither cancelled nor a gift."""
    return is_not_cancelled() & is_not_gift(rules)


def is_counted_stock_type(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a booking line's stock type counts towards the booked quantity."""
    return F.col("stock_type").isin(*rules.counted_types)


def is_on_hand_stock(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether stock is on hand and either available or on layaway."""
    is_confirmed = F.col("stock_type") == rules.confirmed_type
    return is_confirmed & F.col("stock_status").isin(*rules.real_statuses)


def is_backordered_stock(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether stock is on backorder and available for sale."""
    is_backorder_type = F.col("stock_type").isin(*rules.backorder_types)
    return is_backorder_type & (F.col("stock_status") == rules.available_status)
