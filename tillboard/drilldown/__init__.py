"""Views of the report's intermediate steps, for tracing a metric back to its source rows."""

from tillboard.drilldown.quantities import (
    counted_booking_units,
    line_quantities,
    live_booking_rows,
    regular_booking_lines,
    sku_booked_quantity,
    sku_booking_totals,
    standing_bookings,
    window_booking_rows,
)
from tillboard.drilldown.sales import (
    active_headers,
    all_feed_sales,
    header_lines,
    item_code_parts,
    item_line_counts,
    line_allocations,
    line_item_codes,
    line_prices,
    market_spellings,
    order_amounts,
    order_price_sums,
    pooled_allocations,
    report_funnel,
    source_sizes,
)
from tillboard.drilldown.stock import (
    item_stock,
    remaining_stock,
    sellable_stock_rows,
    sku_stock_balance,
    stamped_stock_position,
    stock_buckets,
    stock_record_quantities,
    stock_states,
)
from tillboard.drilldown.times import (
    after_midnight_orders,
    comparison_times,
    order_business_dates,
    order_dates,
    order_day_cutoffs,
    order_local_times,
    order_time_texts,
    sub_second_orders,
    window_headers,
    window_positions,
)

__all__ = [
    "active_headers",
    "after_midnight_orders",
    "all_feed_sales",
    "comparison_times",
    "counted_booking_units",
    "header_lines",
    "item_code_parts",
    "item_line_counts",
    "item_stock",
    "line_allocations",
    "line_item_codes",
    "line_prices",
    "line_quantities",
    "live_booking_rows",
    "market_spellings",
    "order_amounts",
    "order_business_dates",
    "order_dates",
    "order_day_cutoffs",
    "order_local_times",
    "order_price_sums",
    "order_time_texts",
    "pooled_allocations",
    "regular_booking_lines",
    "remaining_stock",
    "report_funnel",
    "sellable_stock_rows",
    "sku_booked_quantity",
    "sku_booking_totals",
    "sku_stock_balance",
    "source_sizes",
    "stamped_stock_position",
    "standing_bookings",
    "stock_buckets",
    "stock_record_quantities",
    "stock_states",
    "sub_second_orders",
    "window_booking_rows",
    "window_headers",
    "window_positions",
]
