"""Sales, stock and basket analytics that use the same business definitions as the flash report."""

from tillboard.analytics.baskets import basket_pairs, frequent_style_sets
from tillboard.analytics.demand import (
    approx_heavy_skus,
    booking_fill_sequence,
    booking_mix,
    sku_net_stock,
    stock_cover_days,
)
from tillboard.analytics.fulfilment import status_dwell_times
from tillboard.analytics.identity import item_identity_groups
from tillboard.analytics.prices import approx_price_quantiles, price_spells
from tillboard.analytics.regions import local_day_sales
from tillboard.analytics.sales import (
    order_value_distribution,
    size_curve,
    sku_abc_classes,
    top_items,
)
from tillboard.analytics.stock import (
    broken_size_runs,
    stock_ageing,
    stock_bucket_totals,
    stock_share_by_region,
    stock_valuation,
)
from tillboard.analytics.summaries import report_rollup, report_week_over_week
from tillboard.analytics.trends import (
    daily_sales_anomalies,
    day_end_projection,
    hourly_sales_pace,
    style_moving_sales,
)

__all__ = [
    "approx_heavy_skus",
    "approx_price_quantiles",
    "basket_pairs",
    "booking_fill_sequence",
    "booking_mix",
    "broken_size_runs",
    "daily_sales_anomalies",
    "day_end_projection",
    "frequent_style_sets",
    "hourly_sales_pace",
    "item_identity_groups",
    "local_day_sales",
    "order_value_distribution",
    "price_spells",
    "report_rollup",
    "report_week_over_week",
    "size_curve",
    "sku_abc_classes",
    "sku_net_stock",
    "status_dwell_times",
    "stock_ageing",
    "stock_bucket_totals",
    "stock_cover_days",
    "stock_share_by_region",
    "stock_valuation",
    "style_moving_sales",
    "top_items",
]
