"""Data quality and reconciliation audits for the source tables and the report."""

from tillboard.audits.arrivals import (
    feed_freshness,
    header_log_reconcile,
    hourly_run_replay,
    late_order_audit,
    replication_lag,
)
from tillboard.audits.figures import (
    booking_allocation_reconcile,
    fanout_audit,
    report_deduplicated,
    sales_bridge,
    unbooked_sales_reasons,
)
from tillboard.audits.items import item_name_variants, price_outlier_lines
from tillboard.audits.orders import (
    cross_feed_order_numbers,
    never_reported_orders,
    order_audit_sample,
    order_calendar,
)
from tillboard.audits.sources import (
    source_code_audit,
    source_key_audit,
    source_orphan_audit,
    source_profile,
)
from tillboard.audits.stock import stock_ledger_reconcile

__all__ = [
    "booking_allocation_reconcile",
    "cross_feed_order_numbers",
    "fanout_audit",
    "feed_freshness",
    "header_log_reconcile",
    "hourly_run_replay",
    "item_name_variants",
    "late_order_audit",
    "never_reported_orders",
    "order_audit_sample",
    "order_calendar",
    "price_outlier_lines",
    "replication_lag",
    "report_deduplicated",
    "sales_bridge",
    "source_code_audit",
    "source_key_audit",
    "source_orphan_audit",
    "source_profile",
    "stock_ledger_reconcile",
    "unbooked_sales_reasons",
]
