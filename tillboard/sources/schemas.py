"""Schemas for the source tables and the report.

The sources have no constraints: all columns are nullable, and keys and rows may be duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# Readable aliases for source columns with unclear names.
STYLE = "l1_item_code"
SKU = "l3_item_code"
DEPARTMENT = "g_department_code"
ORDER_TIME = "order_confirmed_datetime"
LINE_PRICE = "applied_detail_retail_price_tax_excluded"

# Optional partition column for header tables: the UTC date of the order timestamp.
ORDER_DATE = "order_date"
# Optional partition column for order and booking tables: a window containing the row's order.
WINDOW_DATE = "window_date"

ORDER_KEY = ["feed", "order_no"]
LINE_KEY = [*ORDER_KEY, "order_detail_no"]

ORDER_HEADER: Schema = {
    "order_no": "string",
    "order_status": "string",
    ORDER_TIME: "timestamp_ntz",
    "region_code": "string",
    "brand_code": "string",
}

# Per-feed tables, named ``<kind>_<feed>``.
FEED_TABLES: Mapping[str, Schema] = {
    "order_header": ORDER_HEADER,
    "order_detail": {
        "order_no": "string",
        "order_detail_no": "bigint",
        DEPARTMENT: "string",
        STYLE: "string",
        "display_color_code": "string",
        "display_size_code": "string",
        "display_pattern_length_code": "string",
        "item_name": "string",
        LINE_PRICE: "decimal(18,4)",
    },
    "allocation": {"order_no": "string", "order_detail_no": "bigint", SKU: "string"},
}

# Tables shared by all feeds.
SHARED_TABLES: Mapping[str, Schema] = {
    "booking_header": {
        "booking_header_id": "bigint",
        "order_no": "string",
        "order_cancel_status": "string",
    },
    "booking_detail": {
        "booking_header_id": "bigint",
        SKU: "string",
        "stock_type": "string",
        "booking_quantity": "bigint",
        "novelty_item_flag": "string",
    },
    "stock_header": {"stock_id": "bigint", SKU: "string", "stock_type": "string"},
    "stock_detail": {
        "stock_id": "bigint",
        "stock_status": "string",
        "quantity": "bigint",
    },
}

# Change data capture (CDC) log for the header tables: each row is the after-image of one change.
ORDER_CHANGE: Schema = {
    "change_id": "bigint",
    "feed": "string",
    "change_type": "string",
    "changed_datetime": "timestamp_ntz",
    "loaded_datetime": "timestamp_ntz",
    **ORDER_HEADER,
}

# Physical stock ledger: inbound quantities are positive, outbound quantities are negative.
STOCK_MOVEMENT: Schema = {
    "movement_id": "bigint",
    "moved_datetime": "timestamp_ntz",
    SKU: "string",
    "movement_type": "string",
    "quantity": "bigint",
}

REPORT_INPUTS: Mapping[str, Schema] = {**FEED_TABLES, **SHARED_TABLES}
SCHEMAS: Mapping[str, Schema] = {
    **REPORT_INPUTS,
    "order_change": ORDER_CHANGE,
    "stock_movement": STOCK_MOVEMENT,
}

MARKET_KEYS = ["business_date", "region_code", "brand_code"]
ITEM_KEYS = [DEPARTMENT, "item_code", SKU, "item_name"]
REPORT_KEYS = [*MARKET_KEYS, *ITEM_KEYS]

UNSTAMPED_REPORT: Schema = {
    "business_date": "date",
    "region_code": "string",
    "brand_code": "string",
    DEPARTMENT: "string",
    "item_code": "string",
    SKU: "string",
    "item_name": "string",
    "item_price": "decimal(27,2)",
    "item_quantity": "bigint",
    "stock_quantity": "bigint",
}
REPORT: Schema = {**UNSTAMPED_REPORT, "updated_datetime": "timestamp_ntz"}


class SchemaError(ValueError):
    """Raised when a table does not match its expected schema."""


def get_table_name(kind: str, feed: str) -> str:
    """Return the physical table name for a table kind and feed."""
    return f"{kind}_{feed}" if kind in FEED_TABLES else kind


def get_join_key(df: DataFrame, *key_columns: str) -> list[str]:
    """Return the join key, including ``WINDOW_DATE`` if present, as rows then repeat per window."""
    return (
        [*key_columns, WINDOW_DATE] if WINDOW_DATE in df.columns else list(key_columns)
    )


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def find_schema_errors(
    table_name: str, df: DataFrame, expected_schema: Schema
) -> list[str]:
    """Return one message per missing column or type mismatch. Extra columns are allowed."""
    actual_schema = dict(df.dtypes)
    return [
        f"{table_name}.{name} should be {data_type} but is {actual_schema.get(name, 'missing')}"
        for name, data_type in expected_schema.items()
        if actual_schema.get(name) != data_type
    ]


def validate_schema(
    table_name: str, df: DataFrame, expected_schema: Schema
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` on a missing column or type mismatch."""
    errors = find_schema_errors(table_name, df, expected_schema)
    if errors:
        raise SchemaError("; ".join(errors))
    return df
