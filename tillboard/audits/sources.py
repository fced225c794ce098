"""Data quality audits of source table columns, unique keys, foreign keys and code values."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.measures import zero_if_null, total
from tillboard.operators.joins import any_null, semi_join, union_by_name, count_copies
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import SKU, get_table_name

# Expected unique key for each table type. The other two tables have no key.
EXPECTED_KEYS = {
    "order_header": ("order_no",),
    "order_detail": ("order_no", "order_detail_no"),
    "allocation": ("order_no", "order_detail_no"),
    "booking_header": ("booking_header_id",),
    "stock_header": ("stock_id",),
}

# Each entry is (referencing table type, referenced table type, join key).
EXPECTED_FOREIGN_KEYS = [
    ("order_header", "order_detail", ("order_no",)),
    ("order_detail", "order_header", ("order_no",)),
    ("order_detail", "allocation", ("order_no", "order_detail_no")),
    ("allocation", "order_detail", ("order_no", "order_detail_no")),
    ("order_header", "booking_header", ("order_no",)),
    ("allocation", "stock_header", (SKU,)),
    ("booking_header", "booking_detail", ("booking_header_id",)),
    ("booking_detail", "booking_header", ("booking_header_id",)),
    ("stock_header", "stock_detail", ("stock_id",)),
    ("stock_detail", "stock_header", ("stock_id",)),
]


def source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the source table schemas, then profile every column.

    Raises ``SchemaError`` with the table and column name if a column is missing or has the wrong
    type. Distinct counts are exact. Empty counts and lengths apply to string columns only.
    """
    warehouse = Warehouse.open(spark, source)
    warehouse.check_schemas()
    column_metadata, unpivoted = _unpivot_tables(spark, warehouse.report_inputs())
    value, frequency = F.col("value"), F.col("copies")
    column_stats = (
        count_copies(unpivoted, "column_id", "value")
        .groupBy("column_id")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(value == "", frequency)).alias("empty_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    count_columns = ["row_count", "null_count", "distinct_count", "empty_count"]
    return column_metadata.join(column_stats, "column_id", "left").select(
        "table_name",
        "column_name",
        *(zero_if_null(name).alias(name) for name in count_columns),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def _unpivot_tables(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return column metadata and the unpivoted tables, with each ``value`` cast to string.

    The two join on a compact ``column_id``, which avoids shuffling table and column names.
    """
    metadata, unpivoted = [], []
    for table_name, table in tables.items():
        column_ids = [str(len(metadata) + index) for index in range(len(table.columns))]
        for column_id, (name, data_type) in zip(column_ids, table.dtypes):
            metadata.append((column_id, table_name, name, data_type == "string"))
        string_values = table.select(
            *(F.col(name).cast("string") for name in table.columns)
        )
        unpivoted.append(
            string_values.toDF(*column_ids).unpivot(
                [], column_ids, "column_id", "value"
            )
        )
    names = ["column_id", "table_name", "column_name", "is_text"]
    return spark.createDataFrame(pa.table(list(zip(*metadata)), names)), union_by_name(
        unpivoted
    )


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys, which inflate report metrics through join fan-out.

    ``distinct_rows`` is 1 for exact duplicates and greater for conflicting rows. ``key_id`` is
    the key's integer column, if it has one.
    """
    warehouse = Warehouse.open(spark, source)

    def find_duplicate_keys(
        table_name: str, table: DataFrame, key: tuple[str, ...]
    ) -> DataFrame:
        # Count keys first so that full rows are shuffled only for duplicate keys.
        keyed_rows = table.filter(~any_null(key))
        duplicates = count_copies(keyed_rows, *key).filter(F.col("copies") > 1)
        versions = count_copies(
            semi_join(keyed_rows, duplicates.select(key[0])), *table.columns
        )
        return (
            versions.groupBy(*key)
            .agg(
                F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
            )
            .filter(F.col("row_count") > 1)
            .withColumnsRenamed({name: "key_id" for name in key if name != "order_no"})
            .withColumn("table_name", F.lit(table_name))
        )

    return union_by_name(
        find_duplicate_keys(table_name, table, key)
        for table_type, key in EXPECTED_KEYS.items()
        for table_name, table in warehouse.stored_tables(table_type).items()
    ).select("table_name", "order_no", "key_id", "row_count", "distinct_rows")


def source_orphan_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null-key and unmatched rows for each foreign key relationship.

    These rows are dropped from the report or cause missing values in it.
    """
    warehouse = Warehouse.open(spark, source)
    pairs_by_key = defaultdict(set)
    for from_type, to_type, key in EXPECTED_FOREIGN_KEYS:
        for feed in warehouse.feeds:
            pairs_by_key[key].add(
                (get_table_name(from_type, feed), get_table_name(to_type, feed))
            )
    tables = warehouse.report_inputs()
    return union_by_name(
        _count_orphans(tables, key, sorted(pairs))
        for key, pairs in pairs_by_key.items()
    )


def _count_orphans(
    tables: dict[str, DataFrame],
    key: tuple[str, ...],
    table_pairs: list[tuple[str, str]],
) -> DataFrame:
    """Count orphans for all table pairs sharing a join key, using a single aggregation by key."""
    names = sorted({name for pair in table_pairs for name in pair})
    key_values = union_by_name(
        tables[name].select(*key, F.lit(index).alias("table"))
        for index, name in enumerate(names)
    )
    rows_per_key = key_values.groupBy(*key).agg(
        *(
            F.count_if(F.col("table") == index).alias(name)
            for index, name in enumerate(names)
        )
    )
    has_null_key = any_null(key)
    checks = (
        F.struct(
            F.lit(from_table).alias("from_table"),
            F.lit(to_table).alias("to_table"),
            total(from_table).alias("row_count"),
            total(F.when(has_null_key, F.col(from_table))).alias("null_key_rows"),
            total(
                F.when(~has_null_key & (F.col(to_table) == 0), F.col(from_table))
            ).alias("unmatched_rows"),
        )
        for from_table, to_table in table_pairs
    )
    return rows_per_key.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def source_code_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per status, type and flag value, and check each against the configured codes.

    A ``near_miss`` differs from a configured code only in case or leading and trailing spaces.
    The report ignores it.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    code_lists = [
        ("order_header", "order_status", rules.active_statuses),
        ("booking_detail", "stock_type", rules.counted_types),
        ("booking_detail", "novelty_item_flag", (rules.regular_flag,)),
        ("stock_header", "stock_type", rules.counted_types),
        ("stock_detail", "stock_status", rules.real_statuses),
    ]

    def audit_column(
        name: str, table: DataFrame, column: str, codes: tuple[str, ...]
    ) -> DataFrame:
        code = F.col(column)
        match_status = (
            F.when(code.isNull(), "missing")
            .when(code.isin(*codes), "listed")
            .when(F.upper(F.trim(code)).isin(*codes), "near_miss")
            .otherwise("other")
        )
        return count_copies(table, column).select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            code.alias("code_value"),
            F.col("copies").alias("row_count"),
            match_status.alias("verdict"),
        )

    return union_by_name(
        audit_column(name, table, column, codes)
        for table_type, column, codes in code_lists
        for name, table in warehouse.stored_tables(table_type).items()
    )
