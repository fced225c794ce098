"""Helpers for building small test warehouses and comparing results."""

from __future__ import annotations

import contextlib
import io
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillboard.crosscheck import with_shared_ctes
from tillboard.sources.schemas import SCHEMAS, Schema, to_ddl, get_table_name

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "array<double>": pa.list_(pa.float64()),
}

TABLE_SCHEMAS = {
    get_table_name(kind, feed): SCHEMAS[kind] for kind in SCHEMAS for feed in "ab"
}

Tables = Mapping[str, Sequence[tuple]]


def create_arrow_table(schema: Schema, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows. Timestamps, dates and decimals may be given as strings."""
    return pa.table(
        {
            name: pa.array([row[index] for row in rows]).cast(ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(schema.items())
        }
    )


def create_df(spark: SparkSession, rows: Sequence[tuple], **schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def write_warehouse(directory: Path, tables: Tables) -> str:
    """Write all source tables to a directory as Parquet; omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(table: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(
        collect_tuples(table) if isinstance(table, DataFrame | pa.Table) else table
    )


def run_sql(directory: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def select(directory: str, query: str) -> list[tuple]:
    """Return the rows of a SELECT query that may reference the shared CTEs."""
    return collect_tuples(run_sql(directory, with_shared_ctes(query)))


def assert_close(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order: floats within tolerance, other values exactly."""

    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(actual, key=non_float_sort_key)
    expected = sorted(expected, key=non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_match = (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else left == right
            )
            assert is_match, f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: pa.Table, directory: str, query: str) -> None:
    """Assert that a result has the same columns, types and rows as a DuckDB query."""
    expected = run_sql(directory, query)
    actual_schema, expected_schema = (
        list(zip(table.column_names, table.schema.types))
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} differs from {expected_schema}"
    assert_close(collect_tuples(actual), collect_tuples(expected))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the final physical plan if the DataFrame has been collected, else the initial plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def count_runtime_filters(plans: Iterable[str]) -> Counter:
    """Count, per join key, the scans that apply a runtime Bloom filter before their shuffle."""
    conditions = re.findall(r"Condition : .*might_contain.*", "\n".join(plans))
    return Counter(
        key
        for condition in conditions
        for key in set(re.findall(r"xxhash64\((\w+)#", condition))
    )


def get_shuffle_partitionings(plans: Iterable[str], *columns: str) -> list[str]:
    """Return the partitioning of each shuffle whose input includes all the given columns."""
    shuffles = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", "\n".join(plans))
    return [
        partitioning
        for inputs, partitioning in shuffles
        if set(columns) <= set(re.findall(r"(\w+)#", inputs))
    ]
