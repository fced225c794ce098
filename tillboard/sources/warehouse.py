"""A single interface to all source tables, independent of where they are stored."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.rules import DEFAULT_RULES, Rules
from tillboard.sources.schemas import (
    FEED_TABLES,
    ORDER_DATE,
    REPORT_INPUTS,
    SCHEMAS,
    Schema,
    SchemaError,
    validate_schema,
    to_ddl,
    find_schema_errors,
    get_table_name,
)

DEFAULT_FEEDS = ("a", "b")

# Loads a table by name, using the given schema or the stored schema if None.
Loader = Callable[[str, Schema | None], DataFrame]


@dataclass(frozen=True)
class Warehouse:
    """Provides the order feeds, their shared booking and stock tables, and the business rules.

    Tables are loaded lazily. Per-feed tables are unioned with a ``feed`` column, so a query plan
    keeps the same shape and reads shared tables once, regardless of the number of feeds.
    Tables that do not match their expected schema are rejected, whatever their source.
    """

    load: Loader
    feeds: Sequence[str] = DEFAULT_FEEDS
    rules: Rules = DEFAULT_RULES
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    narrow: Callable[[str, DataFrame], DataFrame] = lambda kind, df: df

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Return ``source`` if it is a warehouse, or open it as a directory of Parquet tables."""
        return (
            source if isinstance(source, Warehouse) else cls.from_parquet(spark, source)
        )

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        base_dir: str | os.PathLike,
        feeds: Sequence[str] = DEFAULT_FEEDS,
        rules: Rules = DEFAULT_RULES,
    ) -> Warehouse:
        """Create a warehouse from ``<base_dir>/<table>.parquet`` files or directories."""

        def load(name: str, schema: Schema | None) -> DataFrame:
            reader = spark.read.schema(to_ddl(schema)) if schema else spark.read
            return reader.parquet(f"{base_dir}/{name}.parquet")

        return cls(load, feeds, rules)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str,
        feeds: Sequence[str] = DEFAULT_FEEDS,
        rules: Rules = DEFAULT_RULES,
        stored_as: Mapping[str, str] | None = None,
    ) -> Warehouse:
        """Create a warehouse from a catalog database. ``stored_as`` overrides default table names."""
        names = stored_as or {}
        return cls(
            lambda name, _: spark.table(f"{database}.{names.get(name, name)}"),
            feeds,
            rules,
        )

    @classmethod
    def from_frames(
        cls,
        tables: Mapping[str, DataFrame],
        feeds: Sequence[str] = DEFAULT_FEEDS,
        rules: Rules = DEFAULT_RULES,
    ) -> Warehouse:
        """Create a warehouse from batch or streaming DataFrames keyed by default table name."""
        return cls(lambda name, _: tables[name], feeds, rules)

    @classmethod
    def from_landing(
        cls,
        spark: SparkSession,
        landing_dir: str | os.PathLike,
        feeds: Sequence[str] = DEFAULT_FEEDS,
        max_files_per_trigger: int | None = None,
    ) -> Warehouse:
        """Create a warehouse that streams Parquet files arriving in ``<landing_dir>/<table>/``."""

        def load(name: str, schema: Schema | None) -> DataFrame:
            if schema is None:
                return spark.read.parquet(f"{landing_dir}/{name}")
            reader = spark.readStream.schema(to_ddl(schema))
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            return reader.parquet(f"{landing_dir}/{name}")

        return cls(load, feeds)

    def replacing(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy with overrides for the given table kinds, such as ``order_header``.

        Overrides for per-feed tables must already be unioned and include the ``feed`` column.
        """
        return replace(self, replaced={**self.replaced, **overrides})

    def table_names(self, kind: str) -> list[str]:
        """Return the physical table names for a kind: one per feed, or a single shared table."""
        return list(dict.fromkeys(get_table_name(kind, feed) for feed in self.feeds))

    def stored_tables(self, *kinds: str) -> dict[str, DataFrame]:
        """Return the physical tables for ``kinds`` by name, with schema columns only, not unioned."""
        return {
            name: self._checked(name, kind).select(*SCHEMAS[kind])
            for kind in kinds
            for name in self.table_names(kind)
        }

    def report_inputs(self) -> dict[str, DataFrame]:
        """Return all physical tables that the report reads."""
        return self.stored_tables(*REPORT_INPUTS)

    def table(self, kind: str) -> DataFrame:
        """Return all rows of a table kind in its schema columns, plus ``feed`` if it is per-feed."""
        if kind in self.replaced:
            return self.narrow(
                kind, validate_schema(kind, self.replaced[kind], SCHEMAS[kind])
            )
        return self.narrow(kind, self._stacked(kind))

    def _checked(self, name: str, kind: str) -> DataFrame:
        return validate_schema(name, self.load(name, SCHEMAS[kind]), SCHEMAS[kind])

    def _stacked(self, kind: str) -> DataFrame:
        schema = SCHEMAS[kind]
        if kind not in FEED_TABLES:
            return self._checked(kind, kind).select(*schema)
        tables = {
            feed: self._checked(get_table_name(kind, feed), kind) for feed in self.feeds
        }
        columns = list(schema)
        if kind == "order_header" and all(
            ORDER_DATE in df.columns for df in tables.values()
        ):
            columns.append(ORDER_DATE)
        feed_dfs = [
            tables[feed].select(F.lit(feed).alias("feed"), *columns) for feed in tables
        ]
        return reduce(lambda acc, df: acc.unionByName(df), feed_dfs)

    def check_schemas(self) -> None:
        """Raise ``SchemaError`` if a report input has a missing column or type mismatch.

        Reading with an explicit schema alone would fill missing columns with nulls and silently
        produce an incorrect report.
        """
        if self._schema_problems:
            raise SchemaError("; ".join(self._schema_problems))

    @cached_property
    def _schema_problems(self) -> list[str]:
        return [
            error
            for kind, expected_schema in REPORT_INPUTS.items()
            if kind not in self.replaced
            for name in self.table_names(kind)
            for error in find_schema_errors(
                name, self.load(name, None), expected_schema
            )
        ]

    @cached_property
    def headers(self) -> DataFrame:
        return self.table("order_header")

    @cached_property
    def details(self) -> DataFrame:
        return self.table("order_detail")

    @cached_property
    def allocations(self) -> DataFrame:
        return self.table("allocation")

    @cached_property
    def booking_headers(self) -> DataFrame:
        return self.table("booking_header")

    @cached_property
    def booking_details(self) -> DataFrame:
        return self.table("booking_detail")

    @cached_property
    def stock_headers(self) -> DataFrame:
        return self.table("stock_header")

    @cached_property
    def stock_details(self) -> DataFrame:
        return self.table("stock_detail")

    @cached_property
    def changes(self) -> DataFrame:
        return self.table("order_change")

    @cached_property
    def movements(self) -> DataFrame:
        return self.table("stock_movement")


Source = str | os.PathLike | Warehouse
