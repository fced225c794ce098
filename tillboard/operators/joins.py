"""Skew-resistant joins for data where one key holds a large share of the rows."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.session import enable_runtime_filters, temporary_tables

# Number of salts for lookups by style or SKU. Best-sellers are always hot keys, and the catalog is
# small relative to the order lines, so it is cheap to replicate.
CATALOG_SALTS = 8

_SALT = "_salt"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return any_of(F.col(name).isNull() for name in columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_copies(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by the given columns and return each group's row count as ``copies``.

    Duplicate rows cause join fan-out. Pre-aggregating one side gives the same totals from n + m
    rows that a plain join gets from n * m.
    """
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in chunks to limit array size."""
    copies, chunk_size = F.col("copies"), F.lit(2**16)
    chunk_starts = F.sequence(F.lit(1), copies, chunk_size.cast("bigint"))
    chunk_indices = F.sequence(
        "_copy", F.least(F.col("_copy") + chunk_size - 1, copies)
    )
    chunks_df = df.filter(copies > 0).withColumn("_copy", F.explode(chunk_starts))
    return chunks_df.withColumn("_copy", F.explode(chunk_indices)).drop(
        "_copy", "copies"
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the next join is broadcast.

    Source tables compress about 20x, so file size estimates can make the full order history look
    small enough to broadcast. A shuffle join is faster in that case and scales to any size.
    """
    return df.hint("merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    salts: int = 1,
) -> DataFrame:
    """Join to an aggregated lookup table, salting the join key to mitigate skew.

    Salting has three effects. Rows with a null key, which never match, are distributed by their
    ``spread_by`` columns. Each non-null key is split into ``salts`` buckets, at the cost of
    replicating the lookup that many times. The lookup also gets its own shuffle, which is needed
    because Spark does not split a skewed partition if the other side comes directly from an
    aggregation.
    """
    row_hash = F.hash(*on, *spread_by)
    salted_df = df.withColumn(
        _SALT, F.when(any_null(on), row_hash).otherwise(F.pmod(row_hash, F.lit(salts)))
    )
    replicated_df = lookup_df.withColumn(_SALT, F.explode(F.lit(list(range(salts)))))
    lookup_columns = [name for name in lookup_df.columns if name not in on]
    return salted_df.join(replicated_df, [*on, _SALT], how).select(
        *df.columns, *lookup_columns
    )


def null_safe_join(
    df: DataFrame, groups_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to group-level data, treating null join keys as equal.

    Spark reshuffles both sides on a null-safe key, which allows it to split a skewed partition.
    """
    key_aliases = {name: f"_group_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(groups_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join on all columns of ``keys``, treating nulls as equal."""
    return null_safe_join(df, keys.distinct(), keys.columns, "left_semi")


def null_safe_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left anti join on all columns of ``keys``, treating nulls as equal."""
    return null_safe_join(df, keys.distinct(), keys.columns, "left_anti")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join on all columns of ``keys``. Null keys never match."""
    return df.join(keys.distinct(), keys.columns, "left_semi").select(df.columns)


@contextmanager
def early_matching(keys: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that semi joins a DataFrame to ``keys`` with runtime filters enabled.

    Within the context, most unmatched rows are dropped before the shuffle: a key set too large to
    broadcast becomes a runtime filter on the scan. Spark only derives such a filter from a filtered
    table, so the keys are written to a temporary table and read back with a predicate.
    """
    spark = keys.sparkSession
    with temporary_tables(spark) as save_temp_table:
        key_counts_df = save_temp_table(count_copies(keys, *keys.columns))
        filtered_keys_df = key_counts_df.filter(F.col("copies") > 0).select(
            keys.columns
        )
        with enable_runtime_filters(spark, key_counts_df.count()):
            yield lambda df: df.join(
                filtered_keys_df, keys.columns, "left_semi"
            ).select(df.columns)
