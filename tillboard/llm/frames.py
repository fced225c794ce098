"""Shared DataFrame utilities for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillboard.files import temporary_folder
from tillboard.session import (
    new_scratch_path,
    get_shared_dir,
    get_shuffle_partitions,
    temporary_tables,
    avoid_small_files,
)

Batches = Iterable[pa.RecordBatch]
ColumnBatches = Iterator[Mapping[str, Any] | pa.RecordBatch]
Store = Callable[[DataFrame], DataFrame]
StoreParts = Callable[..., DataFrame]

# Identifies a document across steps. The hash distinguishes texts with a duplicate or null ID.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any extra columns."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def select_keyed_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, the sanitized ``text`` and any extra columns."""
    return select_texts(documents, _text_hash().alias("text_hash"), *extra_cols)


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with an existing column."""
    return "_" * max(map(len, df.columns)) + "working"


def join_document_results(
    documents: DataFrame, results: DataFrame
) -> tuple[DataFrame, Column]:
    """Left join results, at most one row per ``DOCUMENT_KEY``, to documents as a struct column.

    Returns the joined DataFrame and the struct column, which is null for unmatched documents.
    """
    temp_name = unique_column_name(documents)
    result_col = F.col(temp_name)
    join_condition = [
        F.col("doc_id").eqNullSafe(result_col["doc_id"]),
        _text_hash() == result_col["text_hash"],
    ]
    return (
        documents.join(
            results.select(F.struct("*").alias(temp_name)), join_condition, "left"
        ),
        result_col,
    )


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def map_batches(
    df: DataFrame, func: Callable[[Batches], ColumnBatches], schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields NumPy or Arrow columns keyed by name.

    Sets a small Arrow batch size on the session unless one is already configured. Several copies
    of each batch are held off-heap, so Spark's default costs hundreds of megabytes per task.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def iter_single_row_batches(batches: Batches) -> Batches:
    """Yield each row as a separate batch. Intended for rows that hold entire arrays."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


@contextmanager
def bucketed(spark: SparkSession, key: str) -> Iterator[StoreParts]:
    """Yield a writer that buckets rows by ``key`` so joins and aggregations on it avoid a shuffle.

    The writer materializes its DataFrames sequentially and returns their union as one table.
    Spark only supports bucketing for catalog tables, so uniquely named tables are created and
    then dropped when the context exits.
    """
    num_buckets = min(
        get_shuffle_partitions(spark), int(spark.conf.get(_MAX_BUCKETS_CONF))
    )
    with temporary_folder(
        spark, get_shared_dir(spark)
    ) as temp_dir, ExitStack() as cleanup:

        def write_bucketed(*dfs: DataFrame) -> DataFrame:
            table_name = f"temporary_{uuid4().hex}"
            cleanup.callback(spark.sql, f"DROP TABLE IF EXISTS {table_name}")
            for df in dfs:
                writer = df.write.bucketBy(num_buckets, key)
                writer.saveAsTable(
                    table_name, "parquet", "append", path=f"{temp_dir}/{table_name}"
                )
            return spark.table(table_name)

        yield write_bucketed


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in the shared directory until the context exits.

    Materialized data survives executor loss, so its shuffle files are cleaned up immediately.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_tables(spark) as store:
            yield store
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def persist_result(df: DataFrame) -> DataFrame:
    """Materialize a result in the application's shared directory so it outlives its workspace."""
    path = new_scratch_path(df.sparkSession, "result")
    avoid_small_files(df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
