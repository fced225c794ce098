"""Recommended Spark settings for the jobs, and helpers for their shared working directory."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tillboard.files import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"

# Avoid a shuffle when the inputs are already partitioned by a subset of the join keys.
COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": False}

# Below this size, the overhead of creating a file exceeds the cost of writing its data.
SMALL_FILE_BYTES = 2**20

# This many order lines need a few hundred megabytes to sort, join and aggregate.
ROWS_PER_TASK = 600_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when partitions are small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One report overflows the default codegen cache, and every run reuses the same classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Checkpoints are short-lived: compress them, and let Spark clean up unreferenced ones.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Live tables accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Capturing the Python call site of every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which only affect performance."""
    builder = SparkSession.builder.appName("tillboard")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory on storage shared by all executors.

    The directory is under ``spark.checkpoint.dir``. Only a local session may leave that unset, in
    which case a temporary directory is used.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path not in (current_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillboard-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for a job with no output path."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def avoid_small_files(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if a write would produce many small files.

    Only needed when adaptive partition coalescing is disabled. Each file costs several requests
    on an object store, and several child processes on a mounted file system.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = get_shuffle_partitions(spark)
    if (
        spark.conf.get(COALESCE_SETTING).lower() == "true"
        or num_partitions <= num_cores
    ):
        return df
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return (
        df.repartition(num_cores)
        if input_bytes < num_partitions * SMALL_FILE_BYTES
        else df
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return avoid_small_files(df).checkpoint()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages DataFrames in the shared directory until the context exits.

    A checkpoint inherits the size estimate of its source plan, which is far too high after a few
    joins. A written table reports its actual size, so Spark can broadcast it if it is small.
    """
    with temporary_folder(spark, get_shared_dir(spark)) as temp_dir:

        def write_temp_table(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            avoid_small_files(df).write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield write_temp_table


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily override the session's number of shuffle partitions."""
    return using_settings(spark, {PARTITIONS_SETTING: num_partitions})


def estimate_partitions(*dfs: DataFrame, weight: float = 1) -> int:
    """Return the partition count that splits the largest DataFrame into ``ROWS_PER_TASK`` chunks.

    The row count is scaled by ``weight``. Tasks shrink to as little as an eighth of that size if
    cores would otherwise be idle.
    """
    num_full_tasks = weight * max(df.count() for df in dfs) / ROWS_PER_TASK
    num_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(num_full_tasks, min(8 * num_full_tasks, num_cores), 1))


def enable_copartitioning(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily pin the shuffle partition count and enable co-partitioned joins.

    Inputs partitioned by a subset of the join keys are joined without a shuffle. Coalescing is
    disabled because Spark uses compressed sizes, which can be a twentieth of the in-memory size.
    """
    settings = {
        PARTITIONS_SETTING: num_partitions,
        COALESCE_SETTING: False,
        **COPARTITION_SETTINGS,
    }
    return using_settings(spark, settings)


def enable_runtime_filters(
    spark: SparkSession, keys: int
) -> AbstractContextManager[None]:
    """Temporarily configure Spark's runtime Bloom filter for the given number of join keys.

    The filter drops most unmatched rows before the shuffle, but by default only applies to a few
    megabytes of keys. Spark still caps its size, so excess keys only raise the false positive rate.
    """
    expected_items = max(keys, 2**10)
    settings = {
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": 2**62,
        "expectedNumItems": expected_items,
        "maxNumItems": expected_items,
        "numBits": 10 * expected_items,
    }
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    return using_settings(
        spark, {f"{prefix}.{name}": value for name, value in settings.items()}
    )
