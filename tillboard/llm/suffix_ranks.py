"""Suffix ranking by prefix doubling (Manber and Myers, 1993), with one Spark sort per iteration.

Suffixes are discarded once they become unique (Dementiev et al., 2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillboard.llm.frames import Batches, ColumnBatches, Store, map_batches
from tillboard.llm.texts import is_group_start


def rank_prefixes(
    suffixes: DataFrame, seed: int, doublings: int, store: Store
) -> DataFrame:
    """Rank suffixes (``position``, ``bytes``) by their first ``seed << doublings`` bytes.

    The first sort ranks substrings of ``seed`` bytes. Each later iteration sorts the rank pairs of
    adjacent substrings, doubling the ranked prefix length. Returns ``position`` and ``rank``. Ranks
    preserve prefix order, and a suffix is dropped only if its prefix is unique.
    """
    n_parts = 2**doublings
    part = F.col("part")
    seeds = suffixes.withColumn("part", F.explode(F.lit(list(range(n_parts))))).select(
        (F.col("position") * n_parts + part).alias("position"),
        F.substring("bytes", part * seed + 1, seed).alias("seed"),
    )
    ranks = rerank(seeds, ["seed"], store)
    for _ in range(doublings):
        heads, tails = (
            ranks.filter(F.col("position") % 2 == parity).select(
                F.shiftright("position", 1).alias("position"), F.col("rank").alias(name)
            )
            for parity, name in enumerate(["head", "tail"])
        )
        ranks = rerank(heads.join(tails, "position"), ["head", "tail"], store)
    return ranks


def rerank(df: DataFrame, keys: Sequence[str], store: Store) -> DataFrame:
    """Sort by ``keys``, replace them with a ``rank`` column, and drop rows with unique keys.

    Range partitioning uses all columns, so a hot key is spread across tasks. Each task emits the
    keys at its partition boundaries, and ranks that share a boundary key are merged. This requires
    broadcasting at most two rows per partition. Unique rows at batch boundaries are not dropped.
    """
    others = [name for name in df.columns if name not in keys]
    sorted_df = df.repartitionByRange(*keys, *others).sortWithinPartitions(*keys)
    schema = df.withColumn("rank", F.lit(0).cast("long")).schema
    ranked_df = store(
        map_batches(sorted_df, partial(_rank_runs, keys=keys, others=others), schema)
    )

    is_boundary = F.col(keys[0]).isNotNull()
    rank_mapping = (
        ranked_df.filter(is_boundary)
        .select("rank", F.min("rank").over(Window.partitionBy(*keys)).alias("merged"))
        .filter(F.col("merged") < F.col("rank"))
    )
    return (
        ranked_df.filter(~is_boundary)
        .join(F.broadcast(rank_mapping), "rank", "left")
        .select(*others, F.coalesce("merged", "rank").alias("rank"))
    )


def _rank_runs(
    batches: Batches, keys: Sequence[str], others: Sequence[str]
) -> ColumnBatches:
    """Assign dense ranks within a sorted partition. Keys are null except in boundary marker rows."""

    def build_columns(
        rows: pa.RecordBatch, ranks: Sequence[int], null_columns: Sequence[str]
    ) -> dict:
        nulls = {name: pa.nulls(len(rows), rows[name].type) for name in null_columns}
        return {**dict(zip(rows.schema.names, rows.columns)), **nulls, "rank": ranks}

    first_rank = rank = TaskContext.get().partitionId() << 36
    last_row = None
    for batch in filter(len, batches):
        key_changed = is_group_start(batch, keys)
        if last_row is None:
            last_row = batch[:1]
            yield build_columns(last_row, [rank], null_columns=others)
        key_changed[0] = not batch[:1].select(keys).equals(last_row.select(keys))
        ranks = rank + np.cumsum(key_changed)
        keep_mask = np.ones(len(batch), bool)
        keep_mask[1:-1] = ~(key_changed[1:-1] & key_changed[2:])
        yield build_columns(
            batch.filter(keep_mask), ranks[keep_mask], null_columns=keys
        )
        last_row, rank = batch[-1:], int(ranks[-1])
    if rank > first_rank:
        yield build_columns(last_row, [rank], null_columns=others)
