"""Distributed aggregation of counts keyed by sorted 64-bit hashes, partitioned by hash range.

Each corpus block counts its keys locally and splits its hash array into ranges, called *shards*.
Spark shuffles the slices by shard, and each block receives the corpus totals for its keys in their
original order. A key therefore costs one entry per block regardless of its frequency, the number
of shards scales with the corpus, and nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillboard.llm.frames import (
    Batches,
    ColumnBatches,
    Store,
    StoreParts,
    map_batches,
    iter_single_row_batches,
)
from tillboard.llm.texts import (
    PackedTexts,
    lengths_to_bounds,
    get_segment_ids,
    is_run_start,
    rebatch_by_group,
)

KeyFilter = Callable[[np.ndarray], np.ndarray]
HashCounts = tuple[np.ndarray, np.ndarray]
FilteredCountFn = Callable[[pa.RecordBatch, KeyFilter], HashCounts]
CountFn = Callable[[pa.RecordBatch], HashCounts]

_SLICES_SCHEMA = "block long, shard long, hashes binary, counts binary"
_TOTALS_SCHEMA = "block long, shard long, first binary, counts binary"


def sum_by_hash(
    blocks: DataFrame,
    count: FilteredCountFn,
    width: int,
    shards: int,
    sweeps: int,
    store: StoreParts,
) -> DataFrame:
    """Return compressed corpus ``totals`` per ``block`` and ``sweep``; see ``read_totals``.

    ``count`` takes a block's row and a hash filter. It returns the sorted, distinct hashes that
    match, with ``width`` counts for each. The hash space is processed sequentially in ``sweeps``
    equal ranges, which reduces shuffle disk usage by that factor.
    """
    sweep_dfs = []
    for sweep in range(sweeps):
        split = partial(
            _split_into_shards, count=count, shards=shards, sweep=sweep, sweeps=sweeps
        )
        slices = _repartition_and_sort(
            map_batches(blocks, split, _SLICES_SCHEMA), "shard", "block"
        )
        totals = map_batches(
            slices, partial(_sum_shard_counts, width=width), _TOTALS_SCHEMA
        )
        gather = partial(_gather_block_totals, width=width)
        block_totals = map_batches(
            _repartition_and_sort(totals, "block", "shard"),
            gather,
            "block long, totals binary",
        )
        sweep_dfs.append(block_totals.withColumn("sweep", F.lit(sweep)))
    return store(*sweep_dfs)


def materialize_counts(
    blocks: DataFrame, count: CountFn, store: Store
) -> tuple[DataFrame, FilteredCountFn]:
    """Materialize counts for ``sum_by_hash`` that are too expensive to recompute in every sweep."""

    def serialize_counts(batches: Batches) -> ColumnBatches:
        for row in iter_single_row_batches(batches):
            hashes, counts = count(row)
            yield {
                "block": row["block"],
                "hashes": [compress_ints(hashes)],
                "counts": [compress_ints(counts.T)],
            }

    def read_counts(row: pa.RecordBatch, key_filter: KeyFilter) -> HashCounts:
        hashes, counts = (
            decompress_ints(row[name][0].as_py()) for name in ("hashes", "counts")
        )
        mask = key_filter(hashes)
        return hashes[mask].astype(np.uint64), counts.reshape(-1, len(hashes)).T[mask]

    return (
        store(
            map_batches(
                blocks, serialize_counts, "block long, hashes binary, counts binary"
            )
        ),
        read_counts,
    )


def read_totals(sweeps: Iterable[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's totals (one array per count) and a mask of keys that first occur in it.

    Each key is flagged in exactly one block, so distinct keys can be counted across blocks.
    """
    table = np.hstack(
        [decompress_ints(payload).reshape(width + 1, -1) for payload in sweeps]
    )
    return table[:-1].astype(np.int64), table[-1] > 0


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers, split into byte planes because most high bytes are zero."""
    values = values.astype(
        np.min_scalar_type(int(values.max(initial=0))), copy=False
    ).ravel()
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return bytes([values.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def decompress_ints(payload: bytes) -> np.ndarray:
    """Decompress integers into a flat array of the narrowest unsigned type that fits them."""
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    return np.stack(planes, axis=1).ravel().view(f"u{payload[0]}")


def _repartition_and_sort(df: DataFrame, partition_key: str, order: str) -> DataFrame:
    return df.repartition(partition_key).sortWithinPartitions(partition_key, order)


def _run_bounds(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def _iter_groups(batches: Batches, key: str) -> Batches:
    for batch in rebatch_by_group(batches, [key]):
        for start, end in pairwise(_run_bounds(batch[key].to_numpy())):
            yield batch[start:end]


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return PackedTexts(
        values.ravel().view(np.uint8), bounds * values[:1].nbytes
    ).to_arrow()


def _encode_varint_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode slices of counts as LEB128 varints, so most counts take one byte instead of eight."""
    values = counts.astype(np.int64, copy=False).ravel()
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 2**bits
    offsets = lengths_to_bounds(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= 2**7
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return PackedTexts(data, offsets[bounds * counts[:1].size]).to_arrow()


def _decode_varint_counts(batch: pa.RecordBatch, width: int) -> np.ndarray:
    data = PackedTexts.of(batch["counts"]).data
    ends = np.flatnonzero(data < 2**7)
    values = data[ends].astype(np.int64)
    byte_lengths = np.diff(ends, prepend=-1)
    for offset in range(1, byte_lengths.max(initial=0)):
        pending = np.flatnonzero(byte_lengths > offset)
        values[pending] = values[pending] << 7 | data[ends[pending] - offset] & 0x7F
    return values.reshape(-1, width)


def _split_into_shards(
    batches: Batches, count: FilteredCountFn, shards: int, sweep: int, sweeps: int
) -> ColumnBatches:
    min_hash = 2**64 * sweep // sweeps
    max_hash = 2**64 * (sweep + 1) // sweeps - 1
    for row in iter_single_row_batches(batches):
        hashes, counts = count(
            row, lambda keys: (keys >= min_hash) & (keys <= max_hash)
        )
        shard_ids = ((hashes >> 32) * shards >> 32).view(np.int64)
        bounds = _run_bounds(shard_ids)
        yield {
            "block": np.full(len(bounds) - 1, row["block"][0].as_py()),
            "shard": shard_ids[bounds[:-1]],
            "hashes": _to_binary_array(hashes, bounds),
            "counts": _encode_varint_counts(counts, bounds),
        }


def _sum_shard_counts(batches: Batches, width: int) -> ColumnBatches:
    for batch in _iter_groups(batches, "shard"):
        data, byte_bounds = PackedTexts.of(batch["hashes"])
        hashes = data.view(np.uint64)
        counts = _decode_varint_counts(batch, width)
        order = np.argsort(hashes)
        key_bounds = _run_bounds(hashes[order])
        totals = np.empty_like(counts)
        is_first = np.zeros(len(hashes), bool)
        totals[order] = np.add.reduceat(counts[order], key_bounds[:-1])[
            get_segment_ids(key_bounds)
        ]
        # Slices are sorted by block, so these flags are deterministic across task retries.
        is_first[np.minimum.reduceat(order, key_bounds[:-1])] = True
        bounds = byte_bounds // hashes.itemsize
        yield {
            **{name: batch[name] for name in ("block", "shard")},
            "first": _to_binary_array(is_first, bounds),
            "counts": _encode_varint_counts(totals, bounds),
        }


def _gather_block_totals(batches: Batches, width: int) -> ColumnBatches:
    for slices in _iter_groups(batches, "block"):
        table = np.vstack(
            [
                _decode_varint_counts(slices, width).T,
                PackedTexts.of(slices["first"]).data,
            ]
        )
        yield {"block": slices["block"][:1], "totals": [compress_ints(table)]}
