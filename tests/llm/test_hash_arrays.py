from __future__ import annotations

import gc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tillboard.llm import hash_arrays, kneser_ney
from tillboard.llm.texts import mix64
from tillboard.llm.word_blocks import encode_blocks


def make_slices_batch(counts):
    hashes = np.sort(mix64(np.arange(len(counts))))
    blocks = [pa.record_batch({"block": [0]})]
    (columns,) = hash_arrays._split_into_shards(
        blocks, lambda *_: (hashes, counts), shards=4, sweep=0, sweeps=1
    )
    return pa.record_batch(columns)


def test_small_count_is_encoded_as_one_byte():
    slices = make_slices_batch(np.ones((1000, 7), np.int64))
    assert sum(map(len, slices["counts"].to_pylist())) == 7000


@pytest.mark.parametrize("width", [1, 3])
def test_varint_counts_round_trip_across_slices(width):
    boundary_values = [2**bits + offset for bits in range(63) for offset in (-1, 0, 1)]
    slices = make_slices_batch(np.reshape(boundary_values, (-1, width)))
    decoded = [
        hash_arrays._decode_varint_counts(slices.slice(i, 1), width)
        for i in range(len(slices))
    ]
    assert np.concatenate(decoded).ravel().tolist() == boundary_values
    assert [8 * len(counts) for counts in decoded] == list(
        map(len, slices["hashes"].to_pylist())
    )


def make_block_with_model():
    batch = pa.record_batch(
        {"doc_id": [1], "text_hash": [1], "language": [1], "text": ["a b a c"]}
    )
    (block,), model = encode_blocks([batch], order=2, block_words=100), []
    count_fns = {
        2: partial(kneser_ney._count_highest_order, order=2),
        1: lambda row, _: kneser_ney._count_continuations(row, 1, 2),
        0: lambda row, _: kneser_ney._count_continuations(row, 0, 2),
        -1: lambda row, _: kneser_ney._count_pooled(row, 2),
    }
    for size, count_fn in count_fns.items():
        row = pa.record_batch({**block, "block": [0], "model": [model]})
        width = kneser_ney._num_count_columns(size, 2)
        slices = hash_arrays._split_into_shards([row], count_fn, 1, 0, 1)
        shard_sums = hash_arrays._sum_shard_counts(map(pa.record_batch, slices), width)
        (block_totals,) = hash_arrays._gather_block_totals(
            map(pa.record_batch, shard_sums), width
        )
        model.append({"size": size, "totals": block_totals["totals"][0]})
    return pa.record_batch({**block, "model": [model]})


def test_scoring_keeps_only_one_block_model_in_memory():
    blocks = [make_block_with_model()] * 3
    gc.collect()
    gc.disable()
    try:
        for _ in kneser_ney._score_perplexity(blocks, order=2):
            assert (
                sum(type(obj) is kneser_ney._BlockModel for obj in gc.get_objects())
                == 1
            )
    finally:
        gc.enable()
