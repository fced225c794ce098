"""Training sequences without padding and without attention across documents.

A document is cut by the binary digits of its length, and every piece is a sequence of its own. A
trainer draws each batch from one bucket of equal lengths. See Pouransari and others, "Dataset
Decomposition" (2024).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillboard.llm.frames import (
    Batches,
    ColumnBatches,
    persist_result,
    map_batches,
    select_texts,
)
from tillboard.llm.texts import (
    WORD_CHUNK_BYTES,
    PackedTexts,
    lengths_to_bounds,
    split_batches,
    to_list_array,
    map_words,
    get_segment_ids,
)

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_BATCH_SIZE = 128
_WORD_SEPARATOR = " ^ "
_CHAR_CLASS_TABLE = bytes(
    bytes([byte]).isalpha() + 2 * (byte in b".,") for byte in range(256)
)


def decompose_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    *,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise documents and cut them into pieces whose lengths are powers of two, longest first.

    Returns per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens`` and ``ids`` as little-endian unsigned 32-bit integers. Every document ends in
    ``end_id``, so a null or empty text is one piece of length 1. Each copy of a row is packed.

    Set ``by_word`` for a tokenizer that drops white space and parts letters from punctuation. Tasks
    then encode each distinct word once, which gives the same ids several times faster.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def cut(batches: Batches) -> ColumnBatches:
        for chunk, ids, bounds in _encode_batches(
            batches, Tokenizer.from_str(definition), by_word
        ):
            ids = np.insert(ids, bounds[1:], end_id).astype(_TOKEN_ID_DTYPE)
            totals = np.diff(bounds) + 1
            document, lengths = _power_of_two_pieces(totals, max_length)
            cuts = lengths_to_bounds(lengths)
            yield {
                "doc_id": chunk["doc_id"].take(document),
                "start": cuts[:-1] - lengths_to_bounds(totals)[document],
                "length": lengths,
                "doc_tokens": totals[document],
                "ids": PackedTexts(
                    ids.view(np.uint8), cuts * _TOKEN_ID_DTYPE.itemsize
                ).to_arrow(),
            }

    return map_batches(select_texts(documents), cut, PIECES_SCHEMA)


def assign_sequence_ids(pieces: DataFrame) -> DataFrame:
    """Give decomposed pieces a ``sequence_id`` and an ``offset`` of 0: a sequence is one piece.

    Ids run from 0 without gaps, bucket by bucket from the longest, so consecutive ids make a batch
    of one length. No token is shuffled: each task stores its pieces by length and in hash order,
    and each such run is shifted to its place. That broadcasts one row per task and length.
    """
    mixed = pieces.sortWithinPartitions("length", F.xxhash64("doc_id", "start"))
    stored = persist_result(
        mixed.withColumn("sequence_id", F.monotonically_increasing_id())
    )
    # The upper bits of such an id are the number of the task.
    stored = stored.withColumn("task", F.shiftright("sequence_id", 33))

    run = ["length", "task"]
    end = F.sum(F.count("*")).over(Window.orderBy(F.desc("length"), "task"))
    shifts = stored.groupBy(run).agg((end - 1 - F.max("sequence_id")).alias("shift"))
    return stored.join(F.broadcast(shifts), run).select(
        *pieces.columns,
        (F.col("sequence_id") + F.col("shift")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(pieces: DataFrame, target: str) -> None:
    """Write pieces to a new folder, with one subfolder ``length=<n>`` per bucket."""
    pieces.write.partitionBy("length").parquet(target)


def _encode_batches(
    batches: Batches, tokenizer: Tokenizer, by_word: bool
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Chunks with all their ids, and the bounds of each text among those."""
    # A task has one core, on which the tokenizer's threads would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        spaced = map(_separate_punctuation, split_batches(batches, WORD_CHUNK_BYTES))
        for chunk, word_bounds, ids in map_words(
            spaced, partial(_encode_words, tokenizer)
        ):
            yield chunk, ids.values.to_numpy(), ids.offsets.to_numpy()[word_bounds]
    else:
        for chunk in split_batches(batches):
            ids = [_encode_text(tokenizer, text) for text in chunk["text"].to_pylist()]
            yield chunk, np.concatenate(ids), lengths_to_bounds(list(map(len, ids)))


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """The ids of each word. A call costs more than a word, so many are sent with dividers between.

    If the divider's id does not come back exactly once per word, they are sent again one by one.
    """
    divider = _encode_text(tokenizer, _WORD_SEPARATOR)
    ids = [np.zeros(0, np.int32)]
    counts = [np.zeros(0, np.int64)]
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        part = words[start : start + _WORD_BATCH_SIZE].to_numpy(zero_copy_only=False)
        joined = _encode_text(tokenizer, _WORD_SEPARATOR.join([*part, ""]))
        divides = np.isin(joined, divider)
        if len(divider) == 1 and divides.sum() == len(part):
            ids.append(joined[~divides])
            counts.append(np.diff(np.flatnonzero(divides), prepend=-1) - 1)
        else:
            ids.extend(_encode_text(tokenizer, word) for word in part)
            counts.append([len(found) for found in ids[-len(part) :]])
    return to_list_array(np.concatenate(ids), lengths_to_bounds(np.concatenate(counts)))


def _separate_punctuation(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Put a space between a letter and its full stop or comma, so that fewer words differ."""
    texts = PackedTexts.of(chunk["text"])
    kinds = texts.translate(_CHAR_CLASS_TABLE).data
    stops = np.flatnonzero((kinds[:-1] == 1) & (kinds[1:] == 2)) + 1
    moved = texts.bounds + stops.searchsorted(texts.bounds)
    spaced = PackedTexts(np.insert(texts.data, stops, ord(" ")), moved).to_arrow()
    text = spaced.cast(pa.binary()).view(pa.string())
    return pa.record_batch({"doc_id": chunk["doc_id"], "text": text})


def _power_of_two_pieces(
    totals: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """For every piece of documents with so many tokens, its document and its length."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = totals[:, None] // sizes
    counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(sizes, len(totals)), counts.ravel())
    return get_segment_ids(lengths_to_bounds(counts.sum(axis=1))), lengths
