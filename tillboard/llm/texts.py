"""Array views of many texts at once: their bytes, words and hashes. Used inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks work on so much text at a time, which bounds their memory by this or by one document.
CHUNK_BYTES = 2**20
CHUNK_ROWS = 2**11

# Bytes of words and results that a task remembers before it starts afresh.
WORD_CACHE_BYTES = 2**24
WORD_CHUNK_BYTES = 4 * CHUNK_BYTES

# Tables for ``bytes.translate`` that say which bytes belong to words.
NON_SPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(
    byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)
)

_HASH_BASE = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 64


class PackedTexts(NamedTuple):
    """Texts laid end to end. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> PackedTexts:
        """View a string or binary column that has no nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """The texts as a binary column."""
        buffers = [
            pa.py_buffer(np.ascontiguousarray(part))
            for part in (self.bounds, self.data)
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, [None, *buffers]
        )

    def translate(self, table: bytes) -> PackedTexts:
        """Replace every byte by its entry in a table."""
        return PackedTexts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.bounds
        )

    def words(self, word_bytes: bytes = NON_SPACE_MASK) -> WordSpans:
        """The maximal runs of word bytes in each text."""
        inside = self.translate(word_bytes).data.view(bool)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


class WordSpans(NamedTuple):
    """Byte spans of words. Those of text ``i`` are numbers ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        hashes = hash_spans(self.data, self.starts, self.ends)
        # A polynomial hash collides on some long, regular strings.
        for word in np.flatnonzero(self.ends - self.starts > _LONG_WORD_BYTES):
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """At each word, a hash of the next ``size`` words of its text, and how many there are."""
        hashes = np.append(self.hashes(), np.zeros(size, np.uint64))
        count = len(self.starts)
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(count)
        folded = np.zeros(count, np.uint64)
        for step in range(size):
            folded *= np.uint64(_HASH_BASE)
            folded += hashes[step : step + count] * (left > step)
        return mix64(folded), np.minimum(left, size)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of byte spans. Equal bytes get equal hashes wherever they lie."""
    powers = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=sums[1:])
    shifted = (sums[ends] - sums[starts]) * powers[len(data) - starts]
    shifted *= np.uint64(pow(_HASH_BASE, -len(data), 2**64))
    return mix64(shifted + (ends - starts).astype(np.uint64))


def lengths_to_bounds(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where runs of the given lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers in each run; 0 for an empty run."""
    return np.diff(lengths_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first always does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    follows = ~is_run_start(values[order])
    repeated = np.empty(len(values), bool)
    repeated[order] = follows | np.roll(follows, -1)
    return repeated


def lookup_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A list column with one list per run."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices with about ``size`` bytes of ``text``."""
    for batch in batches:
        bounds = lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows = min(
                int(np.searchsorted(bounds, bounds[start] + size)) - start, CHUNK_ROWS
            )
            yield batch.slice(start, rows)
            start += rows


def is_group_start(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Whether each row's keys differ from those of the row before it; the first row's do."""
    changes = np.arange(batch.num_rows) == 0
    for key in keys:
        changes[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return changes


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut sorted batches so that no group is divided. The caller bounds the size of groups."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*held, batch])
        last = np.flatnonzero(is_group_start(batch, keys))[-1]
        if last:
            yield batch.slice(0, last)
        held = [batch.slice(last)]
    yield from held


def map_words(
    batches: Iterable[pa.RecordBatch], compute: Callable[[pa.Array], pa.Array]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array]]:
    """Apply a costly function to the words of texts, once per word that the task has not yet met.

    Yields chunks with the bounds of each text's words and one result per word. White space at the
    edge of a text gives an empty word.
    """
    known: list[pa.Array] = []
    results: list[pa.Array] = []
    for chunk in split_batches(batches, WORD_CHUNK_BYTES):
        words = pc.ascii_split_whitespace(chunk["text"])
        seen = sum(map(len, known))
        encoded = pa.concat_arrays([*known, words.flatten()]).dictionary_encode()
        values = pa.concat_arrays([*results, compute(encoded.dictionary[seen:])])
        yield chunk, words.offsets.to_numpy(), values.take(encoded.indices[seen:])
        fits = encoded.dictionary.nbytes + values.nbytes <= WORD_CACHE_BYTES
        known, results = ([encoded.dictionary], [values]) if fits else ([], [])
