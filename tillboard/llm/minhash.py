"""Shingling, MinHash LSH banding and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillboard.llm.frames import DOCUMENT_KEY, Batches, ColumnBatches
from tillboard.llm.texts import (
    PackedTexts,
    split_batches,
    to_list_array,
    mix64,
    is_run_start,
)

SKETCHES_SCHEMA = (
    "doc_id long, text_hash long, n_bytes long, n_shingles long, digest binary,"
    " bands array<long>, sketch array<long>"
)

# Prune candidates whose estimated similarity is this many standard errors below the threshold.
STANDARD_ERRORS = 6

_LOWERCASE_TABLE = bytes(range(256)).lower()
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``percent``. Texts are ASCII-lowercased and split on ASCII whitespace. A text
    with fewer words than the shingle size yields one shingle, or none if it has no words.

    With the defaults, the false negative rate is about one in two million at the threshold and one
    in seven billion at 85% similarity. A lower threshold needs more bands or fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 6
    sketch_words: int = 16

    @property
    def samples(self) -> int:
        """Length of the MinHash signature."""
        return self.bands * self.band_rows

    @property
    def sketch_bits(self) -> int:
        """Size in bits of the odd sketch, a parity bitmap of the signature."""
        return 64 * self.sketch_words

    def expected_distance(self, jaccard: float) -> float:
        """Return the expected Hamming distance between two sketches at this Jaccard similarity.

        Matching MinHash values cancel out, and each mismatched pair flips two random bits.
        """
        flips = 2 * self.samples * (1 - jaccard)
        return self.sketch_bits / 2 * (1 - math.exp(-2 * flips / self.sketch_bits))

    @property
    def likely_distance(self) -> float:
        """Maximum Hamming distance at which the estimated similarity meets the threshold."""
        return self.expected_distance(self.percent / 100)

    @property
    def possible_distance(self) -> float:
        """Hamming distance above which a candidate pair is pruned."""
        mismatches = self.samples * (1 - self.percent / 100)
        sampling_var = mismatches * self.percent / 100
        sketch_var = 2 * mismatches**2 / self.sketch_bits
        margin = STANDARD_ERRORS * math.sqrt(sampling_var + sketch_var) / self.samples
        return self.expected_distance(self.percent / 100 - margin)

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the exact shingle set of a text."""
        words = text.lower().split()
        size = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(size)))))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def sketch(self, batches: Batches) -> ColumnBatches:
        """Compute each text's shingle count, 128-bit set digest, LSH band keys and odd sketch."""
        multipliers = mix64(np.arange(1, self.samples + 1)).astype(np.uint32) | 1
        position_bits = np.arange(self.samples, dtype=np.uint64) << np.uint64(32)
        for chunk in split_batches(batches):
            texts = PackedTexts.of(chunk["text"]).translate(_LOWERCASE_TABLE)
            shingle_sets = self._hashed_sets(texts)
            signatures = mix64(
                np.stack(
                    [_compute_minhashes(hashes, multipliers) for hashes in shingle_sets]
                )
                | position_bits
            )
            band_keys = signatures.reshape(
                len(shingle_sets), self.bands, self.band_rows
            ).sum(axis=2)
            yield {
                **{name: chunk[name] for name in DOCUMENT_KEY},
                "n_bytes": np.diff(texts.bounds),
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "bands": _to_list_array(band_keys),
                "sketch": _to_list_array(self._fold(signatures)),
            }

    def _hashed_sets(self, texts: PackedTexts) -> list[np.ndarray]:
        words = texts.words()
        hashes, _ = words.windows(self.shingle_words)
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        sorted_hashes = (
            np.sort(hashes[start : start + count])
            for start, count in zip(words.bounds, shingle_counts)
        )
        return [values[is_run_start(values)] for values in sorted_hashes]

    def _fold(self, signatures: np.ndarray) -> np.ndarray:
        """Build an odd sketch for each signature by flipping one bit per MinHash value."""
        flip_counts = np.zeros((len(signatures), self.sketch_bits), np.uint8)
        bit_indices = (signatures % np.uint64(self.sketch_bits)).astype(np.int64)
        bit_indices += np.arange(len(signatures))[:, None] * self.sketch_bits
        np.add.at(flip_counts.reshape(-1), bit_indices.ravel(), np.uint8(1))
        return np.packbits(flip_counts & 1, axis=1)


def _compute_minhashes(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a set, using each odd multiplier as a permutation."""
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    values = hashes.astype(np.uint32) | 1
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = multipliers[:, None] * values[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    values = matrix.view(np.int64)
    return to_list_array(values.ravel(), np.arange(len(values) + 1) * values.shape[1])
