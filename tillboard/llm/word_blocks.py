"""Dictionary-encoded word blocks for fast n-gram extraction, at a third of the raw text size."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillboard.llm.frames import DOCUMENT_KEY, Batches, ColumnBatches
from tillboard.llm.hash_arrays import compress_ints, decompress_ints
from tillboard.llm.texts import (
    NON_SPACE_MASK,
    PackedTexts,
    split_batches,
    to_list_array,
    mix64,
    is_run_start,
)

BLOCK_SCHEMA = (
    "documents array<struct<doc_id: long, text_hash: long, language: long, length: long>>,"
    " positions long, vocabulary binary, words binary"
)

# Sentence punctuation, treated as a word delimiter like whitespace.
PUNCTUATION = b'.,;:!?"()'

# Scripts written without spaces. Each character is treated as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# Large arrays are processed in batches that fit in the CPU cache.
BATCH_SIZE = 2**15

_BOUNDARY_HASH = 1
_WORD_BYTE_MASK = bytes(
    NON_SPACE_MASK[byte] and byte not in PUNCTUATION for byte in range(256)
)


class NGrams(NamedTuple):
    """A block's distinct n-grams of one size, sorted by hash.

    ``at`` holds the index of the n-gram ending at each position. ``suffix`` and ``context`` index
    the (n-1)-grams obtained by dropping the first and last word, respectively. Each language has
    one 0-gram, and a word's hash is that 0-gram's hash XORed with the hash of the word's bytes.
    """

    hashes: np.ndarray
    at: np.ndarray
    language: np.ndarray
    suffix: np.ndarray
    context: np.ndarray


class Block:
    """A decoded ``BLOCK_SCHEMA`` row.

    Each text is padded with ``order - 1`` leading boundary tokens and one trailing boundary token.
    """

    def __init__(self, row: pa.RecordBatch, order: int) -> None:
        self.order = order
        self.documents = pa.RecordBatch.from_struct_array(row["documents"].flatten())
        self.lengths = self.documents["length"].to_numpy()
        self._vocabulary = decompress_ints(row["vocabulary"][0].as_py()).astype(
            np.uint64
        )
        self._words = decompress_ints(row["words"][0].as_py())

    def hashes(self, size: int) -> np.ndarray:
        """Return a hash of the language and the ``size`` words ending at each position."""
        hashes = np.empty(len(self._words), np.uint64)
        padded_ids = np.append(self._words[len(hashes) - size + 1 :], self._words)
        for start in range(0, len(hashes), BATCH_SIZE):
            ngram_hashes = word_hashes = self._vocabulary[
                padded_ids[start : start + BATCH_SIZE + size - 1]
            ]
            for step in range(1, size):
                ngram_hashes = mix64(3 * ngram_hashes[:-1] + word_hashes[step:])
            hashes[start : start + BATCH_SIZE] = ngram_hashes
        return hashes

    def grams(self, max_size: int) -> list[NGrams]:
        """Return the n-grams of every size from 0 to ``max_size``."""
        language_hashes = mix64(self.documents["language"].to_numpy())
        languages, codes = np.unique(language_hashes, return_inverse=True)
        language_ids = np.arange(len(languages), dtype=np.int32)
        zero_grams = NGrams(
            languages,
            np.repeat(language_ids[codes], self.lengths),
            language_ids,
            language_ids,
            language_ids,
        )

        hashes, codes, _ = _factorize(self._vocabulary)
        ngram_ids = codes[self._words]
        word_languages = np.empty(len(hashes), np.int32)
        word_languages[ngram_ids] = zero_grams.at
        levels = [
            zero_grams,
            NGrams(hashes, ngram_ids, word_languages, word_languages, word_languages),
        ]
        for size in range(2, max_size + 1):
            (hashes, ngram_ids, positions), lower_order_ids = (
                _factorize(self.hashes(size)),
                levels[-1].at,
            )
            levels.append(
                NGrams(
                    hashes,
                    ngram_ids,
                    zero_grams.at[positions],
                    lower_order_ids[positions],
                    lower_order_ids[positions - 1],
                )
            )
        return levels


def encode_blocks(batches: Batches, order: int, block_words: int) -> ColumnBatches:
    """Encode texts as ``BLOCK_SCHEMA`` rows of about ``block_words`` words, keeping texts whole."""
    for documents, hashes in _hash_words(batches, order, block_words):
        encoded = pa.array(hashes).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary.to_numpy()
        # Assign small IDs to frequent words for better compression.
        frequency_order = np.lexsort([vocabulary, -np.bincount(word_ids)])
        yield {
            "documents": to_list_array(
                documents.to_struct_array(), np.array([0, len(documents)])
            ),
            "positions": [len(word_ids)],
            "vocabulary": [compress_ints(vocabulary[frequency_order])],
            "words": [
                compress_ints(np.argsort(frequency_order).astype(np.uint32)[word_ids])
            ],
        }


def _hash_words(
    batches: Batches, order: int, block_words: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    documents, hashes = [], []
    for chunk in split_batches(batches, max(block_words // 8, 1)):
        spaced_texts = pc.replace_substring_regex(
            chunk["text"], UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
        words = PackedTexts.of(spaced_texts).words(_WORD_BYTE_MASK)
        boundaries = np.append(
            np.repeat(words.bounds[:-1], order - 1), words.bounds[1:]
        )
        lengths = np.diff(words.bounds) + order
        language_hashes = np.repeat(mix64(chunk["language"].to_numpy()), lengths)
        hashes.append(
            np.insert(words.hashes(), boundaries, _BOUNDARY_HASH) ^ language_hashes
        )
        metadata = chunk.select([*DOCUMENT_KEY, "language"])
        documents.append(metadata.append_column("length", pa.array(lengths)))
        if sum(map(len, hashes)) >= block_words:
            yield pa.concat_batches(documents), np.concatenate(hashes)
            documents, hashes = [], []
    if documents:
        yield pa.concat_batches(documents), np.concatenate(hashes)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique values, the inverse indices, and one input position per unique value."""
    order = np.argsort(values)
    run_starts = is_run_start(values[order])
    codes = np.empty(len(values), np.int32)
    positions = order[run_starts]
    codes[order] = np.cumsum(run_starts, dtype=np.int32) - 1
    return values[positions], codes, positions
