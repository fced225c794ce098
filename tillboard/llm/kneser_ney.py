"""Per-language interpolated modified Kneser-Ney word models (Chen and Goodman, 1998).

No words or n-grams are pruned, so a model grows with its corpus and stays distributed. It is stored
as sorted hash arrays: each block of texts holds the corpus totals for its own n-grams. Totals are
aggregated from the highest order down, since each order's counts derive from the next higher one.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillboard.llm.frames import (
    Batches,
    ColumnBatches,
    Store,
    StoreParts,
    bucketed,
    map_batches,
    iter_single_row_batches,
    workspace,
)
from tillboard.llm.hash_arrays import (
    HashCounts,
    KeyFilter,
    materialize_counts,
    read_totals,
    sum_by_hash,
)
from tillboard.llm.texts import lengths_to_bounds, concat_ranges
from tillboard.llm.word_blocks import BATCH_SIZE, BLOCK_SCHEMA, Block, encode_blocks
from tillboard.operators.joins import hint_shuffle_join

ORDER = 2

# Words per block; a shard covers a quarter as many. This bounds memory usage per task.
BLOCK_WORDS = 2**21

# Sentinel n-gram size for unigrams pooled across all languages.
_POOLED_LANGUAGE = -1

# Number of aggregation sweeps for unigrams and for higher-order n-grams.
_WORD_SWEEPS, _SWEEPS = 2, 6

# An n-gram that is also a context stores its own count, the sum of its successors' counts, and the
# number of successors with a count of 1, 2, 3, 4 and 5+. Size 0 also stores those five bins for
# each longer context size.
_COUNT_BINS = 5

PERPLEXITY_COLUMNS = ["in_context", "alone", "pooled"]
_SCORES_SCHEMA = ", ".join(
    [
        "doc_id long, text_hash long, language long",
        *(f"{name} double" for name in PERPLEXITY_COLUMNS),
    ]
)


def log_perplexities(
    texts: DataFrame, store: Store, order: int = ORDER, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Train a model for each 64-bit ``language`` key and use it to score each row's ``text``.

    Returns ``DOCUMENT_KEY``, ``language`` and three log perplexities in nats per word, counting the
    end of a text as its last word. Scoring uses leave-one-out counts so that gibberish cannot
    inflate its own probability.

    * ``in_context`` uses the full model.
    * ``alone`` uses the unigram model. It is based on continuation counts (the number of distinct
      preceding words), so duplicate texts do not affect it.
    * ``pooled`` uses those counts pooled across all languages, with add-one smoothing.

    ``block_words`` affects performance only, never the result.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    encode = partial(encode_blocks, order=order, block_words=block_words)
    encoded = map_batches(texts, encode, BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    with bucketed(texts.sparkSession, "block") as write_bucketed:
        blocks = write_bucketed(encoded)
        num_positions = blocks.agg(F.sum("positions")).first()[0] or 1
        shards = math.ceil(4 * num_positions / block_words)
        totals = {
            order: _compute_ngram_totals(blocks, order, order, shards, write_bucketed)
        }
        for size in [*range(order - 1, -1, -1), _POOLED_LANGUAGE]:
            required_sizes = [size + 1] if size > 0 else range(1, order)
            blocks_with_totals = _with_ngram_totals(
                blocks, {n: totals[n] for n in required_sizes}
            )
            totals[size] = _compute_ngram_totals(
                blocks_with_totals, size, order, shards, write_bucketed
            )
        score = partial(_score_perplexity, order=order)
        return store(
            map_batches(_with_ngram_totals(blocks, totals), score, _SCORES_SCHEMA)
        )


def _with_ngram_totals(blocks: DataFrame, totals: dict[int, DataFrame]) -> DataFrame:
    """Join each block to its n-gram totals, which have one row per block, size and sweep.

    Totals are bucketed by block, which avoids a shuffle that would write a second copy to disk.
    """
    df = blocks.withColumn("model", F.array())
    for size, totals_df in totals.items():
        part = F.struct(F.lit(size).alias("size"), "sweep", "totals")
        parts = totals_df.groupBy("block").agg(
            F.sort_array(F.collect_list(part)).alias("parts")
        )
        df = df.join(hint_shuffle_join(parts), "block")
        df = df.withColumn("model", F.concat("model", "parts")).drop("parts")
    return df


def _compute_ngram_totals(
    blocks: DataFrame, size: int, order: int, shards: int, store: StoreParts
) -> DataFrame:
    """Compute corpus totals for one n-gram size from blocks joined to their higher-order totals."""
    sum_counts = partial(
        sum_by_hash, width=_num_count_columns(size, order), shards=shards, store=store
    )
    if size == order:
        return sum_counts(
            blocks, partial(_count_highest_order, order=order), sweeps=_SWEEPS
        )
    count = (
        _count_pooled
        if size == _POOLED_LANGUAGE
        else partial(_count_continuations, size=size)
    )
    if size > 1:
        with workspace(blocks.sparkSession) as temp_store:
            return sum_counts(
                *materialize_counts(blocks, partial(count, order=order), temp_store),
                sweeps=_SWEEPS,
            )

    # Recompute unigram counts in each sweep: storing them would use more disk than their shuffle.
    def count_filtered(row: pa.RecordBatch, wanted: KeyFilter) -> HashCounts:
        hashes, counts = count(row, order=order)
        mask = wanted(hashes)
        return hashes[mask], counts[mask]

    return sum_counts(blocks, count_filtered, sweeps=_WORD_SWEEPS if size else 1)


class _BlockModel:
    """A block's n-grams and their corpus totals for the sizes aggregated so far."""

    def __init__(self, row: pa.RecordBatch, order: int, max_size: int) -> None:
        self.block = Block(row, order)
        self.grams = self.block.grams(max_size)
        self.totals, self._first = {}, {}
        parts = row["model"][0].as_py()
        for size in {part["size"] for part in parts}:
            sweeps = (part["totals"] for part in parts if part["size"] == size)
            self.totals[size], self._first[size] = read_totals(
                sweeps, _num_count_columns(size, order)
            )

    def own_totals(self, size: int) -> np.ndarray:
        """Return totals for the n-grams that first occur in this block, and 0 for the rest."""
        return self.totals[size] * self._first[size]

    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, language-independent word hashes and each word's index into them.

        The first hash is 0, a sentinel key for the total count of all words.
        """
        languages, words = self.grams[:2]
        word_hashes = np.insert(words.hashes ^ languages.hashes[words.language], 0, 0)
        hashes, word_indices = np.unique(word_hashes, return_inverse=True)
        return hashes, word_indices[1:]

    def pooled_log_perplexities(self) -> np.ndarray:
        """Return each text's mean word surprisal, using counts pooled across languages."""
        counts = self.totals[_POOLED_LANGUAGE][0]
        return self._means(np.log(counts[0] / counts[self.spellings()[1]]), size=1)

    def log_perplexities(self, size: int) -> np.ndarray:
        """Return each text's mean surprisal for n-grams of ``size``, using leave-one-out counts."""
        is_observed = self.totals[size][0] > 0
        chunks = np.array_split(
            np.arange(len(is_observed)), len(is_observed) // BATCH_SIZE + 1
        )
        smoothing = {n: self._smoothing(n) for n in range(1, size + 1)}
        probabilities = [
            self._probability(size, chunk, is_observed[chunk], smoothing)
            for chunk in chunks
        ]
        return self._means(-np.log(np.concatenate(probabilities)), size)

    def _probability(
        self,
        size: int,
        indices: np.ndarray,
        held_out: np.ndarray,
        smoothing: dict[int, tuple],
    ) -> np.ndarray:
        ngrams = self.grams[size]
        count = self.totals[size][0][indices]
        if size == 0:
            return 1 / (count + 1)
        backoff_prob = self._probability(
            size - 1, ngrams.suffix[indices], held_out & (count == 1), smoothing
        )
        (discounts, backoff_mass), context = smoothing[size], ngrams.context[indices]
        adjusted_count = count - held_out
        language = ngrams.language[indices]
        discount, adjusted_discount = (
            discounts[np.minimum(n, 3), language] for n in (count, adjusted_count)
        )
        total = self.totals[size - 1][1][context] - held_out
        mass = (
            adjusted_count
            - adjusted_discount
            + (backoff_mass[context] - discount + adjusted_discount) * backoff_prob
        )
        return np.where(total > 0, mass / np.maximum(total, 1), backoff_prob)

    def _means(self, surprisal: np.ndarray, size: int) -> np.ndarray:
        surprisal = surprisal[self.grams[size].at]
        lengths = self.block.lengths
        surprisal[_leading_boundaries(self.block)] = 0
        return np.add.reduceat(surprisal, lengths_to_bounds(lengths)[:-1]) / (
            lengths - self.block.order + 1
        )

    def _smoothing(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return discounts by count (0 to 3) and language, and the backoff mass per context."""
        count_of_counts = self.totals[0][2 + (size - 1) * _COUNT_BINS :][:4]
        counts = np.arange(1, 4)[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            base_discount = count_of_counts[0] / (
                count_of_counts[0] + 2 * count_of_counts[1]
            )
            estimates = (
                counts
                - (counts + 1)
                * base_discount
                * count_of_counts[1:]
                / count_of_counts[:-1]
            )
        discounts = np.where(
            (estimates > 0) & (estimates < counts), estimates, counts / 2
        )
        n1, n2, *n3_plus = self.totals[size - 1][2 : 2 + _COUNT_BINS]
        backoff_mass = (
            discounts[:, self.grams[size - 1].language] * [n1, n2, sum(n3_plus)]
        ).sum(axis=0)
        return np.insert(discounts, 0, 0, axis=0), backoff_mass


def _num_count_columns(size: int, order: int) -> int:
    if size in (order, _POOLED_LANGUAGE):
        return 1
    return 2 + _COUNT_BINS * (order if size == 0 else 1)


def _leading_boundaries(block: Block) -> np.ndarray:
    """Return the start padding positions, which provide context but are not counted or predicted."""
    return concat_ranges(
        lengths_to_bounds(block.lengths)[:-1],
        np.full(len(block.lengths), block.order - 1),
    )


def _count_highest_order(
    row: pa.RecordBatch, wanted: KeyFilter, order: int
) -> HashCounts:
    block = Block(row, order)
    hashes = block.hashes(order)
    unique_hashes, counts = np.unique(hashes[wanted(hashes)], return_counts=True)
    padding_hashes = hashes[_leading_boundaries(block)]
    np.subtract.at(
        counts, unique_hashes.searchsorted(padding_hashes[wanted(padding_hashes)]), 1
    )
    return unique_hashes, counts


def _count_continuations(row: pa.RecordBatch, size: int, order: int) -> HashCounts:
    """Count lower-order n-grams by distinct preceding words rather than by occurrences."""
    model = _BlockModel(row, order, size + 1 if size else order - 1)
    hashes = model.grams[size].hashes
    higher_order = model.grams[size + 1]
    counts = model.own_totals(size + 1)[0]
    owned_indices = np.flatnonzero(counts)
    counts = counts[owned_indices]
    context = higher_order.context[owned_indices].astype(np.int64)
    bin_indices = context * _COUNT_BINS + np.minimum(counts, _COUNT_BINS) - 1
    columns = [
        np.bincount(higher_order.suffix[owned_indices], minlength=len(hashes)),
        np.bincount(context, counts, len(hashes)).astype(np.int64),
        np.bincount(bin_indices, minlength=len(hashes) * _COUNT_BINS).reshape(
            -1, _COUNT_BINS
        ),
    ]
    if size == 0:
        columns += [
            np.bincount(model.grams[n].language, successor_counts).astype(np.int64)
            for n in range(1, order)
            for successor_counts in model.own_totals(n)[2:]
        ]
    return hashes, np.column_stack(columns)


def _count_pooled(row: pa.RecordBatch, order: int) -> HashCounts:
    model = _BlockModel(row, order, 1)
    hashes, word_indices = model.spellings()
    counts = np.bincount(word_indices, model.own_totals(1)[0])
    counts[0] = counts.sum()
    return hashes, counts


def _score_perplexity(batches: Batches, order: int) -> ColumnBatches:
    for row in iter_single_row_batches(batches):
        model = _BlockModel(row, order, order)
        documents = model.block.documents
        yield {
            **dict(zip(documents.schema.names, documents.columns)),
            "in_context": model.log_perplexities(order),
            "alone": model.log_perplexities(1),
            "pooled": model.pooled_log_perplexities(),
        }
        del model
