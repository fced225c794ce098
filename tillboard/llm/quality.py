"""Document quality filtering with heuristic rules and per-language perplexity thresholds.

High perplexity indicates garbled, all-caps or shuffled text. Low perplexity indicates boilerplate
that the rules miss because it contains no repeated passages, such as table markup.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    ColumnBatches,
    persist_result,
    select_keyed_texts,
    map_batches,
    workspace,
)
from tillboard.llm.kneser_ney import ORDER, PERPLEXITY_COLUMNS, log_perplexities
from tillboard.llm.texts import (
    NON_SPACE_MASK,
    PackedTexts,
    WordSpans,
    split_batches,
    is_duplicated,
    to_list_array,
    mix64,
    get_segment_ids,
    sum_segments,
)
from tillboard.operators.joins import null_safe_join, salted_join

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Minimum margin between a quartile and its threshold, in log perplexity. Prevents a language with
# few or very similar documents from rejecting everything else.
MIN_REACH = 0.06

# Interquartile range (IQR) multipliers for the lower and upper thresholds, calibrated on labelled
# texts. They are asymmetric because tables score just below prose and garbled text far above it.
BELOW, ABOVE = 1.5, 3.0

# Perplexity is noisy for short texts. Its variance is assumed to double at this word count.
NOISY_WORDS = 50

# Number of LSH keys per sketch, each combining two MinHash values. Two texts with 80% of their
# word 5-grams in common share a key with 98% probability.
_SKETCH_KEYS = 4

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_IS_CHAR_START = bytes(
    NON_SPACE_MASK[byte] and byte >> 6 != 0b10 for byte in range(256)
)
_NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))


def score_quality(
    documents: DataFrame,
    order: int = ORDER,
    iqr_below: float = BELOW,
    iqr_above: float = ABOVE,
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each row of ``doc_id``, ``text`` and ``lang``.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in 5-grams that repeat within the text). ``base_failed`` is true for
    documents with under 10 words, including null or empty texts, or over 20% repeated words.

    Each language model is trained on all documents in that language; null counts as a separate
    language. The inclusive thresholds lie ``iqr_below`` and ``iqr_above`` IQRs beyond the log
    perplexity quartiles of the language's distinct texts, and are widened for short documents. A
    document is ``kept`` if it passes the rules, its ``perplexity`` under the full model is at most
    ``max_perplexity``, and its ``word_perplexity`` under the unigram model is between
    ``min_word_perplexity`` and ``max_word_perplexity``. Only the unigram model has a lower bound,
    because the full model gives any duplicated text a low perplexity. For the same reason, the full
    model's quartiles exclude exact and near duplicates, unless the language has no other texts.

    Quoting another language also raises perplexity, so a document above an upper threshold is kept
    and flagged as ``mixed_languages`` if word counts pooled across languages explain the excess.
    """
    texts = select_keyed_texts(documents, F.xxhash64("lang").alias("language"))
    keys = [*DOCUMENT_KEY, "language"]
    schema = ", ".join(
        [*(f"{name} long" for name in keys + METRIC_COLUMNS), "sketch array<long>"]
    )
    n_words = F.col("n_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )

    def get_quartile(model: str, index: int) -> Column:
        return F.col(f"{model}_quartiles")[index]

    def compute_thresholds(model: str) -> tuple[Column, Column]:
        q1 = get_quartile(model, 0)
        q3 = get_quartile(model, 1)
        noise_scale = F.sqrt(1 + NOISY_WORDS / F.greatest(n_words, F.lit(1)))
        lower_margin, upper_margin = (
            F.greatest(n * (q3 - q1), F.lit(MIN_REACH)) for n in (iqr_below, iqr_above)
        )
        return q1 - lower_margin * noise_scale, q3 + upper_margin * noise_scale

    ngram_score, unigram_score, pooled_score = map(F.col, PERPLEXITY_COLUMNS)
    (_, ngram_max), (unigram_min, unigram_max) = compute_thresholds(
        "in_context"
    ), compute_thresholds("alone")
    excess = F.greatest(ngram_score - ngram_max, unigram_score - unigram_max)
    pooling_gain = (unigram_score - get_quartile("alone", 1)) - (
        pooled_score - get_quartile("pooled", 1)
    )
    is_mixed = (excess > 0) & (excess <= pooling_gain)

    with workspace(documents.sparkSession) as store:
        scores = log_perplexities(texts, store, order)
        metrics = store(map_batches(texts, _compute_metrics, schema))
        quartiles = _perplexity_quartiles(scores, _find_unique_texts(metrics))
        scores_with_quartiles = salted_join(
            scores.dropDuplicates(keys), quartiles, ["language"]
        )
        return persist_result(
            null_safe_join(metrics, scores_with_quartiles, keys).select(
                "doc_id",
                *METRIC_COLUMNS,
                fails_rules.alias("base_failed"),
                (
                    ~fails_rules
                    & (unigram_score >= unigram_min)
                    & ((excess <= 0) | is_mixed)
                ).alias("kept"),
                F.exp(ngram_score).alias("perplexity"),
                F.exp(ngram_max).alias("max_perplexity"),
                F.exp(unigram_score).alias("word_perplexity"),
                F.exp(unigram_min).alias("min_word_perplexity"),
                F.exp(unigram_max).alias("max_word_perplexity"),
                is_mixed.alias("mixed_languages"),
            )
        )


def _perplexity_quartiles(scores: DataFrame, unique_texts: DataFrame) -> DataFrame:
    def compute_quartiles(values: Column) -> Column:
        # Rounding leaves a few thousand distinct values, so exact percentiles need little memory.
        return F.percentile(F.round(values, 3), [0.25, 0.75])

    ngram_score, unigram_score, pooled_score = map(F.col, PERPLEXITY_COLUMNS)
    unique_quartiles = compute_quartiles(F.when(F.col("uncopied"), ngram_score))
    text_keys = ["language", "text_hash"]
    return (
        scores.dropDuplicates(text_keys)
        .join(unique_texts.withColumn("uncopied", F.lit(True)), text_keys, "left")
        .groupBy("language")
        .agg(
            F.coalesce(unique_quartiles, compute_quartiles(ngram_score)).alias(
                "in_context_quartiles"
            ),
            compute_quartiles(unigram_score).alias("alone_quartiles"),
            compute_quartiles(pooled_score).alias("pooled_quartiles"),
        )
    )


def _find_unique_texts(metrics: DataFrame) -> DataFrame:
    """Return the texts that share no sketch key with another row in the same language."""
    return (
        metrics.select(
            "language", "text_hash", F.posexplode("sketch").alias("place", "key")
        )
        .groupBy("language", "place", "key")
        .agg(F.min("text_hash").alias("text_hash"), F.count("*").alias("rows"))
        .filter(F.col("rows") == 1)
        .groupBy("language", "text_hash")
        .agg(F.count("*").alias("own_keys"))
        .filter(F.col("own_keys") == _SKETCH_KEYS)
        .drop("own_keys")
    )


def _compute_metrics(batches: Batches) -> ColumnBatches:
    for chunk in split_batches(batches):
        texts = PackedTexts.of(chunk["text"])
        words = texts.words()
        ngram_hashes, ngram_sizes = words.windows(REPEAT_WORDS)
        yield {
            **{name: chunk[name] for name in (*DOCUMENT_KEY, "language")},
            "n_words": np.diff(words.bounds),
            "word_chars": sum_segments(*texts.translate(_IS_CHAR_START)),
            "n_symbols": sum_segments(*texts.translate(_IS_SYMBOL)),
            "n_dup_lines": _count_duplicate_lines(texts.words(_NOT_NEWLINE), words),
            "n_repeat_words": _count_repeated_words(
                ngram_hashes, ngram_sizes, words.bounds
            ),
            "sketch": _compute_sketches(ngram_hashes, words.bounds),
        }


def _count_duplicate_lines(lines: WordSpans, words: WordSpans) -> np.ndarray:
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    _, first_indices = np.unique(
        lines.hashes() ^ mix64(get_segment_ids(lines.bounds)), return_index=True
    )
    has_word[first_indices] = False
    return sum_segments(has_word, lines.bounds)


def _count_repeated_words(
    ngram_hashes: np.ndarray, ngram_sizes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    is_repeat_start = is_duplicated(ngram_hashes ^ mix64(get_segment_ids(bounds))) & (
        ngram_sizes == REPEAT_WORDS
    )
    in_repeat = np.any(
        [np.roll(is_repeat_start, shift) for shift in range(REPEAT_WORDS)], axis=0
    )
    return sum_segments(in_repeat, bounds)


def _compute_sketches(ngram_hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    has_words = np.diff(bounds) > 0
    minhashes = np.zeros((len(has_words), 2 * _SKETCH_KEYS), np.uint64)
    for i, multiplier in enumerate(mix64(np.arange(2 * _SKETCH_KEYS)) | np.uint64(1)):
        minhashes[has_words, i] = np.minimum.reduceat(
            ngram_hashes * multiplier, bounds[:-1][has_words]
        )
    keys = mix64(minhashes[:, ::2]) + minhashes[:, 1::2]
    return to_list_array(
        keys.ravel().view(np.int64), np.arange(len(bounds)) * _SKETCH_KEYS
    )
