"""Detect and remove benchmark contamination in training documents. No Python runs on executors.

Words are sequences of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased.
An item's n-grams are its sequences of ``window`` consecutive words. A shorter item is a single
n-gram, unless it has no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.llm.frames import (
    DOCUMENT_KEY,
    persist_result,
    select_keyed_texts,
    sanitize_text,
    join_document_results,
)
from tillboard.llm.spans import replace_spans, with_previous_max_end

WINDOW_WORDS = 10

# Broadcast the n-gram table up to this size. Larger benchmarks use a shuffle join.
BROADCAST_THRESHOLD_BYTES = 128 * 2**20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_ROW_BYTES = 96


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Compute each input row's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching n-gram), ``spans`` (the
    matches, as ``start`` and exclusive ``end`` word offsets) and ``item_ids`` (distinct, sorted
    strings). Null texts have no words. Items with a null ID produce matches but are not listed, and
    duplicate items count once. An empty benchmark produces no matches.
    """
    overlaps = _compute_overlaps(documents, benchmark, window, broadcast_bytes)
    exploded = overlaps.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded.select("doc_id", "n_words", "n_hit", "spans", "item_ids")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram, preserving all columns."""
    joined, overlap = join_document_results(
        documents, _find_contaminated(documents, benchmark, window)
    )
    return joined.filter(overlap.isNull()).drop(overlap)


def remove_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with matched words and their trailing separators removed from ``text``.

    Texts without a match, including nulls, are unchanged.
    """
    joined, overlap = join_document_results(
        documents, _find_contaminated(documents, benchmark, window)
    )
    leading_separators = F.regexp_extract(sanitize_text(), f"^[{_SEPARATORS}]*", 0)
    words = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
    )
    cleaned_text = F.concat(
        leading_separators,
        replace_spans(words, overlap["spans"], lambda span: F.lit("")),
    )
    text = F.when(overlap.isNotNull(), cleaned_text).otherwise(F.col("text"))
    return joined.withColumn("text", text).drop(overlap)


def _find_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the contaminated documents, persisted so Spark knows their size when planning joins."""
    overlaps = _compute_overlaps(
        documents, benchmark, window, BROADCAST_THRESHOLD_BYTES
    )
    return persist_result(
        overlaps.filter(F.size("spans") > 0).select(*DOCUMENT_KEY, "spans")
    )


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    ngrams = persist_result(_benchmark_ngrams(benchmark, window))
    row_bytes = (
        _ROW_BYTES + F.octet_length("gram") + F.octet_length(F.to_json("item_ids"))
    )
    total_bytes, lengths = ngrams.agg(
        F.sum(row_bytes), F.collect_set("gram_words")
    ).first()
    ngrams = (
        F.broadcast(ngrams)
        if (total_bytes or 0) <= broadcast_bytes
        else ngrams.hint("merge")
    )

    # Join on the hash, then compare the text to rule out collisions. A plain equality would add the
    # text to the join key, so it would be built for every window instead of only for hash matches.
    windows = _document_windows(documents, sorted(lengths) or [window])
    words_match = F.array_contains(F.array("window"), F.col("gram"))
    join_condition = (F.col("window_hash") == F.col("gram_hash")) & words_match
    is_match = F.col("gram").isNotNull()
    span = F.struct("start", (F.col("start") + F.col("gram_words")).alias("end"))

    def add_span_coverage(acc: Column, next_span: Column) -> Column:
        uncovered_start = F.greatest(next_span["start"], next_span["reach"])
        return acc + F.greatest(next_span["end"] - uncovered_start, F.lit(0))

    return (
        windows.join(ngrams, join_condition, "left")
        .filter(is_match | F.col("first"))
        .groupBy(*DOCUMENT_KEY, F.col("n_words").cast("long").alias("n_words"))
        .agg(
            F.count_if("first").alias("copies"),
            F.sort_array(F.collect_set(F.when(is_match, span))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn(
            "n_hit",
            F.aggregate(
                with_previous_max_end(F.col("spans")), F.lit(0), add_span_coverage
            ).cast("long"),
        )
    )


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct n-gram with its hash, word count and the IDs of items containing it."""
    last_start = F.greatest(F.size("words") - window, F.lit(0))
    words = F.slice("words", F.col("start") + 1, window)
    return (
        benchmark.select(
            F.col("item_id").cast("string"), _words(sanitize_text()).alias("words")
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .groupBy(
            _window_hash(window).alias("gram_hash"),
            F.array_join(words, " ").alias("gram"),
            F.size(words).alias("gram_words"),
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _document_windows(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """Generate sliding word windows of each length, flagging one row per document as ``first``."""
    last_start = F.greatest(F.size("words") - lengths[0], F.lit(0))
    hashes = F.array(*map(_window_hash, lengths))
    words = F.slice("words", F.col("start") + 1, F.lit(lengths)[F.col("shape")])
    return (
        select_keyed_texts(documents)
        .select(*DOCUMENT_KEY, _words(F.col("text")).alias("words"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .select("*", F.posexplode(hashes).alias("shape", "window_hash"))
        .select(
            *DOCUMENT_KEY,
            "start",
            "window_hash",
            F.size("words").alias("n_words"),
            F.array_join(words, " ").alias("window"),
            ((F.col("start") == 0) & (F.col("shape") == 0)).alias("first"),
        )
    )


def _words(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _window_hash(length: int) -> Column:
    """Hash ``length`` words beginning at ``start``, or the remaining words if there are fewer."""
    return F.xxhash64(
        *(F.get("words", F.col("start") + offset) for offset in range(length))
    )
