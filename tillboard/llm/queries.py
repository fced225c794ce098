"""Queries that run each operator on a corpus directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Results contain digests
instead of texts and token ids, so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.llm.decontamination import find_overlaps
from tillboard.llm.frames import read_table
from tillboard.llm.language_id import identify_languages, train_trigram_model
from tillboard.llm.minhash import MinHashConfig
from tillboard.llm.near_duplicates import find_near_duplicates
from tillboard.llm.packing import decompose_documents, assign_sequence_ids
from tillboard.llm.pii import default_detector, detect_pii
from tillboard.llm.quality import score_quality
from tillboard.llm.repeats import remove_repeats
from tillboard.llm.token_counts import count_tokens, read_vocabulary
from tillboard.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity, train_toxicity

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 200-byte substrings that repeat in the corpus and summarise the result per document."""
    return remove_repeats(read_table(spark, source, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of those marked ``certain``."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    certain_spans = F.filter("spans", lambda span: span["certain"])
    detections = detect_pii(
        read_table(spark, source, "documents"), default_detector(spark)
    )
    return detections.select(
        "doc_id",
        *map(count_spans, ["email", "ip", "card", "phone"]),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents at 80% similarity of four-word shingles."""
    documents = read_table(spark, source, "documents")
    return find_near_duplicates(documents, MinHashConfig(shingle_words=4, percent=80))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, perplexity and ``kept`` flag."""
    return score_quality(read_table(spark, source, "documents"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% of held-out labels."""
    documents = read_table(spark, source, "documents")
    model = train_toxicity(documents, training_labels(spark, source))
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, source, "labels").filter(~_is_held_out())


def page_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each page's language using a trigram model trained on all documents."""
    model = train_trigram_model(read_table(spark, source, "documents"))
    return identify_languages(read_table(spark, source, "pages"), model)


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    vocabulary = read_vocabulary(_tokenizer_path(tokenizer_dir, COUNTING_VOCABULARY))
    return count_tokens(read_table(spark, source, "documents"), vocabulary)


def packed_sequences(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the chunks of all documents into sequences of at most 2,048 tokens."""
    chunks = training_pieces(read_table(spark, source, "documents"), tokenizer_dir)
    return assign_sequence_ids(chunks.drop("ids"))


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks, each with its token ``ids`` and their checksum."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    chunks = decompose_documents(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, max_length=2048, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
