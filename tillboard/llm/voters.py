"""Lexicon and regex labeling functions for toxicity. Each is a weak signal, and many overlap."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.llm.frames import Batches, ColumnBatches, map_batches, workspace
from tillboard.llm.learning import SparseMatrix
from tillboard.llm.texts import (
    ALPHANUMERIC_MASK,
    PackedTexts,
    WordSpans,
    split_batches,
    hash_spans,
    to_list_array,
    lookup_sorted,
    get_segment_ids,
    is_run_start,
)

# Common abusive words, by category and language.
SEED_LEXICONS = {
    "insults": "clown cretin dumb fool idiot idiots imbecile jerk loser moron morons stupid",
    "contempt": "disgusting filth garbage parasite pathetic scum trash vermin vile worthless",
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucking prick shit",
    "german": "abschaum arschloch depp dummkopf scheiße trottel vollidiot",
    "french": "abruti connard crétin imbécile merde ordure salaud",
    "spanish": "cabrón escoria estúpido gilipollas idiota imbécil mierda",
}

# Regexes for abuse that single-word lookups cannot detect.
PATTERNS = {
    "attack": r"(?i)\byou(?:'re| are)? (?:such|nothing but) an? |\bnobody (?:likes|wants) you\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b|\bgo (?:die|to hell)\b",
    "silencing": r"(?i)\bshut (?:up|your)\b|\bget lost\b",
    "masked": r"(?i)\b(?:f\*+c?k|sh[*!1]t|b[*!1]tch|[i1]d[1!][o0]t|m0r[o0]n)",
    "shouting": r"\bYOU(?: [A-Z]{2,})+!",
}

# Words and stems are hashed to terms of this many bits, which bounds the size of every lexicon.
TERM_BITS = 24
STEM_BYTES = (4, 6, 8)

# Thresholds, in hits per 100 words, for a toxic vote and a high-confidence toxic vote.
LOW_RATE, HIGH_RATE = 0.25, 0.75

# A passage is a sliding window of this many words, or the whole text if it is shorter.
PASSAGE_WORDS = 100

# Minimum ratio of a mined term's frequency in toxic texts to its frequency in non-toxic texts.
MIN_LIFT = 8

_MINHASH_SHINGLE_WORDS = 5


class Lexicon(NamedTuple):
    """A set of hashed terms. ``doubtful`` marks a low-confidence lexicon that may be due to chance."""

    terms: np.ndarray
    doubtful: bool = False


class SignalHits(NamedTuple):
    """Per-text signal ``counts``, matched ``terms``, and the ``scale`` converting counts to rates.

    ``peaks`` holds each signal's maximum hits per passage; ``peak_scale`` converts them to rates.
    """

    counts: np.ndarray
    terms: SparseMatrix
    scale: np.ndarray
    peaks: np.ndarray
    peak_scale: np.ndarray


class LabelingFunctions:
    """The labeling functions that vote on toxicity.

    There is one per lexicon and pattern, three on the combined trusted lexicons, and two on passages.
    """

    def __init__(self, mined_lexicons: Mapping[str, Lexicon]) -> None:
        lexicons = {
            name: Lexicon(_extract_word_terms(words))
            for name, words in SEED_LEXICONS.items()
        }
        lexicons.update(mined_lexicons)
        trusted_terms = [
            lexicon.terms for lexicon in lexicons.values() if not lexicon.doubtful
        ]
        lexicons["trusted"] = Lexicon(np.concatenate(trusted_terms))
        self.terms = np.unique(
            np.concatenate([lexicon.terms for lexicon in lexicons.values()])
        )
        self.members = [
            np.isin(self.terms, lexicon.terms) for lexicon in lexicons.values()
        ]
        self.signals = [*PATTERNS, *lexicons]
        # Low-confidence lexicons require two hits, since a single hit could be due to chance.
        self.min_hits = [1] * len(PATTERNS) + [
            1 + lexicon.doubtful for lexicon in lexicons.values()
        ]
        positive_functions = [
            *self.signals,
            "dense",
            "dense_passage",
            "hostile_passage",
        ]
        self.says_toxic = {**dict.fromkeys(positive_functions, True), "quiet": False}

    def hits(self, texts: pa.Array) -> SignalHits:
        """Count each signal's hits per text, both overall and in its densest passage."""
        words = _words(texts)
        word_indices, terms = _extract_terms(words)
        term_indices = lookup_sorted(self.terms, terms)
        word_indices, term_indices = (
            word_indices[term_indices >= 0],
            term_indices[term_indices >= 0],
        )
        text_ids = get_segment_ids(words.bounds)
        lexicon_hits = (
            np.unique(word_indices[mask[term_indices]]) for mask in self.members
        )
        matches = [
            *(_locate_matches(texts, pattern) for pattern in PATTERNS.values()),
            *((text_ids[indices], indices) for indices in lexicon_hits),
        ]
        counts = np.column_stack(
            [np.bincount(rows, minlength=len(texts)) for rows, _ in matches]
        )
        peaks = np.column_stack(
            [_max_passage_hits(rows, indices, len(texts)) for rows, indices in matches]
        )
        term_matrix = SparseMatrix(
            text_ids[word_indices],
            term_indices,
            np.ones(len(word_indices)),
            (len(texts), len(self.terms)),
        )
        # Smooth by adding 100 words, so a single hit in a short text is not overweighted.
        scale = 100 / (np.diff(words.bounds) + 100)
        return SignalHits(
            counts,
            term_matrix,
            scale,
            peaks,
            np.maximum(scale, 100 / (PASSAGE_WORDS + 100)),
        )

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a per-text bitmask of the labeling functions that fire, in ``says_toxic`` order."""
        counts, _, scale, peaks, peak_scale = self.hits(texts)
        rates = counts * scale[:, None]
        peak_rates = peaks * peak_scale[:, None]
        is_dense = (counts[:, -1] > 1) & (rates[:, -1] >= HIGH_RATE)
        has_dense_passage = (peaks[:, -1] > 1) & (peak_rates[:, -1] >= HIGH_RATE)
        has_hostile_passage = (peak_rates[:, : len(PATTERNS)] >= LOW_RATE).any(axis=1)
        is_clean = (rates[:, -1] < LOW_RATE) & ~has_dense_passage & ~has_hostile_passage
        meets_threshold = (rates >= LOW_RATE) & (counts >= self.min_hits)
        vote_matrix = np.column_stack(
            [
                meets_threshold,
                is_dense,
                has_dense_passage,
                has_hostile_passage,
                is_clean,
            ]
        )
        return vote_matrix @ (1 << np.arange(vote_matrix.shape[1]))


def mine_lexicons(labelled: DataFrame, prefix: str) -> dict[str, Lexicon]:
    """Mine lexicons of the words and stems associated with texts labelled ``toxic``.

    Exact and near duplicates count once; otherwise their rare words would all appear significant.
    Terms are bucketed into high and low confidence by log-likelihood ratio, then split in two by
    hash so that the resulting labeling functions can corroborate each other.
    """
    with workspace(labelled.sparkSession) as persist:
        deduplicated = persist(
            map_batches(
                labelled,
                _extract_term_sets,
                "toxic boolean, family long, terms array<int>",
            )
            .groupBy("toxic", "family")
            .agg(F.min("terms").alias("terms"))
        )
        class_counts = F.count_if("toxic").alias("toxic"), F.count_if(
            ~F.col("toxic")
        ).alias("clean")
        n_toxic, n_clean = (
            count + 1 for count in deduplicated.agg(*class_counts).first()
        )

        def log_likelihood_term(count: Column, total: int) -> Column:
            expected = (F.col("toxic") + F.col("clean")) * total / (n_toxic + n_clean)
            return F.coalesce(count * F.log(count / expected), F.lit(0))

        # Ratios arising by chance grow with the log of the number of texts, so it is subtracted below.
        log_likelihood_ratio = log_likelihood_term(
            F.col("toxic"), n_toxic
        ) + log_likelihood_term(F.col("clean"), n_clean)
        selected_terms = (
            deduplicated.select("toxic", F.explode("terms").alias("term"))
            .groupBy("term")
            .agg(*class_counts)
            .filter(F.col("toxic") / n_toxic >= MIN_LIFT * F.col("clean") / n_clean)
            .select(
                "term",
                "toxic",
                (log_likelihood_ratio - math.log(n_toxic + n_clean)).alias("evidence"),
            )
            .filter((F.col("toxic") > 1) & (F.col("evidence") >= -1.5))
            .toArrow()
        )
    terms = selected_terms["term"].to_numpy()
    low_confidence_mask = selected_terms["evidence"].to_numpy() < 3
    return {
        f"{prefix}_{tier}_{bucket_name}": Lexicon(
            terms[(low_confidence_mask == is_low_confidence) & (terms % 4 == bucket)],
            is_low_confidence,
        )
        for tier, is_low_confidence in (("sure", False), ("doubtful", True))
        for bucket, bucket_name in enumerate(
            ["words_a", "stems_a", "words_b", "stems_b"]
        )
    }


def _extract_term_sets(batches: Batches) -> ColumnBatches:
    """Yield each text's distinct terms and one MinHash value, usually shared by near duplicates."""
    for chunk in split_batches(batches):
        words = _words(chunk["text"])
        text_ids, (word_indices, terms) = get_segment_ids(words.bounds), _extract_terms(
            words
        )
        pairs = np.sort(text_ids[word_indices] << TERM_BITS | terms)
        term_text_ids, terms = np.divmod(pairs[is_run_start(pairs)], 2**TERM_BITS)
        minhashes = np.full(len(chunk), np.iinfo(np.int64).max)
        np.minimum.at(
            minhashes, text_ids, words.windows(_MINHASH_SHINGLE_WORDS)[0].view(np.int64)
        )
        offsets = np.searchsorted(term_text_ids, np.arange(len(chunk) + 1))
        yield {
            "toxic": chunk["toxic"],
            "family": minhashes,
            "terms": to_list_array(terms, offsets),
        }


def _locate_matches(texts: pa.Array, pattern: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-text word index of every regex match, in order."""
    rows, word_indices = [], []
    # Arrow quickly finds the few matching texts, but does not return every match offset.
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
        offsets = [
            match.start()
            for match in re.finditer(pattern.encode(), texts[row].as_buffer())
        ]
        starts = PackedTexts.of(texts.slice(row, 1)).words(ALPHANUMERIC_MASK).starts
        rows += [row] * len(offsets)
        word_indices += starts.searchsorted(offsets).tolist()
    return np.array(rows, np.int64), np.array(word_indices, np.int64)


def _max_passage_hits(
    rows: np.ndarray, word_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's maximum hits per passage. Hits must be sorted by row and word index."""
    positions = rows << 32 | word_indices
    peaks = np.zeros(n_texts, np.int64)
    np.maximum.at(
        peaks,
        rows,
        positions.searchsorted(positions + PASSAGE_WORDS) - np.arange(len(rows)),
    )
    return peaks


def _words(texts: pa.Array) -> WordSpans:
    return PackedTexts.of(pc.utf8_lower(texts)).words(ALPHANUMERIC_MASK)


def _extract_terms(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and hashed terms. Whole words get even terms and stems get odd ones."""
    word_indices, size_indices = np.nonzero(
        (words.ends - words.starts)[:, None] > STEM_BYTES
    )
    starts = words.starts[word_indices]
    stem_hashes = hash_spans(
        words.data, starts, starts + np.array(STEM_BYTES)[size_indices]
    )
    terms = (
        np.append(words.hashes(), stem_hashes) >> np.uint64(65 - TERM_BITS)
    ).astype(np.int64) * 2
    terms[len(words.starts) :] += 1
    return np.append(np.arange(len(words.starts)), word_indices), terms


def _extract_word_terms(text: str) -> np.ndarray:
    _, terms = _extract_terms(_words(pa.array([text])))
    return terms[terms % 2 == 0]
