"""Language identification for web pages, based on their text, markup and host.

By Bayes' rule, a language's posterior is proportional to the product of three factors:

* the likelihood of the visible text under a byte trigram model;
* the likelihood of the declared language, learned from what pages in each language declare;
* a hierarchical prior from the host's other pages. The host is smoothed towards its domain, the
  domain towards its TLD, and the TLD towards the whole crawl and its country's language.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.llm.addresses import extract_registered_domain, extract_host, extract_tld
from tillboard.llm.frames import (
    Batches,
    ColumnBatches,
    persist_result,
    map_batches,
    sanitize_text,
    workspace,
)
from tillboard.llm.spans import evaluate_once
from tillboard.llm.texts import (
    PackedTexts,
    split_batches,
    to_list_array,
    get_segment_ids,
)
from tillboard.operators.joins import salted_join

# Country-code TLDs with a single dominant language.
LANGUAGE_TLDS = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

# Bits in a trigram's hash bucket index. A model with all 676 two-letter codes would take 89 MB.
HASH_BUCKET_BITS = 15

_NGRAM_SIZE = 3
_POOLED_WEIGHT = 0.05
_HOST_LEVELS = ["suffix", "domain", "host"]
_LETTER_TRANSLATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()
_CONTENT_TAG = re.compile(r"(?i)<(/?)(main|article)(?=[\s/>])[^<>]*>", re.ASCII)


@dataclass(frozen=True)
class TrigramModel:
    """Per-language log probabilities for each trigram hash bucket."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return a list of per-language log likelihoods for each text.

        Scores are divided by three because each byte appears in three trigrams.
        """
        row_indices, buckets = _hash_trigrams(texts)
        sums = [
            np.bincount(row_indices, log_probs[buckets], len(texts))
            for log_probs in self.log_probabilities
        ]
        bounds = np.arange(len(texts) + 1) * len(self.languages)
        return to_list_array(np.column_stack(sums).ravel() / _NGRAM_SIZE, bounds)


def train_trigram_model(documents: DataFrame) -> TrigramModel:
    """Train a trigram model on every ``text`` whose ``lang`` starts with a two-letter code.

    If there are no such texts, the model's only language is ``und`` (undetermined).
    """

    def count_trigrams(batches: Batches) -> ColumnBatches:
        for chunk in split_batches(batches):
            row_indices, buckets = _hash_trigrams(chunk["text"])
            codes = chunk["language"].dictionary_encode()
            counts = np.bincount(
                codes.indices.to_numpy()[row_indices] << HASH_BUCKET_BITS | buckets
            )
            language, bucket = np.divmod(np.flatnonzero(counts), 2**HASH_BUCKET_BITS)
            yield {
                "code": codes.dictionary.take(language),
                "slot": bucket,
                "n": counts[counts > 0],
            }

    labelled = documents.select(
        _extract_language_code(F.col("lang")).alias("language"),
        sanitize_text().alias("text"),
    )
    bucket_counts = (
        map_batches(labelled.dropna(), count_trigrams, "code string, slot int, n long")
        .groupBy("code", "slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("code")
    )
    codes = bucket_counts["code"].combine_chunks().dictionary_encode()
    languages = codes.dictionary.to_pylist() or ["und"]
    counts = np.zeros((len(languages), 2**HASH_BUCKET_BITS), np.float32)
    counts[codes.indices.to_numpy(), bucket_counts["slot"].to_numpy()] = bucket_counts[
        "n"
    ].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pooled_probs = (probs.sum(axis=0) + 2.0**-HASH_BUCKET_BITS) / (len(languages) + 1)
    return TrigramModel(
        languages, np.log((1 - _POOLED_WEIGHT) * probs + _POOLED_WEIGHT * pooled_probs)
    )


def identify_languages(
    pages: DataFrame, model: TrigramModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict the most likely ``language`` for each row of ``page_id``, ``url`` and ``html``.

    Also returns its posterior as ``confidence``, the text-only prediction as ``text_language``,
    the ``declared_language`` and the ``host``. Each level of the prior weights its parent level
    as ``smoothing`` pages and excludes the page being scored.

    Missing evidence is ignored: a page with null or empty HTML falls back to its URL, and then to
    the crawl-wide prior if that is missing too. Ties are broken alphabetically by language code.
    Duplicate rows are each counted, and other columns are ignored.
    """
    languages = F.lit(model.languages)
    num_languages = len(model.languages)
    zeros = F.array_repeat(F.lit(0.0), num_languages)

    def argmax_language(scores: Column) -> Column:
        return F.element_at(
            languages, F.array_position(scores, F.array_max(scores)).cast("int")
        )

    def score_texts(batches: Batches) -> ColumnBatches:
        for chunk in split_batches(batches):
            texts = pa.array(
                map(content_text, chunk["text"].to_pylist()), pa.large_string()
            )
            yield chunk.append_column("by_text", model.log_likelihoods(texts))

    parsed = pages.select(
        F.col("page_id").cast("long"),
        extract_host(F.col("url")).alias("host"),
        extract_declared_language(sanitize_text("html")).alias("declared"),
        extract_visible_text(sanitize_text("html")).alias("text"),
    )
    schema = "page_id long, host string, declared string, by_text array<double>"
    has_text = F.array_min("by_text") < 0
    votes_agg = F.array(*(F.sum(F.col("votes")[i]) for i in range(num_languages)))

    with workspace(pages.sparkSession) as store:
        page_votes = F.when(has_text, _softmax(F.col("by_text"))).otherwise(zeros)
        scored_pages = store(
            map_batches(parsed, score_texts, schema).withColumn("votes", page_votes)
        )
        site_votes = store(
            scored_pages.groupBy("host", "declared").agg(votes_agg.alias("votes"))
        )
        crawl_votes = [total or 0.0 for total in site_votes.agg(votes_agg).first()[0]]

        prior = _smooth_votes(
            F.lit(crawl_votes),
            F.array_repeat(F.lit(1 / num_languages), num_languages),
            smoothing,
        )
        prior = _apply_country_prior(prior, languages)
        for level in _HOST_LEVELS:
            prior = _smooth_votes(F.coalesce(f"{level}_votes", zeros), prior, smoothing)
        scores = F.zip_with(
            prior, "by_text", lambda prob, log_likelihood: F.log(prob) + log_likelihood
        )
        scores = F.zip_with(scores, F.coalesce("by_markup", zeros), lambda x, y: x + y)

        markup_scores = F.broadcast(
            _declared_language_log_likelihoods(
                site_votes, votes_agg, model.languages, smoothing
            )
        )
        host_votes = _aggregate_host_votes(site_votes, votes_agg)
        posterior = F.col("posterior")
        return persist_result(
            salted_join(
                scored_pages, host_votes, ["host"], "left", spread_by=["page_id"]
            )
            .join(markup_scores, "declared", "left")
            .withColumn("posterior", _softmax(scores))
            .select(
                "page_id",
                argmax_language(posterior).alias("language"),
                F.array_max(posterior).alias("confidence"),
                F.when(has_text, argmax_language(F.col("by_text"))).alias(
                    "text_language"
                ),
                F.col("declared").alias("declared_language"),
                "host",
            )
        )


def extract_declared_language(html: Column) -> Column:
    """Extract the two-letter code from the root element or a Content-Language tag, or null."""
    root_pattern = r"(?i)<html\b[^<>]*?\blang\s*+=\s*+[\"']?([\w-]++)"
    meta_pattern = (
        r"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\bcontent\s*+=\s*+[\"']?([\w-]++)"
    )
    return F.coalesce(
        *(
            _extract_language_code(F.regexp_extract(html, pattern, 1))
            for pattern in (root_pattern, meta_pattern)
        )
    )


def extract_visible_text(html: Column) -> Column:
    """Extract visible text, stripping all tags except ``<main>`` and ``<article>``."""
    hidden_pattern = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*+>|\z)"
    markup_pattern = r"(?i)<(?!/?(?:main|article)[\s/>])[^<>]*+>|&#?\w++;"
    return F.regexp_replace(
        F.regexp_replace(html, hidden_pattern, " "), markup_pattern, " "
    )


def content_text(visible: str) -> str:
    """Return the ``<main>`` and ``<article>`` text from the output of ``extract_visible_text``.

    Falls back to the full text if those elements contain no letters. Nested text is included once.
    An unclosed element ends with its parent, or else at the end of the page. Unmatched closing
    tags are ignored.
    """
    leading_text, *parts = _CONTENT_TAG.split(visible)
    open_tags, depths, fragments = [], Counter(), []
    for closing_slash, tag, text in zip(
        parts[::3], map(str.lower, parts[1::3]), parts[2::3]
    ):
        if not closing_slash:
            open_tags.append(tag)
            depths[tag] += 1
        elif depth := depths[tag]:
            while depths[tag] == depth:
                depths[open_tags.pop()] -= 1
        if open_tags:
            fragments.append(text)
    content = " ".join(fragments)
    return (
        content
        if any(map(str.isalpha, content))
        else " ".join([leading_text, *parts[2::3]])
    )


def _extract_language_code(tag: Column) -> Column:
    return F.regexp_substr(F.lower(F.trim(tag)), F.lit("^[a-z]{2}(?![a-z])"))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of the trigram centred on each byte of a letter."""
    data, bounds = PackedTexts.of(texts).translate(_LETTER_TRANSLATION_TABLE)
    data = np.insert(data, bounds, ord(" ")).astype(np.uint32)
    in_word = data[1:-1] != ord(" ")
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[in_word]
    row_indices = get_segment_ids(bounds + np.arange(len(bounds)))[1:][in_word]
    return row_indices, (
        trigrams * np.uint32(0x9E3779B1) >> (32 - HASH_BUCKET_BITS)
    ).astype(np.int64)


def _softmax(scores: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return evaluate_once(
            F.array_max(values),
            lambda max_score: F.transform(values, lambda v: F.exp(v - max_score)),
        )

    return _normalize(evaluate_once(scores, exponentiate))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return evaluate_once(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return evaluate_once(weights, divide_by_sum)


def _smooth_votes(votes: Column, parent_prior: Column, smoothing: float) -> Column:
    """Return the Dirichlet posterior mean of a group's votes, excluding the current page."""
    other_votes = F.zip_with(
        votes,
        "votes",
        lambda total, page_vote: F.greatest(total - page_vote, F.lit(0.0)),
    )
    return _normalize(
        F.zip_with(
            other_votes, parent_prior, lambda count, prob: count + smoothing * prob
        )
    )


def _apply_country_prior(prior: Column, languages: Column) -> Column:
    """Shift half of the prior mass to the TLD's dominant language, if the model supports it."""
    language_by_tld = {
        tld: code for code, tlds in LANGUAGE_TLDS.items() for tld in tlds.split()
    }
    lookup = F.map_from_arrays(
        F.lit(list(language_by_tld)), F.lit(list(language_by_tld.values()))
    )
    tld_language = F.try_element_at(lookup, extract_tld(F.col("host")))
    return _normalize(
        F.zip_with(
            prior,
            languages,
            lambda prob, code: prob + code.eqNullSafe(tld_language).cast("int"),
        )
    )


def _aggregate_host_votes(site_votes: DataFrame, votes_agg: Column) -> DataFrame:
    """Return each host's vote totals at the host, domain and TLD levels."""
    host = F.col("host")
    with_levels = site_votes.withColumns(
        {"domain": extract_registered_domain(host), "suffix": extract_tld(host)}
    )
    host_votes = with_levels.groupBy(*_HOST_LEVELS).agg(votes_agg.alias("host_votes"))
    for level in _HOST_LEVELS[:-1]:
        host_votes = salted_join(
            host_votes,
            with_levels.groupBy(level).agg(votes_agg.alias(f"{level}_votes")),
            [level],
        )
    return host_votes


def _declared_language_log_likelihoods(
    site_votes: DataFrame, votes_agg: Column, languages: list[str], smoothing: float
) -> DataFrame:
    """Return log P(declared language | actual language) for each supported declared language."""
    declared_votes = site_votes.filter(F.col("declared").isin(languages))
    totals = F.lit([total or 0.0 for total in declared_votes.agg(votes_agg).first()[0]])

    def log_likelihood(count: Column, index: Column) -> Column:
        matches_declared = F.lit(languages)[index] == F.col("declared")
        pseudo_count = F.when(matches_declared, smoothing).otherwise(1 / len(languages))
        return F.log((count + pseudo_count) / (totals[index] + smoothing + 1))

    counts = declared_votes.groupBy("declared").agg(votes_agg.alias("votes"))
    return counts.select(
        "declared", F.transform("votes", log_likelihood).alias("by_markup")
    )
