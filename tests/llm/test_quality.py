from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_parquet_rows
from tests.support import row_multiset, get_shuffle_partitionings, collect_tuples
from tillboard.llm import queries
from tillboard.llm.frames import select_keyed_texts, workspace
from tillboard.llm.kneser_ney import log_perplexities
from tillboard.llm.quality import score_quality

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(5)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def extract_ngrams(text, order):
    words = re.findall(r'[日本]|[^\x20\x09-\x0D.,;:!?"()日本]+', text or "")
    padded = (*[None] * (order - 1), *words, None)
    return [padded[start : start + order] for start in range(len(words) + 1)]


def count_continuations(counts):
    return Counter(ngram[1:] for ngram in counts)


def reference_kneser_ney(counts, held_out=None):
    """Return an interpolated modified Kneser-Ney probability function, recursing to lower orders.

    One occurrence of ``held_out`` is removed after the discounts have been estimated.
    """
    if () in counts:
        return lambda ngram: 1 / (counts[()] + 1)
    lower_order = reference_kneser_ney(
        count_continuations(counts), held_out[1:] if counts[held_out] == 1 else None
    )
    count_of_counts, counts = Counter(counts.values()), counts - Counter([held_out])
    discounts = [0, 0.5, 1, 1.5]
    counts_by_context = defaultdict(list)
    for k in (1, 2, 3):
        if count_of_counts[k] and count_of_counts[1] + count_of_counts[2]:
            base_discount = count_of_counts[1] / (
                count_of_counts[1] + 2 * count_of_counts[2]
            )
            estimate = (
                k
                - (k + 1) * base_discount * count_of_counts[k + 1] / count_of_counts[k]
            )
            discounts[k] = estimate if 0 < estimate < k else discounts[k]
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        total = sum(counts_by_context[ngram[:-1]])
        backoff_mass = sum(
            discounts[min(count, 3)] for count in counts_by_context[ngram[:-1]]
        )
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        return (
            (discounted_count + backoff_mass * lower_order(ngram[1:])) / total
            if total
            else lower_order(ngram[1:])
        )

    return probability


def leave_one_out_cross_entropy(counts, ngrams):
    return fmean(
        -math.log(reference_kneser_ney(counts, ngram)(ngram)) for ngram in ngrams
    )


@pytest.mark.parametrize(("order", "block_words"), [(2, 10**6), (3, 60)])
def test_perplexities_match_reference_model(cluster, order, block_words):
    rows = [(n, random_text(n, 30, 12 * (1 + 19 * (n % 2))), n % 2) for n in range(24)]
    rows += [
        (30, "", 0),
        (31, "Quite unseen, (42) times: 日本.", 0),
        (32, rows[0][1], 1),
    ]
    rows += [rows[0], (33, None, 2), (34, "alone", 3)]
    texts_df = select_keyed_texts(
        documents(cluster, rows, language="bigint"), "language"
    )
    tables_before = cluster.catalog.listTables()
    with workspace(cluster) as store:
        result = collect_tuples(log_perplexities(texts_df, store, order, block_words))
    assert cluster.catalog.listTables() == tables_before
    assert sorted(row[0] for row in result) == sorted(row[0] for row in rows)

    ngram_counts = defaultdict(Counter)
    unigram_counts = {}
    for _, text, language in rows:
        ngram_counts[language].update(extract_ngrams(text, order))
    for language, counts in ngram_counts.items():
        unigram_counts[language] = count_continuations({ngram[-2:] for ngram in counts})
        probability, context = reference_kneser_ney(counts, next(iter(counts))), (
            None,
        ) * (order - 1)
        vocabulary = [*unigram_counts[language], ("never seen",)]
        assert sum(probability(context + word) for word in vocabulary) == pytest.approx(
            1
        )
    pooled_counts = sum(unigram_counts.values(), Counter())
    actual = {row[0]: row[3:] for row in result}
    for doc_id, text, language in rows:
        expected = (
            leave_one_out_cross_entropy(
                ngram_counts[language], extract_ngrams(text, order)
            ),
            leave_one_out_cross_entropy(
                unigram_counts[language], extract_ngrams(text, 1)
            ),
            fmean(
                math.log(pooled_counts.total() / pooled_counts[word])
                for word in extract_ngrams(text, 1)
            ),
        )
        assert actual[doc_id] == pytest.approx(expected, abs=1e-9)


def test_materialized_model_is_not_reshuffled(cluster, stored_plans):
    rows = [(n, random_text(n, 30), n % 2) for n in range(12)]
    texts_df = select_keyed_texts(
        documents(cluster, rows, language="bigint"), "language"
    )
    with workspace(cluster) as store:
        assert log_perplexities(texts_df, store, block_words=60).count() == len(rows)
    assert get_shuffle_partitionings(stored_plans, "hashes")
    assert get_shuffle_partitionings(
        stored_plans, "block"
    ) == get_shuffle_partitionings(stored_plans, "block", "shard")


def test_metrics_and_perplexity_bounds_with_edge_cases(cluster):
    rng = random.Random(1)
    # Deliberately garbled, all-caps and repetitive texts.
    rows = [
        (1, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=900))),
        (2, random_text(2, 200).replace("é", "e").upper()),
        (3, "a b c d e\n\n \n \na b c d e\na b c d e\r\n#1 | <2> & 100% $*"),
        (4, "v w x y z"),
        (5, "v w x y z " + random_text(5, 40) + " v w x y z"),
        (6, random_text(6, 200).replace(" ", " | ")),
        *((n, random_text(n, 200)) for n in range(100, 160)),
        *EDGE_CASE_ROWS,
    ]
    df = documents(cluster, rows).withColumn(
        "lang", F.when(F.col("doc_id") != 9007, "xx")
    )
    result = collect_tuples(score_quality(df))
    assert row_multiset(row[:7] for row in result) == row_multiset(
        (doc_id, *compute_metrics(text or "")) for doc_id, text in rows
    )

    scores = {row[0]: row[6:] for row in result}
    assert scores[1][:2] == (False, False) and scores[1][4] > scores[1][6]
    assert scores[2][:2] == (False, False) and scores[2][4] > scores[2][6]
    assert scores[6][:2] == (False, False) and scores[6][4] < scores[6][5]
    assert all(scores[doc_id][1] for doc_id in [*range(100, 160), 9007, None])
    assert scores[9001][:2] == (True, False)


def test_keeps_document_with_foreign_language_quotation(spark):
    def to_foreign_language(text):
        return text.translate(str.maketrans("aeéioklmst", "uyübcdfghp"))

    rows = [
        (1, f"{random_text(1, 150)} {to_foreign_language(random_text(2, 50))}", "xx")
    ]
    rows += [(n, random_text(n, 200), "xx") for n in range(100, 400)]
    rows += [
        (n, to_foreign_language(random_text(n, 200)), "yy") for n in range(400, 700)
    ]
    result = score_quality(documents(spark, rows, lang="string"))
    flagged_df = result.filter("mixed_languages OR NOT kept")
    assert collect_tuples(flagged_df.select("doc_id", "kept")) == [(1, True)]


def test_rejects_scrambled_word_order_and_keeps_duplicates(spark):
    def generate_markov_words(seed):
        """Generate a sequence in which each word has only three possible successors."""
        rng = random.Random(seed)
        word_ids = accumulate(range(150), lambda n, _: (7 * n + rng.randrange(3)) % 500)
        return [f"w{word_id}" for word_id in word_ids]

    # The first text is deliberately scrambled.
    rows = [(1, " ".join(random.Random(0).sample(generate_markov_words(1), 150)), "xx")]
    rows += [
        (n, " ".join(generate_markov_words(min(n, 300))), "xx") for n in range(100, 500)
    ]
    result = score_quality(documents(spark, rows, lang="string")).filter("NOT kept")
    assert collect_tuples(
        result.selectExpr("doc_id", "perplexity > max_perplexity")
    ) == [(1, True)]


def test_exact_and_near_duplicates_do_not_widen_full_model_perplexity_bounds(spark):
    def generate_markov_words(seed):
        """Generate a sequence in which each word has only sixty possible successors."""
        rng = random.Random(seed)
        steps = [rng.randrange(60) for _ in range(400)]
        return [
            f"w{word_id}"
            for word_id in accumulate(steps, lambda n, step: (7 * n + step) % 500)
        ]

    # The first text is deliberately scrambled, and every "yy" text has a duplicate.
    rows = [(1, " ".join(random.Random(0).sample(generate_markov_words(1), 400)), "xx")]
    rows += [(n, " ".join(generate_markov_words(n)), "xx") for n in range(100, 300)]
    rows += [
        (n, " ".join(generate_markov_words(n % 60)), "xx") for n in range(1000, 1900)
    ]
    rows += [
        (n, " ".join([*generate_markov_words(60 + n % 3), f"w{n % 500}"]), "xx")
        for n in range(2000, 2150)
    ]
    rows += [(n, random_text(n // 2, 200), "yy") for n in range(3000, 3020)]
    result = score_quality(documents(spark, rows, lang="string")).filter(
        "kept IS NOT TRUE"
    )
    assert collect_tuples(
        result.selectExpr("doc_id", "perplexity > max_perplexity")
    ) == [(1, True)]


def test_empty_table(spark):
    assert collect_tuples(score_quality(documents(spark, [], lang="string"))) == []


def test_keeps_high_quality_and_drops_low_quality_sample_documents(spark, sample):
    result = collect_tuples(queries.document_quality(spark, sample))
    texts = read_parquet_rows(sample, "documents", "doc_id", "text")
    assert row_multiset(row[:7] for row in result) == row_multiset(
        (doc_id, *compute_metrics(text)) for doc_id, text in texts
    )
    labels = dict(read_parquet_rows(sample, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row[0]), row[7]) for row in result if not row[6]
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 0.3 * confusion_matrix[0, True]


def test_lower_perplexity_bound_rejects_tabular_text_and_keeps_prose(
    spark, large_sample
):
    result = queries.document_quality(spark, large_sample).filter("NOT base_failed")
    rows = collect_tuples(result.select("doc_id", "n_words", "kept"))
    texts = dict(read_parquet_rows(large_sample, "documents", "doc_id", "text"))
    labels = dict(read_parquet_rows(large_sample, "labels", "doc_id", "quality"))
    tabular_kept_flags = [
        kept
        for doc_id, n_words, kept in rows
        if labels.get(doc_id) == 0 and 5 * texts[doc_id].count("|") > n_words
    ]
    assert len(tabular_kept_flags) > 100 and fmean(tabular_kept_flags) < 0.15
    assert fmean(kept for doc_id, _, kept in rows if labels.get(doc_id) == 0) < 0.15
    assert fmean(kept for doc_id, _, kept in rows if labels.get(doc_id) == 1) > 0.99
