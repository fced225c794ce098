from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_parquet_rows
from tests.support import row_multiset, collect_tuples
from tillboard.llm import queries
from tillboard.llm.minhash import MinHashConfig
from tillboard.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingle_set(text, size):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_near_duplicates(rows, size):
    shingle_sets = [shingle_set(text, size) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def numbered_words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.mark.parametrize("block_nodes", [1024, 8])
def test_sparse_groups_transitive_matches_and_edge_cases(cluster, block_nodes):
    rows = [
        (100 + n, apply_random_edits(random_text(1, 150), 1 + n % 4, n))
        for n in range(120)
    ]
    rows += [(400 - n, numbered_words(8 * n, 100)) for n in range(40)]
    rows += [(1, numbered_words(1000, 104)), (2, numbered_words(1000, 84))]
    rows += [(3, numbered_words(2000, 104)), (4, numbered_words(2000, 83))]
    rows += [
        (5, "Two  Words"),
        (6, "two\nwords"),
        (7, "É"),
        (8, "é"),
        (None, "ONE"),
        *EDGE_CASE_ROWS,
    ]

    result = collect_tuples(
        find_near_duplicates(documents(cluster, rows), block_nodes=block_nodes)
    )
    assert row_multiset(result) == row_multiset(brute_force_near_duplicates(rows, 5))
    component_by_id = {row[0]: row[2] for row in result}
    assert [component_by_id[doc_id] for doc_id in (2, 4, 6, 8, 400, 9002)] == [
        1,
        4,
        5,
        8,
        361,
        9002,
    ]


def test_keeps_one_row_per_group_regardless_of_group_size(cluster):
    rows = [
        (n, apply_random_edits(random_text(2, 200), n % 2, n)) for n in range(10, 6000)
    ]
    rows += [
        (10, random_text(2, 200)),
        (1, "tie"),
        (1, "TIE"),
        (2, None),
        (3, None),
        (None, "alone"),
    ]
    docs = documents(cluster, rows)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert row_multiset(result.select("doc_id")) == row_multiset(
        [(10,), (1,), (2,), (3,), (None,)]
    )


def test_odd_sketches_estimate_jaccard_similarity():
    config = MinHashConfig()
    texts = [
        numbered_words(1000 * pair, size) for pair in range(300) for size in (504, 404)
    ]
    ids = list(range(len(texts)))
    batch = pa.record_batch({"doc_id": ids, "text_hash": ids, "text": texts})
    rows = [
        row
        for output_batch in config.sketch([batch])
        for row in output_batch["sketch"].to_pylist()
    ]
    sketches = np.array(rows).view(np.uint64)
    distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(config.expected_distance(0.8), rel=0.03)
    assert distances.mean() + 5 * distances.std() < config.possible_distance


def test_empty_table(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []


def test_groups_match_brute_force_on_sample(spark, sample):
    expected = list(
        brute_force_near_duplicates(
            read_parquet_rows(sample, "documents", "doc_id", "text"), 4
        )
    )
    assert row_multiset(queries.near_duplicate_groups(spark, sample)) == row_multiset(
        expected
    )
    assert not all(is_canonical for *_, is_canonical in expected)
