from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_parquet_rows
from tests.support import row_multiset, create_df, collect_tuples
from tillboard.llm import queries
from tillboard.llm.frames import workspace
from tillboard.llm.repeats import remove_repeats
from tillboard.llm.suffix_ranks import rank_prefixes


def brute_force_remove_repeats(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def iter_windows(data):
        return (data[start : start + length] for start in range(len(data) - length + 1))

    counts = Counter(window for _, data in rows for window in iter_windows(data))
    for doc_id, data in rows:
        repeat_mask = bytearray(len(data))
        for start, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", repeat_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def run_remove_repeats(spark, rows, **settings):
    return [
        (
            doc_id,
            size,
            tuple((span["start"], span["end"]) for span in spans),
            deduplicated,
        )
        for doc_id, size, spans, deduplicated in collect_tuples(
            remove_repeats(documents(spark, rows), **settings)
        )
    ]


@pytest.mark.parametrize("group_rows", [100_000, 1])
def test_repeats_near_length_threshold_and_edge_cases(cluster, group_rows):
    rows = list(EDGE_CASE_ROWS)
    for size in (199, 200, 201, 230, 299, 300, 900):
        passage = random_text(size, size).replace("é", "u")[:size]
        rows += [
            (size, f"{random_text(size + 1000, 40)}<{passage}>"),
            (-size, f"[{passage}]日本"),
        ]
    repeated_text = random_text(1, 50)
    split_text = random_text(2, 60).replace("é", "u")[:240]
    rows += [
        (1, f"{repeated_text}|{repeated_text}"),
        (2, "ab" * 101),
        (3, "cd" * 100 + "c"),
        (4, "\0" * 201),
    ]
    rows += [(5, split_text[:120]), (6, split_text[120:]), (7, split_text)]
    rows += [
        (8, f"<{'buy it now ' * 500}>"),
        (9, f"<{'buy it now ' * 19}"[:200]),
        (10, "<buy"),
    ]

    result = run_remove_repeats(cluster, rows, group_rows=group_rows)
    assert row_multiset(result) == row_multiset(brute_force_remove_repeats(rows, 200))
    spans = {doc_id: doc_spans for doc_id, _, doc_spans, _ in result}
    assert (spans[-199], spans[-200], spans[7]) == ((), ((1, 201),), ())
    assert (spans[2], spans[3]) == (((0, 202),), ())
    assert spans[9006] == ((0, len(random_text(9006, 60).encode())),)


@pytest.mark.parametrize(
    "settings",
    [
        {"length": 16, "doublings": 4},
        {"length": 13, "doublings": 2, "group_rows": 40},
        {"length": 15, "doublings": 1, "group_rows": 1},
    ],
)
def test_many_short_repeats_match_brute_force(cluster, settings, monkeypatch):
    monkeypatch.setattr("tillboard.llm.repeats.SEGMENT_BYTES", 50)
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("a\0", k=rng.randrange(200)))) for n in range(70)]
    assert row_multiset(run_remove_repeats(cluster, rows, **settings)) == row_multiset(
        brute_force_remove_repeats(rows, settings["length"])
    )


def test_removes_periodic_spans_completely(spark):
    rng = random.Random(3)

    def random_letters(count):
        return "".join(rng.choices(string.ascii_letters, k=count))

    rows = [
        (n, random_letters(20) + random_letters(3 + n % 5) * 12 + random_letters(20))
        for n in range(3000)
    ]
    assert row_multiset(run_remove_repeats(spark, rows, length=16)) == row_multiset(
        brute_force_remove_repeats(rows, 16)
    )


def test_removes_passage_shared_by_a_third_of_documents(cluster):
    rows = [
        (
            n,
            random_text(n, 30)
            + [random_text(-1, 60), random_text(-2, 30), ""][n % 3]
            + random_text(n + 5000, 30),
        )
        for n in range(10, 1500)
    ]
    assert row_multiset(run_remove_repeats(cluster, rows)) == row_multiset(
        brute_force_remove_repeats(rows, 200)
    )


def test_ranks_follow_prefix_order_with_skewed_prefix(cluster):
    rng = random.Random(2)
    prefixes = ["".join(rng.choices("ab", k=8)) for _ in range(300)] + [
        "abbaabba"
    ] * 900
    suffixes_df = create_df(
        cluster, list(enumerate(prefixes)), position="bigint", bytes="string"
    )
    with workspace(cluster) as store:
        ranks = dict(
            collect_tuples(rank_prefixes(suffixes_df, seed=1, doublings=3, store=store))
        )

    counts = Counter(prefixes)
    assert {n for n, prefix in enumerate(prefixes) if counts[prefix] > 1} <= set(ranks)
    assert len(ranks) < len(prefixes)
    ranked_prefixes = sorted(
        {(rank, prefixes[position]) for position, rank in ranks.items()}
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1]
        for prev, curr in zip(ranked_prefixes, ranked_prefixes[1:])
    )


def test_empty_table(spark):
    assert run_remove_repeats(spark, []) == []


def test_rejects_length_too_short_for_doublings(spark):
    with pytest.raises(ValueError, match="doublings"):
        run_remove_repeats(spark, [], length=4)


def test_sample_digests_match_brute_force(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(
            read_parquet_rows(sample_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert row_multiset(queries.repeated_passages(spark, sample_dir)) == row_multiset(
        expected
    )
    assert any(0 < row[2] < row[1] for row in expected)
