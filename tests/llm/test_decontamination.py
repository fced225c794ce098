from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    row_multiset,
    create_df,
    get_physical_plan,
    collect_tuples,
)
from tillboard.crosscheck import get_reference_sql
from tillboard.llm import queries
from tillboard.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    remove_overlaps,
)

# Synthetic benchmark items.
QUESTION = "Which of the nine blue kites flew over the old mill on day 12?"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION.upper()),
    (3, "Café au lait"),
    (4, "?!"),
    (5, None),
    (None, "nameless item"),
    (6, "la " * 12),
    (7, random_text(9011, 3000)),
]
ROWS = [
    (1, f"(Intro) {QUESTION.replace(' ', ' _ ')} The end."),
    (2, "Which of the nine blue kites flew over the"),
    (3, "CAFÉ au lait; café au"),
    (4, "café-AU-lait"),
    (5, "A nameless item, and 😀 café au lait again"),
    (6, "la " * 5000),
    *EDGE_CASE_ROWS,
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(
        create_df(spark, items, item_id="bigint", text="string")
    )


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_overlaps(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[words[start : start + size]]
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_item_ids - {None}))
        )


def summarize_overlaps(overlaps_df):
    return row_multiset(
        (*row[:3], tuple(row[4])) for row in collect_tuples(overlaps_df)
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_overlaps_match_brute_force_for_each_join_strategy(cluster, limit, join):
    overlaps_df = find_overlaps(
        documents(cluster, ROWS), create_benchmark_df(cluster), broadcast_bytes=limit
    )
    assert summarize_overlaps(overlaps_df) == row_multiset(
        brute_force_overlaps(ROWS, BENCHMARK_ITEMS)
    )
    assert join in get_physical_plan(overlaps_df)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(overlaps_df))


def test_contaminated_documents_are_dropped(spark):
    docs = documents(spark, ROWS)
    result = drop_contaminated(docs, create_benchmark_df(spark))
    expected = [
        row
        for row, overlap in zip(ROWS, brute_force_overlaps(ROWS, BENCHMARK_ITEMS))
        if not overlap[2]
    ]
    assert result.columns == docs.columns
    assert row_multiset(result.select("doc_id", "text")) == row_multiset(expected)


def test_removes_only_overlapping_spans(spark):
    result = remove_overlaps(
        documents(spark, ROWS), create_benchmark_df(spark, BENCHMARK_ITEMS[:-1])
    )
    cleaned_texts = {1: "(Intro) The end.", 4: "", 5: "A and 😀 again", 6: ""}
    expected = [(doc_id, cleaned_texts.get(doc_id, text)) for doc_id, text in ROWS]
    assert row_multiset(result.select("doc_id", "text")) == row_multiset(expected)


def test_empty_tables(spark):
    assert (
        collect_tuples(find_overlaps(documents(spark, []), create_benchmark_df(spark)))
        == []
    )
    overlaps_df = find_overlaps(documents(spark, ROWS), create_benchmark_df(spark, []))
    assert summarize_overlaps(overlaps_df) == row_multiset(
        brute_force_overlaps(ROWS, [])
    )


def test_benchmark_overlap_matches_reference_sql_on_sample(spark, sample):
    result = queries.benchmark_overlap(spark, sample).toArrow()
    assert_matches_sql(result, sample, get_reference_sql(queries.benchmark_overlap))
    assert any(result["contaminated"].to_pylist())
