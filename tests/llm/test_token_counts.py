from __future__ import annotations

from functools import cache

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_parquet_rows,
    tokenizer_path,
)
from tests.support import row_multiset, get_physical_plan, collect_tuples
from tillboard.llm import queries
from tillboard.llm.token_counts import (
    UNKNOWN_TOKEN,
    LongestMatchTokenizer,
    count_tokens,
    read_vocabulary,
)


def greedy_token_count(word, pieces):
    remaining, count = word and b" " + word, 0
    while remaining:
        size = next(
            (
                size
                for size in range(min(len(remaining), 64), 0, -1)
                if remaining[:size] in pieces
            ),
            0,
        )
        if not size:
            return UNKNOWN_TOKEN
        remaining, count = remaining[size:], count + 1
    return count


def brute_force_token_counts(rows, pieces):
    count_word_tokens = cache(lambda word: greedy_token_count(word, pieces))
    for doc_id, text in rows:
        counts = [count_word_tokens(word) for word in (text or "").encode().split()]
        yield doc_id, len(counts), sum(map(abs, counts)), counts.count(UNKNOWN_TOKEN)


@given(
    st.sets(st.from_regex(rb" ?[abc]{0,5}", fullmatch=True)),
    st.text("abc", max_size=14),
)
def test_tokenizer_count_matches_greedy_reference(pieces, word):
    for vocabulary in (pieces, pieces | {b" ", b"a", b"b", b"c"}):
        assert LongestMatchTokenizer(vocabulary).count(
            word.encode()
        ) == greedy_token_count(word.encode(), vocabulary)


def test_counts_tokens_with_wordpiece_vocabulary(spark, tmp_path):
    path = tmp_path / "vocab.txt"
    path.write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    rows = [(1, " abcdz "), (2, "abcdx abcdy"), (3, "abcd b a")]
    result = count_tokens(documents(spark, rows), read_vocabulary(str(path)))
    assert sorted(collect_tuples(result)) == [(1, 1, 4, 0), (2, 2, 4, 0), (3, 3, 3, 2)]


def test_edge_cases_and_empty_table(spark):
    pieces = set(read_vocabulary(tokenizer_path(queries.COUNTING_VOCABULARY)))
    result = count_tokens(documents(spark, EDGE_CASE_ROWS), pieces)
    assert row_multiset(result) == row_multiset(
        brute_force_token_counts(EDGE_CASE_ROWS, pieces)
    )
    assert collect_tuples(count_tokens(documents(spark, []), pieces)) == []


def test_sample_counts_match_brute_force_without_shuffle(spark, sample):
    pieces = set(read_vocabulary(tokenizer_path(queries.COUNTING_VOCABULARY)))
    result = queries.token_counts(spark, sample)
    rows = read_parquet_rows(sample, "documents", "doc_id", "text")
    assert row_multiset(result) == row_multiset(brute_force_token_counts(rows, pieces))
    assert "Exchange" not in get_physical_plan(result)
