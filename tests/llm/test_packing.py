from __future__ import annotations

import struct
import zlib

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_parquet_rows,
    tokenizer_path,
)
from tests.support import row_multiset, collect_tuples
from tillboard.llm import queries
from tillboard.llm.packing import (
    decompose_documents,
    assign_sequence_ids,
    write_buckets,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a<|endoftext|>b <|startoftext|>"),
    (2, "a " * 63),
    (3, "a " * 64),
]
ROWS += [(4, "x ^ y a^b e.g., it's. 1.5, é. a.\u0301 ..a,,b")]


def brute_force_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start, length = 0, max_length
        while start < len(token_ids):
            while start + length > len(token_ids):
                length //= 2
            packed_ids = struct.pack(f"<{length}I", *token_ids[start : start + length])
            yield doc_id, start, length, len(token_ids), packed_ids
            start += length


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    pieces_df = decompose_documents(
        documents(spark, ROWS), tokenizer_path(name), 1, 64, by_word=by_word
    )
    assert row_multiset(pieces_df) == row_multiset(brute_force_pieces(ROWS, name, 64))


def test_sequence_ids_are_contiguous_and_output_is_partitioned_by_length(
    spark, tmp_path
):
    tokenizer_file = tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = decompose_documents(
        documents(spark, ROWS).repartition(5), tokenizer_file, 1, 64, by_word=True
    )
    sequences_df = assign_sequence_ids(pieces_df)
    assert row_multiset(sequences_df.select(pieces_df.columns)) == row_multiset(
        pieces_df
    )
    write_buckets(sequences_df, str(tmp_path / "buckets"))
    written_df = spark.read.parquet(str(tmp_path / "buckets"))
    sequence_ids, lengths = zip(
        *sorted(collect_tuples(written_df.select("sequence_id", "length")))
    )
    assert list(sequence_ids) == list(range(len(sequence_ids)))
    assert list(lengths) == sorted(lengths, reverse=True)
    assert len(list(tmp_path.glob("buckets/length=*"))) == 7


def test_empty_table_and_invalid_max_length(spark):
    assert (
        collect_tuples(
            assign_sequence_ids(queries.training_pieces(documents(spark, [])))
        )
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(
            documents(spark, []), tokenizer_path(queries.PACKING_TOKENIZER), 1, 1000
        )


def test_manifest_matches_brute_force_on_sample(spark, sample):
    rows = read_parquet_rows(sample, "documents", "doc_id", "text")
    expected = [
        (doc_id, start, length, zlib.crc32(packed_ids), num_tokens, 0)
        for doc_id, start, length, num_tokens, packed_ids in brute_force_pieces(
            rows, queries.PACKING_TOKENIZER, 2048
        )
    ]
    manifest = queries.packed_sequences(spark, sample).toArrow()
    assert row_multiset(manifest.drop_columns("sequence_id")) == row_multiset(expected)
    assert sorted(manifest["sequence_id"].to_pylist()) == list(range(len(expected)))
