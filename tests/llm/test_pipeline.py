"""End-to-end corpus pipeline tests. All documents, insults and addresses are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import create_arrow_table, row_multiset, collect_tuples
from tillboard.llm.frames import persist_result

QUESTION = "Which of the nine blue kites flew over the old mill on that day?"
ROWS = [
    (1, random_text(1, 80) + " you stupid, pathetic idiot"),
    (2, random_text(2, 200)),
    (3, random_text(2, 200) + " and more"),
    (4, f"{random_text(4, 50)} {QUESTION}"),
    (5, "Write to jane@example.com today"),
    *(
        (n, random_text(n, 80) + " worthless moron" * (n < 120))
        for n in range(100, 200)
    ),
    *EDGE_CASE_ROWS,
]


def write_corpus(corpus_dir, rows):
    tables = {
        "documents": create_arrow_table({"doc_id": "bigint", "text": "string"}, rows),
        "labels": create_arrow_table(
            {"doc_id": "bigint", "toxic": "int"}, [(101, 1), (150, 0)]
        ),
        "benchmark": create_arrow_table(
            {"item_id": "bigint", "text": "string"}, [(1, QUESTION)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, ROWS)
    docs = documents(spark, [(*row, 0) for row in ROWS], n_chars="bigint")
    expected_dropped_ids = {
        "toxicity": [1, *range(100, 120)],
        "near_dedup": [3, 9006],
        "decontamination": [4],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = persist_result(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids = row_multiset(input_docs.select("doc_id")) - row_multiset(
            docs.select("doc_id")
        )
        assert dropped_ids == row_multiset(
            (doc_id,) for doc_id in expected_dropped_ids.get(name, [])
        )
    assert collect_tuples(docs.filter("doc_id = 5").select("text", "n_chars")) == [
        ("Write to <EMAIL> today", 22)
    ]
    end_to_end_df = corpus_pipeline.run(spark, corpus_dir)
    stepwise_df = corpus_pipeline.pack(spark, docs, corpus_dir)
    assert row_multiset(end_to_end_df.drop("sequence_id")) == row_multiset(
        stepwise_df.drop("sequence_id")
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_corpus_or_null_text(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).count() == len(rows)
