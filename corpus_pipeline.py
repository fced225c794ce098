"""Five-stage pipeline that converts raw documents into training sequences.

    spark-submit corpus_pipeline.py /data/corpus /data/corpus-sequences

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.

Null and empty texts pass every filter unchanged and become one token each. Null ids stay null.
Duplicate rows and tied near duplicates are deduplicated to one row. Other columns, regardless of
name, pass through the first four stages. Empty input produces an empty result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.llm.decontamination import drop_contaminated
from tillboard.llm.frames import (
    persist_result,
    read_table,
    unique_column_name,
    workspace,
)
from tillboard.llm.minhash import MinHashConfig
from tillboard.llm.near_duplicates import drop_near_duplicates
from tillboard.llm.packing import assign_sequence_ids
from tillboard.llm.pii import default_detector, redact
from tillboard.llm.queries import training_labels, training_pieces
from tillboard.llm.toxicity import drop_toxic, train_toxicity
from tillboard.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop those it flags."""
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with MinHash, keeping one document per near-duplicate group."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for rows whose text changed."""
    original_text_col = unique_column_name(docs)
    redacted_df = redact(
        docs.withColumn(original_text_col, F.col("text")), default_detector(spark)
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = F.col("text") != F.col(original_text_col)
        redacted_df = redacted_df.withColumn(
            "n_chars", F.when(changed, length).otherwise(docs.n_chars)
        )
    return redacted_df.drop(original_text_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token id sequences whose lengths are powers of two."""
    return assign_sequence_ids(training_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into training sequences."
    )
    parser.add_argument("source", help="folder with documents, labels and benchmark")
    parser.add_argument("target", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.target)
