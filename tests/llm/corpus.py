"""Small test corpora. All texts are synthetic; edge cases and malformed values are intentional."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, collect_tuples

Rows = Sequence[tuple]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "text_hash rank node label spans start end words score kept toxic n_words first position found"
    " copies odd.name"
).split()


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a deterministic sequence of random words that differs between seeds."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeéioklmst")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digit_to_letter)
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "ÀÉ İ ẞ Σ. 日本語の文章 😀😀 á ́ x y   \x00 \x1c \x85 it's"),
    (9006, random_text(9006, 60)),
    (9006, random_text(9006, 60)),
    (9007, random_text(9007, 60)),
    (9007, random_text(9008, 60)),
    (None, random_text(9009, 60)),
    (None, random_text(9010, 60)),
    (None, None),
    (-(2**63), "x" * 3000),
    (2**63 - 1, random_text(9011, 250_000)),
]


def documents(spark: SparkSession, rows: Rows, **extra_columns: str) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and extra columns, plus ``CLASHING_NAMES``."""
    df = create_df(spark, rows, doc_id="bigint", text="string", **extra_columns)
    return with_clashing_columns(df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns({name: F.lit("extra") for name in missing_columns})


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
