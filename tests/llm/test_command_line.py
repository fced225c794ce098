from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import row_multiset
from tillboard.llm import queries
from tillboard.llm.__main__ import QUERIES, main


def test_writes_query_result_to_output_directory(spark, sample, tmp_path):
    main(["token_counts", "--source", sample, "--output", str(tmp_path / "counts")])
    assert row_multiset(pq.read_table(tmp_path / "counts")) == row_multiset(
        queries.token_counts(spark, sample)
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {query.__name__ for query in QUERIES} <= set(capsys.readouterr().out.split())
