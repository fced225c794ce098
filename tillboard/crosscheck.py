"""Portable reference SQL for validating named query results against another engine.

Each query's SQL is stored as ``sql/<query name>.sql`` in its package. It targets DuckDB, favours
readability over scalability, and uses the CTEs defined in ``terms.sql``. It assumes feeds ``a``
and ``b`` and the default rules, and hard-codes the run time and other dates.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import partial
from pathlib import Path

SHARED_CTES_FILE = Path(__file__).with_name("terms.sql")


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a SELECT to form a complete statement."""
    return f"{SHARED_CTES_FILE.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"


def get_reference_sql(query: Callable) -> str | None:
    """Return a named query's reference SQL, or None for approximate or model-based queries."""
    query = query.func if isinstance(query, partial) else query
    sql_path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )
