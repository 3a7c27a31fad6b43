"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file here is the final SELECT of a DuckDB query over
the raw archive tables registered as views under their own names, preceded
by the staging CTEs of ``_staging.sql``; the tests run it next to the
Spark job of the same name and compare the two results as multisets.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to its full SQL: the shared staging CTEs, then the query."""
    files = resources.files(__name__)
    out = {}
    return out
