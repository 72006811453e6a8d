"""DuckDB reference queries that compute each plan's expected result from the same tables, for use in tests.

A query may reference the shared subqueries in this package's .sql files by name; they are added as CTEs.
"""

import re
from collections.abc import Callable
from importlib import resources

# In dependency order: each subquery may reference the two decoded topics and any subquery listed before it.
_SUBQUERIES = (
    "cleaned_events",
    "timely_events",
    "match_sides",
    "failed_checks",
    "actions",
    "decided_matches",
    "latest_countries",
    "saved_countries",
)


def _read_sql(package: str, name: str) -> str | None:
    sql_file = resources.files(package) / f"{name}.sql"
    return sql_file.read_text("utf-8").strip() if sql_file.is_file() else None


def with_subqueries(query: str) -> str:
    """Prepend a CTE for each shared subquery that the query depends on."""
    decode_sql = _read_sql(__package__, "decoded_messages")
    subqueries = {
        f"{topic}_events": decode_sql.replace(":topic", f"{topic}_messages")
        for topic in ("raw", "clean")
    }
    subqueries |= {name: _read_sql(__package__, name) for name in _SUBQUERIES}
    ctes: list[str] = []
    for name, sql in reversed(subqueries.items()):
        if re.search(rf"(FROM|JOIN) {name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS (\n{sql}\n)")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query}\n)" if ctes else query


def expected_sql(plan: Callable) -> str | None:
    """Return the plan's self-contained reference query, or None if it has no SQL equivalent."""
    query = _read_sql(plan.__module__, plan.__name__)
    return query and with_subqueries(query)
