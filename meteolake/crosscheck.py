"""Reference SQL for cross-checking query results in DuckDB.

Each query's SQL is in ``sql/<name>.sql`` next to its module. The statements favour readability over
performance and expect the lake tables to be registered as views. A leading ``-- uses: a, b`` comment
declares dependencies on other statements by name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_OMIT_LOAD_TIME_MARKER = "-- without the load time"


def load_query_sql(query: Callable) -> str | None:
    """Load a query function's reference SQL with its dependencies, or return None if it has no SQL file."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return complete(path.read_text(encoding="utf-8")) if path.exists() else None


def complete(sql: str) -> str:
    """Return the statement with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}
    _collect_sql_dependencies(sql, ctes)
    if not ctes:
        return sql
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"


def omits_load_time(sql: str) -> bool:
    """Return whether the statement is marked as omitting the load timestamp column."""
    return _OMIT_LOAD_TIME_MARKER in sql


def _collect_sql_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for name in (
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ):
        if name not in ctes:
            (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
            body = path.read_text(encoding="utf-8")
            _collect_sql_dependencies(body, ctes)
            ctes[name] = body
