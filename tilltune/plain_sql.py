"""Reference implementations of the queries in plain SQL (DuckDB dialect), not optimized for scale.

The SQL for a query function is in `sql/<function name>.sql` next to its module. It may use relations
defined in any `sql/shared` directory of the library. Tests compare query results against this SQL.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_PATHS = {
    path.stem: path for path in Path(__file__).parent.glob("**/sql/shared/*.sql")
}


def plain_sql(query: Callable) -> str | None:
    """Return self-contained SQL over the input tables, or None for an open-ended query with no reference SQL."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_relations(statement: str) -> str:
    """Prepend CTEs for the shared relations that the statement references."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_shared_relations(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_shared_relations(statement: str) -> dict[str, str]:
    """Recursively resolve the shared relations that a statement references, in dependency order."""
    relations = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        if name in _SHARED_SQL_PATHS:
            body = _SHARED_SQL_PATHS[name].read_text(encoding="utf-8")
            relations |= {**_resolve_shared_relations(body), name: body}
    return relations
