"""Reference SQL queries for validating job output against a second engine (DuckDB).

Each query is a ``.sql`` file next to the job's code, named after its result. It reads the source tables by name and
assumes the default settings. A first line of ``-- uses: a, b`` declares the other queries it depends on.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_queries(folder: Path = Path(__file__).parent) -> dict[str, str]:
    """Load every ``.sql`` file under ``folder``, keyed by query name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.rglob("*.sql"))
    }


def build_sql_query(name: str, queries: Mapping[str, str] | None = None) -> str:
    """Build a self-contained statement for the query ``name``, including its dependencies as CTEs."""
    queries = load_sql_queries() if queries is None else queries
    ordered_queries: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        header = queries[query_name].partition("\n")[0]
        if header.startswith(_USES_DIRECTIVE):
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                add_with_dependencies(dependency.strip())
        ordered_queries.setdefault(query_name, queries[query_name])

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in ordered_queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
