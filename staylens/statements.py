"""Reference SQL, in DuckDB's dialect, that defines the expected results of the exact queries.

Each statement is a file in the `sql/` directory next to its query's code. It is written for clarity, not
for scale, and tests compare the Spark jobs against it. A statement may reference another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("operators/*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the statements the SQL transitively depends on, in topological order."""
    direct_deps = (
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
        if name in _load_statements()
    )
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*_resolve_dependencies(_load_statements()[dep]), dep)
        )
    )


def inline_dependencies(sql: str) -> str:
    """Inline the referenced statements as CTEs, so that the SQL depends only on the input tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(sql)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def get_statement_sql(name: str) -> str:
    """Return the standalone SQL for the named statement."""
    return inline_dependencies(_load_statements()[name])
