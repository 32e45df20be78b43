"""Reference SQL definitions of each job's output, written against the raw tables.

The statements use the DuckDB dialect and live in a `sql` directory next to each job. They favor
clarity over scalability, and the tests compare each job's output against its statement. A statement
can reference another by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def has_definition(name: str) -> bool:
    return name in _load_statements()


def build_query(name: str) -> str:
    """Build a self-contained query that includes the statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by its own name."""
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
        if has_definition(table)
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )
