"""Reference SQL definitions of each job's expected output, in the DuckDB dialect.

Each definition is stored in the `sql` directory next to its job. They are written for clarity
rather than scale, share no code with the jobs, and serve as test oracles. A definition can
reference another by file name. Input tables must be registered as views named after their files.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    return list(_find_sql_files())


def text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def build_standalone_sql(sql: str) -> str:
    """Return `sql` as a single statement, with all definitions it depends on prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in _RELATION.findall(statement):
            if name in _find_sql_files() and name not in dependencies:
                collect_dependencies(text(name))
                dependencies[name] = text(name)

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
