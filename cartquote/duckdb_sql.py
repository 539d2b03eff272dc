"""DuckDB SQL reference implementations, used to independently validate the Spark jobs.

Each statement is a file in a ``sql`` folder next to the code it validates. It can select from the
input tables and from other statements by name. A ``${name}`` placeholder inlines a standalone
statement as a subquery, so a file can rerun it against tables that the file has redefined.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path
from string import Template


@cache
def _load_sql_files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def names() -> list[str]:
    """Return the names of all statements."""
    return list(_load_sql_files())


def get_statement_body(name: str) -> str:
    """Return a statement's SQL, assuming its dependencies already exist as tables."""
    return _inline_subqueries(_load_sql_files()[name])


def get_dependencies(name: str) -> list[str]:
    """Return the names of the statements that this statement directly selects from."""
    return _find_referenced_statements(_load_sql_files()[name])


def build_statement(name: str) -> str:
    """Build a standalone statement that depends only on the input tables."""
    return build_standalone_sql(_load_sql_files()[name])


def build_standalone_sql(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as CTEs, in topological order."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_referenced_statements(sql)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = get_dependencies(name)
            pending += dependencies[name]
    if not dependencies:
        return _inline_subqueries(sql)
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{get_statement_body(name)})"
        for name in sorted_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_inline_subqueries(sql)})"


def _find_referenced_statements(sql: str) -> list[str]:
    return sorted(set(re.findall(r"(?:FROM|JOIN) (\w+)", sql)) & set(_load_sql_files()))


def _inline_subqueries(sql: str) -> str:
    template = Template(sql)
    return template.substitute(
        {n: f"({build_statement(n)})" for n in template.get_identifiers()}
    )
