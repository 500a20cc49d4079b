"""Reference SQL definitions of the queries, in the DuckDB dialect.

They favour clarity, using pairwise joins and recursion where the Spark jobs use optimized algorithms,
so that tests can compare the two results. A SQL file may select from another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/*.sql")
    }


def list_definition_names() -> list[str]:
    return sorted(_load_sql_statements())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    referenced_tables = re.findall(
        r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[name]
    )
    direct_deps = [
        table for table in referenced_tables if table in _load_sql_statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
