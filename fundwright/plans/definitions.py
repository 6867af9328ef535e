"""Reference implementations of the queries in DuckDB SQL over the raw tables, used to verify results.

A `.sql` file may select from any other by its file name; `sql_definition` inlines those dependencies as CTEs.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def _sql_dependencies(name: str) -> list[str]:
    referenced_tables = re.findall(
        r"\b(?:FROM|JOIN)\s+(\w+)", SQL_FILES[name].read_text()
    )
    return sorted(SQL_FILES.keys() & set(referenced_tables))


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the query `name`. Requires a view for each raw table."""
    graph, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        if cte_name not in graph:
            graph[cte_name] = _sql_dependencies(cte_name)
            pending += graph[cte_name]
    sorted_names = TopologicalSorter(graph).static_order()
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{SQL_FILES[cte_name].read_text()})"
        for cte_name in sorted_names
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
