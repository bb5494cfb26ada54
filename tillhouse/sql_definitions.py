"""Reference queries in plain DuckDB SQL that define the exact expected results.

Each ``sql/<name>.sql`` next to a job specifies that job's output and is not written to scale.
The jobs never run these queries; the tests compare the two implementations.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by result name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs.

    A definition can run another on a different extract: ``{fact_sales over merged_lines}``.
    """
    return _build_cte_query(name, extract="pos_lines")


def _build_cte_query(name: str, extract: str) -> str:
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = sorted(
            definitions().keys()
            & _TABLE_REFERENCE_PATTERN.findall(definitions()[current])
        )
        pending += graph[current]
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_expand_sql_template(definitions()[cte_name], extract)})"
        for cte_name in TopologicalSorter(graph).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _expand_sql_template(sql: str, extract: str) -> str:
    def build_subquery(match: re.Match) -> str:
        return (
            f"({_build_cte_query(match[1], extract=f'({build_statement(match[2])})')})"
        )

    return re.sub(
        r"\{(\w+) over (\w+)\}", build_subquery, sql.replace("pos_lines", extract)
    )
