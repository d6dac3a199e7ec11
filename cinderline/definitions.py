"""Reference SQL definitions of the queries, run in DuckDB over views named after the input tables.

Each `<name>.sql` file is stored next to the function of the same name and favours clarity over scalability; the tests
validate the Spark jobs against them. A definition can select from another by name, and can override an input for all
of its dependencies with the comment directive "Read <replacement> in place of <original>."
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether the function `name` has a reference SQL definition."""
    return name in _load_sql_statements()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the function `name`, with its dependencies as CTEs."""
    statements = dict(_load_sql_statements())
    for replacement, original in re.findall(
        r"^-- Read (\w+) in place of (\w+)\.$", statements[name], re.MULTILINE
    ):
        statements[original] = statements[replacement]
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            statements.keys()
            & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = [
        f"{cte} AS MATERIALIZED (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
