"""Reference SQL definitions of the jobs, in DuckDB's dialect.

Each `sql/<name>.sql` next to a job defines its result as simply as possible and is not optimised for scale. A file can
read the input tables and any other definitions it declares as dependencies in a `-- uses: <name>, <name>` line.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_definition_names() -> list[str]:
    return sorted(_texts())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies as common table expressions."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        uses_match = re.search(r"^-- uses: (.+)$", _texts()[current], re.MULTILINE)
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte} AS MATERIALIZED (\n{_texts()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
