"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each is stored in a ``sql`` folder next to the job it describes. The jobs never run them: they
favour clarity over scalability and provide the expected results for tests.
A ``-- uses: a, b`` line declares other definitions that a file reads as tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_definition(name: str) -> bool:
    return name in _load_definitions()


def sql_definition(name: str) -> str:
    """Return the named definition as a self-contained query over the input tables."""
    return with_definitions(_load_definitions()[name])


def with_definitions(query: str) -> str:
    """Return the query with its dependencies prepended as materialised CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_definitions()[name]}),\n"
        for name in _resolve_dependencies(query)
    ]
    return f"WITH {''.join(ctes)}result AS (\n{query})\nSELECT * FROM result"


def _resolve_dependencies(query: str) -> list[str]:
    """Return the query's transitive dependencies in topological order."""
    lines = re.findall(r"^-- uses: (.+)$", query, re.MULTILINE)
    direct_deps = [name for line in lines for name in line.split(", ")]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_load_definitions()[name]), name]
        )
    )
