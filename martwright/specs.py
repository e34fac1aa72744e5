"""SQL specifications of the expected job outputs.

Each job whose result can be expressed in SQL has a ``sql/<name>.sql`` file next to its code, written in DuckDB's
dialect against views named after the source tables. A ``-- uses: a, b`` line declares the statements ``a`` and ``b``
as dependencies to select from. The test suite compares each job's output with the result of its statement.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(get_statement_text(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(step for dep in direct_deps for step in _resolve_dependencies(dep)),
                name,
            ]
        )
    )


def list_statement_names() -> list[str]:
    """List the names of all statements, including the shared steps that job statements depend on."""
    return sorted(_load_statements())


def get_statement_text(name: str) -> str:
    """Return the SQL of one statement, without its dependencies."""
    return _load_statements()[name]


def build_spec_sql(name: str) -> str:
    """Build a self-contained query for the statement ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{get_statement_text(step)})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
