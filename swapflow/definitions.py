"""Reference SQL definitions for the queries with exact results.

Each `<name>.sql` is stored next to the query's code and expresses the same logic as simply as
possible, ignoring scalability. They run on DuckDB over views named after the raw tables, and the
tests compare the Spark results against them. Two header directives are supported:

    -- uses: a, b               other definitions that the statement reads as tables
    -- only rows where: x > y   filters trades and swaps for the statement and its dependencies
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def list_definitions() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_SQL_FILES)


def load_definition(name: str) -> str:
    """Load the definition `name` as a single self-contained SQL statement."""
    return resolve_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def resolve_dependencies(statement: str) -> str:
    """Expand the header directives of `statement` into common table expressions."""
    deps = _parse_header(statement, "uses")
    condition = _parse_header(statement, "only rows where")
    if deps:
        statement = _with_ctes(
            {name: load_definition(name) for name in deps.split(", ")}, statement
        )
    if condition:
        raw_tables = ["trades", "swaps"]
        statement = _with_ctes(
            {name: f"FROM kept_{name}" for name in raw_tables}, statement
        )
        filter_ctes = {
            f"kept_{name}": f"FROM {name} WHERE {condition}" for name in raw_tables
        }
        statement = _with_ctes(filter_ctes, statement)
    return statement


def _parse_header(statement: str, directive: str) -> str | None:
    match = re.search(rf"^-- {directive}: (.+)$", statement, re.MULTILINE)
    return match and match.group(1)


def _with_ctes(ctes: dict[str, str], statement: str) -> str:
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)"
