"""Reference SQL for the queries, used to test their results against DuckDB.

Each statement is a file ``sql/<name>.sql`` next to the code that it describes. A line
``-- uses: a, b`` makes other statements available to it as CTEs with those names.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _files()


def get_statement(name: str) -> str:
    """Return the named SQL as a self-contained statement over the raw tables."""
    return prepend_dependencies(_files()[name].read_text(encoding="utf-8"))


def prepend_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        headers = re.findall(r"^-- uses: (.*)", sql, re.MULTILINE)
        for name in re.findall(r"\w+", " ".join(headers)):
            if name not in ctes:
                dependency_sql = _files()[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes[name] = f"{name} AS (\n{dependency_sql})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
