"""Reference implementations of the jobs with their default settings, in plain SQL for DuckDB.

The `sql` directories next to the jobs contain one statement per file. They favour clarity over
performance, using cross joins and global sorts, and the tests compare the Spark jobs against them.
A statement may reference the input tables and any other statement by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    return set(_SQL_FILES)


def prepend_dependency_ctes(statement: str) -> str:
    """Return the statement with its direct and transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _SQL_FILES and name not in dependencies:
                source = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(source)
                dependencies[name] = source

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{source})" for name, source in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named definition."""
    return prepend_dependency_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))
