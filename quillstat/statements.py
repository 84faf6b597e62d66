"""DuckDB reference queries that the tests use to verify jobs with exact results.

The queries favour clarity over scalability. They read the input tables by name and declare
dependencies on other queries with a ``-- uses: a, b`` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)

SQL_FILES = {
    path.name.removesuffix(".sql"): path
    for folder in ("plans/sql", "streaming/sql")
    for path in (files("quillstat") / folder).iterdir()
}


def _read_sql(name: str) -> str:
    return SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(query for dep in direct_deps for query in _resolve_dependencies(dep)),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained query for a job, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
