"""Reference implementations of the jobs in DuckDB SQL, for cross-checking on small inputs.

Each ``sql/NAME.sql`` file next to the jobs is a single SELECT over the input tables and the
dependencies listed on its ``-- uses:`` line. ``alias=NAME`` on that line includes a dependency
under a different name, for a downstream query that expects it.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the names of all SQL statements, covering both jobs and their shared steps."""
    return sorted(_SQL_FILES)


def build_query(name: str) -> str:
    """Build a self-contained query for ``name`` over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(alias: str, source_name: str) -> None:
        if alias in ctes:
            return
        sql = _SQL_FILES[source_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency.partition("=")[0], dependency.rpartition("=")[2])
        ctes[alias] = sql

    add_cte(name, name)
    cte_definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
