"""Load the DuckDB reference queries (`.sql` files) that tests use to cross-check each job's result.

The queries read the input tables as views of the same names. A `-- uses: a, b` directive on the first
line makes `a.sql` and `b.sql` available as the CTEs `a` and `b`.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def has_duckdb_sql(name: str) -> bool:
    """Return whether a query called `name` exists."""
    return name in _find_sql_files()


def load_duckdb_sql(name: str) -> str:
    """Return the query called `name`, with its dependencies included as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_USES_DIRECTIVE):
        return sql
    dependencies = (
        part.strip() for part in first_line.removeprefix(_USES_DIRECTIVE).split(",")
    )
    ctes = ",\n".join(
        f"{dependency} AS MATERIALIZED (\n{load_duckdb_sql(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.parent.rglob("*.sql")}
