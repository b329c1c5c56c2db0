"""Reference implementations of the queries in DuckDB SQL, not optimized for scale.

Tests compare each query with the file of the same name in ``sql/``. A file can depend on the results of
other files by listing them on a line that starts with ``-- uses:``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Return the names of all SQL statements, including those used only as dependencies."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the warehouse tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _load_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_ctes(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text()
    ctes = {}
    for dependency in (
        " ".join(re.findall(r"^-- uses: (.*)", sql, re.MULTILINE))
        .replace(",", " ")
        .split()
    ):
        ctes |= _load_ctes(dependency)
    return ctes | {name: sql}
