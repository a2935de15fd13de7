"""Load the reference DuckDB SQL in ``sql/`` that tests use to verify each exact query."""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL file exists for the query or intermediate table ``name``."""
    return (_SQL_DIR / f"{name}.sql").exists()


def build_sql(name: str) -> str:
    """Build a single statement from ``sql/<name>.sql``, with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_sql(name))
    dependencies = [
        dep
        for source in sources
        if has_sql_definition(source)
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))
