"""Simple DuckDB SQL reference implementations for cross-checking the exact queries on small datasets.

Each statement lives in a ``duckdb`` directory next to the code it checks, and references raw tables or other
statements by name. They are used only for verification.

A name like ``fact_orders__merged`` selects a scenario variant of a statement: each direct or transitive dependency
resolves to the statement with the same suffix if one exists, such as ``stg_online_sales__merged``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"(?<=\bFROM |\bJOIN )\w+")


@cache
def definitions() -> dict[str, str]:
    """Load the SQL of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/duckdb/*.sql")
    }


def statement(name: str, **overrides: str) -> str:
    """Build a self-contained query over the raw tables. Keyword arguments add or override definitions."""
    sql_by_name = definitions() | overrides
    ctes: dict[str, str] = {}

    def has_variant(cte_name: str, suffix: str) -> bool:
        dependencies = set(
            _TABLE_REFERENCE_PATTERN.findall(sql_by_name.get(cte_name, ""))
        ) - {cte_name}
        return cte_name + suffix in sql_by_name or any(
            has_variant(dependency, suffix) for dependency in dependencies
        )

    def resolve_sql(cte_name: str) -> str | None:
        if cte_name in sql_by_name or "__" not in cte_name:
            return sql_by_name.get(cte_name)
        base, suffix = re.split("(?=__)", cte_name)
        return _TABLE_REFERENCE_PATTERN.sub(
            lambda m: m[0] + suffix * has_variant(m[0], suffix), sql_by_name[base]
        )

    def add_cte(cte_name: str) -> None:
        sql = resolve_sql(cte_name)
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if (
                dependency not in ctes
                and dependency != cte_name
                and resolve_sql(dependency)
            ):
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
