"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Iterable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "model",
    "kpis",
    "reports",
    "quality",
    "changes",
    "learning",
    "plans",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"tillbook.{package}.queries") for package in PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def default_parameters(query: Callable) -> dict[str, Any]:
    """Return a query's parameters and their defaults, excluding the session and data directory."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def parse_parameters(query: Callable, assignments: Iterable[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments for the query, casting each to the type of its default."""
    defaults, parsed = default_parameters(query), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} has no parameter {name}; it takes: {', '.join(defaults) or 'none'}"
            )
        parsed[name] = _parse(raw_value, type(defaults[name]))
    return parsed


def _parse(raw_value: str, target_type: type) -> Any:
    if target_type is bool:
        if raw_value.lower() not in ("true", "false"):
            raise ValueError(f"neither true nor false: {raw_value!r}")
        return raw_value.lower() == "true"
    return (
        target_type.fromisoformat(raw_value)
        if issubclass(target_type, date)
        else target_type(raw_value)
    )
