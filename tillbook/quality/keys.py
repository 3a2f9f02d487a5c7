"""Primary key validation. Parquet has no key constraints, so jobs count and report violations and may not publish."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from tillbook.model.tables import PRIMARY_KEYS, Tables
from tillbook.operators.key_sets import KeySet
from tillbook.operators.relations import any_null, union_by_name
from tillbook.storage.scratch import materialize

log = logging.getLogger(__name__)


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once, treating nulls as equal."""
    return df.groupBy(*key_cols).count().filter("count > 1").drop("count")


def find_invalid_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their row ``count`` and a ``has_null`` flag."""
    return _count_per_key(df, key_cols).filter("has_null OR count > 1")


def _count_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_cols).count().withColumn("has_null", any_null(key_cols))


def count_key_violations(
    table_name: str, df: DataFrame, invalid_keys: DataFrame | None = None
) -> DataFrame:
    """Return a single row counting a mart table's total rows, null-key rows and duplicate non-null keys.

    If ``invalid_keys`` (from ``find_invalid_keys``) is provided, the table is only counted, eagerly, and its keys
    are not shuffled again.
    """
    if invalid_keys is None:
        key_counts = _count_per_key(df, PRIMARY_KEYS[table_name])
        row_count_expr = "coalesce(sum(count), 0)"
    else:
        key_counts = invalid_keys
        row_count_expr = f"{df.count()}L"
    return key_counts.selectExpr(
        f"'{table_name}' AS table_name",
        f"{row_count_expr} AS row_count",
        "coalesce(sum(count) FILTER (WHERE has_null), 0) AS null_key_rows",
        "count_if(count > 1 AND NOT has_null) AS duplicate_keys",
    )


def count_mart_key_violations(
    tables: Tables, invalid: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Count key violations in the five mart tables with a primary key, reusing any precomputed ``invalid`` keys."""
    return union_by_name(
        count_key_violations(name, tables[name], (invalid or {}).get(name))
        for name in PRIMARY_KEYS
    )


def list_invalid_key_values(tables: Tables) -> DataFrame:
    """Return every invalid primary key value in the mart as strings, with its violation type and row count."""

    def list_for_table(table_name: str) -> DataFrame:
        key_cols = PRIMARY_KEYS[table_name]
        return find_invalid_keys(tables[table_name], key_cols).selectExpr(
            f"'{table_name}' AS table_name",
            f"array({', '.join(f'string({column})' for column in key_cols)}) AS key_values",
            "IF(has_null, 'null_key', 'repeated_key') AS fault",
            "count AS row_count",
        )

    return union_by_name(map(list_for_table, PRIMARY_KEYS))


def has_key_violations(summary: Row) -> bool:
    """Return whether a ``count_key_violations`` row reports any null or duplicate keys."""
    return summary.null_key_rows > 0 or summary.duplicate_keys > 0


def format_key_violations(summary: Row) -> str:
    """Format a ``count_key_violations`` row as a readable message."""
    key = ", ".join(PRIMARY_KEYS[summary.table_name])
    counts = {
        "rows with a null key": summary.null_key_rows,
        "repeated": summary.duplicate_keys,
    }
    return f"{summary.table_name} ({key}): " + ", ".join(
        f"{count} {label}" for label, count in counts.items() if count
    )


def log_key_violations(violation_counts: DataFrame) -> list[str]:
    """Log a warning for each ``count_key_violations`` row with violations and return the affected table names."""
    failures = [row for row in violation_counts.collect() if has_key_violations(row)]
    for row in failures:
        log.warning("broken primary key in %s", format_key_violations(row))
    return [row.table_name for row in failures]


def warn_on_invalid_key(table_name: str, df: DataFrame) -> DataFrame:
    """Eagerly validate a mart table's key, warn on violations and return the table. Reads only the key columns."""
    log_key_violations(count_key_violations(table_name, df))
    return df


def warn_on_null_order_id(orders: DataFrame) -> None:
    """Warn on a null transaction id, the only key violation possible right after grouping lines into orders."""
    if not orders.filter("transaction_id IS NULL").isEmpty():
        log.warning(
            "broken primary key in fact_orders (transaction_id): the lines without an id form one order"
        )


def screen(
    df: DataFrame, key_cols: Sequence[str], invalid_keys: DataFrame | None = None
) -> DataFrame:
    """Keep only rows with a non-null, unique key. All rows that share a duplicate key are dropped.

    Unless ``invalid_keys`` (the checkpointed result of ``find_invalid_keys``) is provided, duplicate keys are
    computed eagerly from the key columns alone. The full table is not shuffled.
    """
    non_null_df = df.filter(~any_null(key_cols))
    duplicates = (
        materialize(find_duplicate_keys(non_null_df, key_cols))
        if invalid_keys is None
        else invalid_keys.filter("NOT has_null").select(*key_cols)
    )
    return KeySet(duplicates).others(non_null_df)
