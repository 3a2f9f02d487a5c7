"""Registration of Parquet folders and queries as Spark SQL views.

A qualified name, such as ``mart.fact_orders``, creates a persistent view that other applications can find in the
catalog. An unqualified name creates a session-scoped temporary view.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tillbook.storage.manifest import TableEntry


def sql_name(name: str, database: str | None) -> str:
    """Return the name, qualified with the database if one is given."""
    if database is None:
        return name
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(f"not a database name: {database!r}")
    return f"{database}.{name}"


def is_persistent(name: str) -> bool:
    """Return whether the name refers to a persistent view rather than a temporary one."""
    return "." in name


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table_names(spark: SparkSession, root: str, table: TableEntry) -> None:
    """Point all of a table's SQL views at its current folders. Dependent views pick up the change."""
    for name, columns in table.sql_names.items():
        if not is_persistent(name):
            df = spark.read.schema(table.columns).parquet(
                *(f"{root}/{folder}" for folder in table.folders)
            )
            df.select(columns).createOrReplaceTempView(name)
            continue
        database, _, _ = name.partition(".")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(f'{root}/_catalog')}"
        )
        if table.folders:
            path_glob = f"{root}/{{{','.join(table.folders)}}}".replace("`", "``")
            define_view(
                spark,
                name,
                f"SELECT `{'`, `'.join(columns)}` FROM parquet.`{path_glob}`",
            )
        else:
            nulls = (
                f"CAST(NULL AS {table.columns[column].dataType.simpleString()}) `{column}`"
                for column in columns
            )
            define_view(spark, name, f"SELECT {', '.join(nulls)} WHERE false")


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. Spark stores the query text and resolves it on every read."""
    view_type = "VIEW" if is_persistent(name) else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {view_type} {name} AS {query}")
