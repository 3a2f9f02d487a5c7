"""Statistics on each step's output tables, for the run log. Each takes a single pass over its table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.amounts import MONEY_TYPE, zero_if_null, total
from tillbook.model.tables import MART, STAGING, Tables
from tillbook.operators.relations import any_null, null_count, union_by_name
from tillbook.plans.building import finished_tables
from tillbook.quality import screening
from tillbook.quality.foreign_keys import orphan_values
from tillbook.quality.keys import count_mart_key_violations
from tillbook.sources.schemas import SOURCES
from tillbook.storage.catalog import sql_name
from tillbook.storage.warehouse import Warehouse

# The monetary amount column of each fact table.
FACT_AMOUNTS = {
    "fact_sales_line": "invoice_value",
    "fact_orders": "order_revenue",
    "fact_marketing_daily": "spend",
}


def raw_table_stats(tables: Tables) -> DataFrame:
    """Count rows, nulls, empty strings and characters per raw table, to detect loads that trim, drop or blank data."""

    def compute_stats(name: str) -> DataFrame:
        df = tables[name]
        string_columns = [
            f"`{column}`" for column, dtype in df.dtypes if dtype == "string"
        ]
        return df.select(
            F.lit(f"raw.{name}").alias("table_name"),
            F.count("*").alias("row_count"),
            null_count(df.columns).alias("null_values"),
            F.expr(
                " + ".join(f"count_if({column} = '')" for column in string_columns)
            ).alias("empty_texts"),
            F.expr(
                " + ".join(
                    f"coalesce(sum(length({column})), 0)" for column in string_columns
                )
            ).alias("text_length"),
        )

    return union_by_name(map(compute_stats, SOURCES)).orderBy("table_name")


def staging_table_stats(raw: Tables, staging: Tables) -> DataFrame:
    """Count source rows, staged rows, nulls and rows without nulls for each staging table."""

    def count_raw_rows(name: str) -> DataFrame:
        return raw[name].selectExpr(
            f"'stg_{name}' AS table_name", "count(*) AS raw_rows"
        )

    def compute_stats(name: str) -> DataFrame:
        df = staging[f"stg_{name}"]
        return df.select(
            F.lit(f"stg_{name}").alias("table_name"),
            F.count("*").alias("staging_rows"),
            null_count(df.columns).alias("null_values"),
            F.count_if(~any_null(df.columns)).alias("complete_rows"),
        )

    return union_by_name(map(count_raw_rows, SOURCES)).join(
        union_by_name(map(compute_stats, SOURCES)), "table_name"
    )


def table_stats(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Return the row count of each named table, plus the total amount for fact tables."""
    return union_by_name(
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            _amount(name),
        )
        for name in names
    )


def _amount(name: str) -> Column:
    return (
        total(FACT_AMOUNTS[name])
        if name in FACT_AMOUNTS
        else F.lit(None).cast(MONEY_TYPE)
    ).alias("amount")


def mart_table_stats(tables: Tables) -> DataFrame:
    """Return ``table_stats`` for the mart, plus whether each table's primary key, if any, is unique and non-null."""
    key_checks = count_mart_key_violations(tables).selectExpr(
        "table_name", "null_key_rows + duplicate_keys = 0 AS key_holds"
    )
    return table_stats(tables, MART).join(key_checks, "table_name", "left")


def compare_table_stats(
    before: Tables, after: Tables, names: Sequence[str]
) -> DataFrame:
    """Return ``table_stats`` for two warehouse snapshots, side by side."""
    before_stats = table_stats(before, names).toDF(
        "table_name", "rows_before", "amount_before"
    )
    after_stats = table_stats(after, names).toDF(
        "table_name", "rows_after", "amount_after"
    )
    joined = before_stats.join(after_stats, "table_name")
    return joined.select(
        "table_name", "rows_before", "rows_after", "amount_before", "amount_after"
    )


def quarantine_stats(tables: Tables) -> DataFrame:
    """Return accepted and quarantined row counts for each staging table, plus ``table_stats`` for the mart."""

    def compute_stats(name: str) -> DataFrame:
        dfs = [tables[screening.accepted(name)], tables[screening.quarantined(name)]]
        return union_by_name(dfs, fill_missing=True).selectExpr(
            f"'{name}' AS table_name",
            "count_if(reason IS NULL) AS row_count",
            "count(reason) AS quarantined_rows",
        )

    return union_by_name(
        [*map(compute_stats, STAGING), table_stats(tables, MART)], fill_missing=True
    )


def published_table_stats(spark: SparkSession, database: str) -> DataFrame:
    """Return row and null counts per mart table in the catalog, plus total amount and orphan rows for fact tables."""
    tables = {name: spark.table(sql_name(name, database)) for name in MART}
    orphan_counts = (
        orphan_values(tables)
        .groupBy("fact_table")
        .sum("fact_rows")
        .toDF("table_name", "orphans")
    )
    stats = union_by_name(
        df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            null_count(df.columns).alias("null_values"),
            _amount(name),
        )
        for name, df in tables.items()
    )
    orphan_rows = F.when(
        F.col("table_name").isin(*FACT_AMOUNTS), zero_if_null("orphans")
    )
    return stats.join(orphan_counts, "table_name", "left").select(
        *stats.columns, orphan_rows.alias("orphan_rows")
    )


def build_stats(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each completed staging and mart table, and the run that built it."""
    return union_by_name(
        warehouse[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{run_id} AS built_in_run",
        )
        for name, run_id in finished_tables(warehouse).items()
    )


def view_stats(spark: SparkSession, views: Sequence[str]) -> DataFrame:
    """Return row and null counts for each named view."""

    def compute_stats(view: str) -> DataFrame:
        df = spark.table(view)
        nulls = null_count(df.columns).alias("null_values")
        return df.select(
            F.lit(view).alias("view_name"), F.count("*").alias("row_count"), nulls
        )

    return union_by_name(map(compute_stats, views))
