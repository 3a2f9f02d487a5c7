"""The validation suite: 25 PASS/FAIL checks in six blocks.

Checks are read-only and report failures as rows instead of raising exceptions, so a run always returns every result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import MONEY_TYPE, total
from tillbook.model.mart import CHANNELS
from tillbook.model.tables import PRIMARY_KEYS, Tables
from tillbook.operators.relations import union_by_name
from tillbook.quality.foreign_keys import FOREIGN_KEYS
from tillbook.quality.keys import find_duplicate_keys
from tillbook.sources.schemas import SOURCES

# Predicates that identify invalid fact rows, keyed by table and then by report label.
INVALID_VALUE_CONDITIONS = {
    "fact_sales_line": {
        "invoice_value < 0": "invoice_value < 0",
        "quantity <= 0": "coalesce(quantity, 0) <= 0",
        "avg_price < 0": "avg_price < 0",
        "discount_rate_applied outside [0, 1]": "discount_rate_applied NOT BETWEEN 0 AND 1",
    },
    "fact_orders": {"order_revenue < 0": "order_revenue < 0"},
    "fact_marketing_daily": {"spend < 0": "spend < 0"},
}


def with_status(results: DataFrame, measure: str) -> DataFrame:
    """Add ``check_status``: PASS if the measure is 0, FAIL if it is nonzero or null."""
    return results.selectExpr("*", f"IF({measure} = 0, 'PASS', 'FAIL') AS check_status")


def _count_where(table: str, df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Count the rows matching each named condition in a single pass, returning one row per condition."""
    counts = (
        f"struct('{table}: {name}', count_if({condition}))"
        for name, condition in conditions.items()
    )
    return df.selectExpr(
        f"inline(array({', '.join(counts)})) AS (check_name, bad_rows)"
    )


def _build_check_results(counts: Iterable[DataFrame]) -> DataFrame:
    return with_status(union_by_name(counts), "bad_rows")


def row_parity(tables: Tables) -> DataFrame:
    """Check that each staging table has the same row count as its raw table. The two are counted independently."""
    counts = union_by_name(
        tables[name].selectExpr(
            f"'{source}' AS table_name", f"{is_raw} AS is_raw", "count(*) AS row_count"
        )
        for source in SOURCES
        for name, is_raw in ((source, True), (f"stg_{source}", False))
    )
    comparison = counts.groupBy("table_name").agg(
        F.expr("sum(row_count) FILTER (WHERE is_raw) AS raw_rows"),
        F.expr("sum(row_count) FILTER (WHERE NOT is_raw) AS staging_rows"),
    )
    return with_status(
        comparison.selectExpr("*", "staging_rows - raw_rows AS diff"), "diff"
    ).orderBy("table_name")


def revenue_reconciliation(line_fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Check that each order's revenue equals the sum of its lines to the cent. Fails if there is nothing to compare."""
    line_totals = line_fact.groupBy("transaction_id").agg(
        total("invoice_value").alias("from_lines")
    )
    diffs = orders.join(line_totals, "transaction_id").selectExpr(
        "abs(order_revenue - from_lines) AS gap"
    )
    summary = diffs.selectExpr(
        "count(*) AS total_transactions",
        "IF(count(*) > 0, count_if(gap >= 0.01), NULL) AS bad_transactions",
        f"CAST(max(gap) AS {MONEY_TYPE}) AS max_abs_diff",
    )
    return with_status(summary, "bad_transactions")


def referential_integrity(tables: Tables) -> DataFrame:
    """Count fact rows whose product, customer or date is missing from its dimension."""
    counts = union_by_name(
        foreign_key.missing_values(tables).selectExpr(
            f"'{foreign_key.check_name}' AS check_name",
            "coalesce(sum(count), 0) AS orphan_rows",
        )
        for foreign_key in FOREIGN_KEYS
    )
    return with_status(counts, "orphan_rows")


def check_key_integrity(tables: Tables) -> DataFrame:
    """Count null keys in the line fact, and duplicate keys in the three fact tables and the customer dimension."""
    null_conditions = {
        f"NULL {column}": f"{column} IS NULL"
        for column in PRIMARY_KEYS["fact_sales_line"]
    }
    counts = [
        _count_where("fact_sales_line", tables["fact_sales_line"], null_conditions)
    ]
    for name in (
        "fact_sales_line",
        "fact_orders",
        "fact_marketing_daily",
        "dim_customer",
    ):
        key = PRIMARY_KEYS[name]
        key_label = key[0] if len(key) == 1 else f"({', '.join(key)})"
        counts.append(
            _count_where(
                name,
                find_duplicate_keys(tables[name], key),
                {f"duplicate {key_label}": "true"},
            )
        )
    return _build_check_results(counts)


def value_sanity(tables: Tables) -> DataFrame:
    """Count fact rows with invalid amounts, quantities or discounts."""
    return _build_check_results(
        _count_where(name, tables[name], conditions)
        for name, conditions in INVALID_VALUE_CONDITIONS.items()
    )


def spend_completeness(marketing: DataFrame) -> DataFrame:
    """Count spend dates that don't have exactly two channels, and rows with an unknown channel."""
    table = "fact_marketing_daily"
    daily_counts = marketing.groupBy("spend_date").agg(
        F.count_distinct("channel").alias("channels")
    )
    return _build_check_results(
        [
            _count_where(
                table,
                daily_counts,
                {
                    "spend_date missing Online or Offline": f"channels != {len(CHANNELS)}"
                },
            ),
            _count_where(
                table,
                marketing,
                {"unknown channel value": f"channel NOT IN {tuple(CHANNELS)}"},
            ),
        ]
    )


def run_validation_suite(tables: Tables) -> DataFrame:
    """Run all 25 checks on the raw, staging and mart tables, returning block, check_name, measure and check_status."""
    reconciliation = revenue_reconciliation(
        tables["fact_sales_line"], tables["fact_orders"]
    )
    blocks = [
        (row_parity(tables), "table_name", "diff"),
        (reconciliation, "'revenue_reconciliation'", "bad_transactions"),
        (referential_integrity(tables), "check_name", "orphan_rows"),
        (check_key_integrity(tables), "check_name", "bad_rows"),
        (value_sanity(tables), "check_name", "bad_rows"),
        (spend_completeness(tables["fact_marketing_daily"]), "check_name", "bad_rows"),
    ]
    return union_by_name(
        results.selectExpr(
            f"{block} AS block",
            f"{name} AS check_name",
            f"{measure} AS measure",
            "check_status",
        )
        for block, (results, name, measure) in enumerate(blocks, 1)
    )
