"""Dashboard cube with exact metrics for every combination of month, product category and customer location.

Distinct counts are not additive, and ``cube`` with two of them would expand every line sixteen times or more.
Instead, each order and each customer is flagged once per group it occurs in, for every grouping set. The flags are
additive, so the cube runs on data pre-aggregated to one row per month, category and location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import total
from tillbook.functions.dates import month_start
from tillbook.model.mart import customer_attributes

_CELL = ("month_start_date", "product_category")

# Grouping sets for the distinct counts, ordered by rollup level.
_SCOPES = ("cell", "month", "category", "all")


def revenue_cube(priced_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Cube the orders, customers, units and revenue of non-conflicted orders by month, category and location.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and 1 for location. Each
    customer has one location, so counts are additive across locations without extra flags.
    """
    per_order = _flag_distinct_per_scope(
        _order_cells(priced_lines), "transaction_id", "orders"
    )
    per_customer = per_order.groupBy("customer_id", *_CELL).agg(
        *_sum_measures("orders")
    )
    cells = (
        _flag_distinct_per_scope(per_customer, "customer_id", "customers")
        .join(customer_attributes(customers), "customer_id", "left")
        .groupBy(*_CELL, "location")
        .agg(*_sum_measures("orders", "customers"))
    )

    def get_count(measure: str) -> Column:
        scope_cols = ", ".join(f"{measure}_in_{scope}" for scope in _SCOPES)
        return F.expr(f"array({scope_cols})[rollup_level div 2] AS {measure}")

    return (
        cells.cube(*_CELL, "location")
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            *_sum_measures("orders", "customers"),
        )
        .select(
            "rollup_level",
            *_CELL,
            "location",
            get_count("orders"),
            get_count("customers"),
            "units",
            "revenue",
        )
    )


def _order_cells(priced_lines: DataFrame) -> DataFrame:
    """Aggregate to one row per non-conflicted order, month and category, with the order's customer id."""
    cells = (
        priced_lines.filter("transaction_id IS NOT NULL")
        .groupBy(
            "transaction_id",
            month_start("transaction_date").alias("month_start_date"),
            "product_category",
        )
        .agg(
            F.min("customer_id").alias("least"),
            F.max("customer_id").alias("greatest"),
            F.sum("quantity").alias("units"),
            total("invoice_value").alias("revenue"),
        )
    )
    order_window = Window.partitionBy("transaction_id").orderBy(*_CELL)
    order_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    id_bounds = {
        "customer_id": F.min("least").over(order_window),
        "greatest": F.max("greatest").over(order_window),
    }
    return cells.withColumns(id_bounds).filter("customer_id <=> greatest")


def _flag_distinct_per_scope(cells: DataFrame, id_col: str, measure: str) -> DataFrame:
    """Add ``<measure>_in_<scope>`` flags, set to 1 on exactly one row per non-null id in each group of that scope.

    The windows process one row per month and category for each id, regardless of how many lines it has.
    """

    def is_first(column: str, *order_by: str) -> Column:
        value = F.struct(column)
        return ~value.eqNullSafe(
            F.lag(value).over(Window.partitionBy(id_col).orderBy(*order_by))
        )

    month, category = _CELL
    conds = (
        F.lit(True),
        is_first(month, *_CELL),
        is_first(category, category),
        is_first(id_col, *_CELL),
    )
    flags = {
        f"{measure}_in_{scope}": (cond & F.isnotnull(id_col)).cast("int")
        for scope, cond in zip(_SCOPES, conds)
    }
    return cells.withColumns(flags)


def _sum_measures(*distinct_measures: str) -> list[Column]:
    columns = [
        f"{measure}_in_{scope}" for measure in distinct_measures for scope in _SCOPES
    ]
    return [
        *(F.sum(column).alias(column) for column in [*columns, "units"]),
        total("revenue").alias("revenue"),
    ]
