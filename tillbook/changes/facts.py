"""Incrementally update the line and order fact tables with new, corrected and repriced lines.

Both tables are partitioned by month. An update scans them for the changed keys, but shuffles only the affected
orders and rewrites only the partitions that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.changes import rates
from tillbook.changes.feeds import SALES_CORRECTIONS, ingest_changes
from tillbook.changes.merging import distinct_folders
from tillbook.functions.amounts import to_money, zero_if_null, total, sum_or_zero
from tillbook.functions.dates import month_start
from tillbook.model import mart
from tillbook.operators.key_sets import KeySet
from tillbook.session import map_concurrently, run_concurrently
from tillbook.storage.scratch import materialize
from tillbook.storage.warehouse import FOLDER_COLUMN, Transaction, Warehouse

LINE_FACT_TABLE = "fact_sales_line"
ORDER_FACT_TABLE = "fact_orders"

_DIMENSION_BUILDERS = {"dim_date": mart.dim_date, "dim_product": mart.dim_product}


def write_facts(warehouse: Warehouse, line_fact: DataFrame) -> None:
    """Overwrite the line fact table and the derived order fact table, discarding any previously applied changes."""
    with warehouse.transaction() as work:
        work.replace(
            ORDER_FACT_TABLE,
            mart.fact_orders(work.replace(LINE_FACT_TABLE, line_fact, mart.BY_MONTH)),
            mart.BY_MONTH,
        )


def apply_corrections(
    warehouse: Warehouse, delivery: DataFrame, tax: DataFrame, coupons: DataFrame
) -> None:
    """Run ``correct_lines`` in its own transaction."""
    with warehouse.transaction() as work:
        correct_lines(work, delivery, tax, coupons)


def correct_lines(
    work: Transaction, delivery: DataFrame, tax: DataFrame, coupons: DataFrame
) -> None:
    """Apply a raw batch of corrections to the line fact table and any existing order, date and product tables.

    Corrected lines are priced using their new category and month. Replaying a batch is a no-op.
    """
    latest_changes = ingest_changes(work, LINE_FACT_TABLE, SALES_CORRECTIONS, delivery)
    line_keys, order_keys = map_concurrently(
        work.spark,
        KeySet,
        [latest_changes.select(*mart.LINE_KEY), latest_changes[["transaction_id"]]],
    )
    if not line_keys:
        return
    priced_lines = rates.at_current_rates(
        work, mart.price_lines(latest_changes.filter("NOT is_deleted"), tax, coupons)
    )
    stored_lines = work.located(LINE_FACT_TABLE).select(
        *mart.ORDER_INPUTS, FOLDER_COLUMN
    )
    upserts, affected_order_lines = map_concurrently(
        work.spark, materialize, [priced_lines, order_keys.matching(stored_lines)]
    )

    def update_lines_and_dimensions() -> None:
        folders = distinct_folders(line_keys.matching(affected_order_lines))
        work.rewrite(
            LINE_FACT_TABLE,
            folders,
            line_keys.others(work.read(LINE_FACT_TABLE, folders)),
            upserts,
        )
        _rebuild_dimensions(work, work[LINE_FACT_TABLE], keep_stored=False)

    def update_orders() -> None:
        if ORDER_FACT_TABLE not in work:
            return
        existing_lines = affected_order_lines.drop(FOLDER_COLUMN)
        new_lines = upserts.select(*mart.ORDER_INPUTS)
        current_lines = line_keys.others(existing_lines).unionByName(new_lines)
        _merge_orders(
            work,
            order_keys,
            mart.fact_orders(
                current_lines, sample_from=existing_lines.unionByName(new_lines)
            ),
        )

    run_concurrently(work.spark, update_lines_and_dimensions, update_orders)


def append_lines(work: Transaction, priced_lines: DataFrame) -> None:
    """Append priced lines to the line fact table, then update orders and any existing date and product dimensions."""
    existing_folders = (
        work.tables[LINE_FACT_TABLE].folders if LINE_FACT_TABLE in work else []
    )
    new_lines = work.append(
        LINE_FACT_TABLE, rates.at_current_rates(work, priced_lines), mart.BY_MONTH
    )

    def update_orders() -> None:
        if ORDER_FACT_TABLE in work:
            _append_orders(
                work, new_lines, work.read(LINE_FACT_TABLE, existing_folders)
            )
        else:
            work.replace(
                ORDER_FACT_TABLE, mart.fact_orders(work[LINE_FACT_TABLE]), mart.BY_MONTH
            )

    run_concurrently(
        work.spark,
        update_orders,
        lambda: _rebuild_dimensions(work, new_lines, keep_stored=True),
    )


def apply_rate_changes(
    work: Transaction, tax_changes: DataFrame, coupon_changes: DataFrame
) -> DataFrame | None:
    """Record raw batches of rate changes, reprice the affected lines, and recompute their orders.

    The recorded changes also apply to lines that arrive or are corrected later. Returns the previous versions of the
    updated orders, or None if no orders needed recomputing.
    """
    if not rates.record_changes(work, tax_changes, coupon_changes):
        return None
    outdated = materialize(
        rates.outdated(work, work.located(LINE_FACT_TABLE))
        .select("transaction_id", FOLDER_COLUMN)
        .distinct()
    )
    if folders := distinct_folders(outdated):
        work.rewrite(
            LINE_FACT_TABLE,
            folders,
            rates.at_current_rates(work, work.read(LINE_FACT_TABLE, folders)),
        )
    if not folders or ORDER_FACT_TABLE not in work:
        return None
    order_keys = KeySet(outdated.select("transaction_id"))
    lines = work[LINE_FACT_TABLE].select(*mart.ORDER_INPUTS)
    return _merge_orders(
        work,
        order_keys,
        mart.fact_orders(order_keys.matching(lines), sample_from=lines),
    )


def with_revenue_before(
    orders: DataFrame, previous_orders: DataFrame | None
) -> DataFrame:
    """Add a ``revenue_before`` column using the previous order versions returned by ``apply_rate_changes``.

    Only those orders are looked up. All others are unchanged, so their current revenue is used.
    """
    if previous_orders is None:
        return orders.withColumn("revenue_before", F.col("order_revenue"))
    previous_revenue = previous_orders.select(
        "transaction_id", F.struct("order_revenue").alias("earlier")
    )
    joined_df = KeySet(previous_revenue.select("transaction_id")).with_values(
        orders, previous_revenue
    )
    revenue_expr = "IF(earlier IS NULL, order_revenue, earlier.order_revenue)"
    return joined_df.selectExpr(*orders.columns, f"{revenue_expr} AS revenue_before")


def _rebuild_dimensions(work: Transaction, lines: DataFrame, keep_stored: bool) -> None:
    """Rebuild existing date and product dimensions from ``lines``. For appends, ``keep_stored`` retains current rows."""

    def rebuild(name: str) -> None:
        dimension_df = _DIMENSION_BUILDERS[name](lines)
        work.replace(
            name,
            (
                dimension_df.unionByName(work[name]).distinct()
                if keep_stored
                else dimension_df
            ),
        )

    map_concurrently(
        work.spark, rebuild, [name for name in _DIMENSION_BUILDERS if name in work]
    )


def _append_orders(
    work: Transaction, new_lines: DataFrame, existing_lines: DataFrame
) -> None:
    """Append new orders, and recompute only those existing orders that received new lines."""
    incoming_orders = materialize(mart.fact_orders(new_lines))
    existing_ids = existing_lines.select("transaction_id").union(
        work[ORDER_FACT_TABLE].select("transaction_id")
    )
    if matched_keys := KeySet(
        materialize(
            KeySet(incoming_orders.select("transaction_id"))
            .matching(existing_ids)
            .distinct()
        )
    ):
        matched_lines = matched_keys.matching(
            work[LINE_FACT_TABLE].select(*mart.ORDER_INPUTS)
        )
        _merge_orders(work, matched_keys, mart.orders_in_two_steps(matched_lines))
    work.append(ORDER_FACT_TABLE, matched_keys.others(incoming_orders))


def _merge_orders(
    work: Transaction, order_keys: KeySet, recomputed_orders: DataFrame
) -> DataFrame:
    """Diff recomputed orders against the stored ones for ``order_keys`` and apply the inserts, updates and deletes.

    Each order must be recomputed from all of its current lines. Returns the previous versions of the updated and
    deleted orders.
    """
    combined_df = order_keys.matching(work.located(ORDER_FACT_TABLE)).unionByName(
        recomputed_orders, allowMissingColumns=True
    )
    counts_df = combined_df.groupBy(recomputed_orders.columns).agg(
        F.count("*").alias("sides"), F.max(FOLDER_COLUMN).alias(FOLDER_COLUMN)
    )
    diff_df = materialize(counts_df.filter("sides = 1"))
    if changed_keys := KeySet(diff_df.select("transaction_id")):
        folders = distinct_folders(diff_df)
        upserts = diff_df.filter(F.isnull(FOLDER_COLUMN)).select(
            recomputed_orders.columns
        )
        work.rewrite(
            ORDER_FACT_TABLE,
            folders,
            changed_keys.others(work.read(ORDER_FACT_TABLE, folders)),
            upserts,
        )
    return diff_df.filter(F.isnotnull(FOLDER_COLUMN)).select(recomputed_orders.columns)


def compute_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly order counts and revenue between two order fact snapshots, excluding conflicted orders."""
    sides = ("before", "after")
    combined_df = before.withColumn("side", F.lit("before")).unionByName(
        after.withColumn("side", F.lit("after"))
    )

    def value_for_side(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    return (
        mart.exclude_conflicted_orders(combined_df)
        .groupBy(month_start("transaction_date").alias("month_start_date"))
        .agg(
            *(
                F.count(value_for_side(side, "transaction_id")).alias(f"orders_{side}")
                for side in sides
            ),
            *(
                sum_or_zero(value_for_side(side, "order_revenue")).alias(
                    f"revenue_{side}"
                )
                for side in sides
            ),
        )
        .withColumn(
            "revenue_change", to_money(F.expr("revenue_after - revenue_before"))
        )
    )


def find_stale_orders(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Reconcile orders with the current lines and return mismatches as ``no_order``, ``no_lines`` or ``amount``."""
    stored_orders = orders.selectExpr(
        "transaction_id", "order_revenue", "true AS has_order"
    )
    line_totals = priced_lines.groupBy("transaction_id").agg(
        total("invoice_value").alias("line_revenue"), F.lit(True).alias("has_lines")
    )
    mismatch_type = (
        F.when(F.isnull("has_order"), "no_order")
        .when(F.isnull("has_lines"), "no_lines")
        .when(F.expr("NOT order_revenue <=> line_revenue"), "amount")
    )
    return (
        stored_orders.join(line_totals, "transaction_id", "full")
        .select(
            "transaction_id",
            mismatch_type.alias("finding"),
            "order_revenue",
            "line_revenue",
            to_money(
                zero_if_null("order_revenue") - zero_if_null("line_revenue")
            ).alias("diff"),
        )
        .dropna(subset=["transaction_id", "finding"])
    )
