"""Incremental updates to a stored warehouse between full refreshes."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.changes import facts
from tillbook.changes.feeds import CUSTOMER_UPDATES, merge_into
from tillbook.changes.merging import replace_by_key
from tillbook.functions.amounts import zero_if_null, sum_or_zero
from tillbook.functions.dates import month_start
from tillbook.model.mart import price_lines
from tillbook.model.staging import stage_sales
from tillbook.model.tables import Tables
from tillbook.operators.key_sets import KeySet
from tillbook.operators.relations import create_small_df, union_by_name
from tillbook.plans.loading import REFUSED_FILES, report_refusals
from tillbook.quality.checks import revenue_reconciliation
from tillbook.quality.foreign_keys import ORDER_CUSTOMER
from tillbook.reports.revenue import invoice_breakdown
from tillbook.session import run_concurrently
from tillbook.sources import sales_records
from tillbook.sources.schemas import FEEDS, SOURCES
from tillbook.storage.catalog import sql_name
from tillbook.storage.scratch import materialize
from tillbook.storage.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

LOADED_FILES = "online_sales.loaded_files"

_RATE_FEEDS = ("tax_changes", "coupon_changes")


def apply_feeds(
    warehouse: Warehouse,
    batches: Mapping[str, DataFrame],
    lookups: Tables | None = None,
) -> None:
    """Apply batches keyed by ``FEEDS`` name in one commit: sales files, corrections, rate changes, customer updates.

    Only the affected orders and months are recomputed, and applying a batch is idempotent. Lines are priced using the
    tax and coupon staging tables in ``lookups``, which defaults to the warehouse's own tables.
    """
    if unknown_feeds := batches.keys() - FEEDS.keys():
        raise ValueError(f"not a feed: {', '.join(sorted(unknown_feeds))}")
    with warehouse.transaction() as work:
        steps = [
            lambda: _update_sales(work, batches, work if lookups is None else lookups)
        ]
        if "customer_updates" in batches:
            steps.append(
                lambda: merge_into(
                    work, "dim_customer", CUSTOMER_UPDATES, batches["customer_updates"]
                )
            )
        run_concurrently(work.spark, *steps)


def _update_sales(
    work: Transaction, batches: Mapping[str, DataFrame], lookups: Tables
) -> None:
    for name, handler in (
        ("sales_csv_records", add_sales_files),
        ("sales_corrections", facts.correct_lines),
    ):
        if name in batches:
            handler(
                work,
                batches[name],
                lookups["stg_tax_amount"],
                lookups["stg_discount_coupon"],
            )
    if batches.keys() & _RATE_FEEDS:
        changes = [
            batches.get(name, create_small_df(work.spark, [], FEEDS[name].toDDL()))
            for name in _RATE_FEEDS
        ]
        facts.apply_rate_changes(work, *changes)


def add_sales_files(
    work: Transaction, records: DataFrame, tax: DataFrame, coupons: DataFrame
) -> None:
    """Load each valid file in a batch exactly once, through raw and staging into the fact and dimension tables.

    ``LOADED_FILES`` tracks loaded files by name. Rejected files stay in ``REFUSED_FILES`` until fixed and resubmitted.
    """
    if LOADED_FILES in work:
        records = KeySet(work[LOADED_FILES].select("file_name")).others(records)
    audit = materialize(sales_records.audit_files(records))
    rejected = audit.filter("bad_records > 0")
    accepted = audit.filter("bad_records = 0")
    replace_by_key(work, REFUSED_FILES, KeySet(audit.select("file_name")), rejected)
    report_refusals(rejected, work.root)
    if accepted.isEmpty():
        return
    lines = sales_records.accepted_lines(records, rejected).select(
        SOURCES["online_sales"].names
    )
    staged, _ = run_concurrently(
        work.spark,
        lambda: work.append(
            "stg_online_sales", stage_sales(work.append("online_sales", lines))
        ),
        lambda: work.append(LOADED_FILES, accepted.select("file_name", "data_records")),
    )
    facts.append_lines(work, price_lines(staged, tax, coupons))


def reconcile(tables: Tables) -> bool:
    """Return whether every stored order's revenue equals the sum of its lines. Log a warning on a mismatch."""
    result = revenue_reconciliation(
        tables[facts.LINE_FACT_TABLE], tables[facts.ORDER_FACT_TABLE]
    ).first()
    if result.bad_transactions:
        log.warning(
            "%d orders differ from their lines, by up to %s",
            result.bad_transactions,
            result.max_abs_diff,
        )
    return not result.bad_transactions


def monthly_revenue_reconciliation(
    tables: Snapshot, database: str | None = None
) -> DataFrame:
    """Compare monthly revenue across the line fact, the invoice breakdown, the order fact and the published views.

    Also reports line count, discount, orders with an unknown customer, and new customers. Missing metrics default to 0.
    """
    month = month_start("transaction_date").alias("month_start_date")
    order_counts = (
        tables[facts.ORDER_FACT_TABLE]
        .filter(ORDER_CUSTOMER.condition)
        .groupBy(month, "customer_id")
        .count()
    )
    orphans = order_counts.join(
        tables["dim_customer"].select("customer_id").distinct(),
        "customer_id",
        "left_anti",
    )

    def read_view(name: str) -> DataFrame:
        return tables.spark.table(sql_name(f"vw_{name}", database))

    def select_metrics(df: DataFrame, *exprs: str) -> DataFrame:
        return df.selectExpr("month_start_date", *exprs)

    cohorts = read_view("cohort_retention").withColumnRenamed(
        "cohort_month", "month_start_date"
    )
    sources = [
        select_metrics(
            tables[facts.LINE_FACT_TABLE].select("*", month),
            "1 AS line_rows",
            "invoice_value AS line_revenue",
        ),
        select_metrics(
            invoice_breakdown(tables[facts.LINE_FACT_TABLE]),
            "revenue AS breakdown_revenue",
            "discount_amount AS breakdown_discount",
        ),
        select_metrics(
            tables[facts.ORDER_FACT_TABLE].select("*", month), "order_revenue"
        ),
        select_metrics(orphans, "count AS unlisted_orders"),
        select_metrics(
            read_view("monthly_marketing_efficiency"), "revenue AS kpi_revenue"
        ),
        select_metrics(
            cohorts.filter("month_index = 0"), "active_customers AS new_customers"
        ),
    ]
    metrics = union_by_name(sources, fill_missing=True)
    sums = [
        (
            sum_or_zero(name)
            if dtype.startswith("decimal")
            else zero_if_null(F.sum(name))
        ).alias(name)
        for name, dtype in metrics.dtypes[1:]
    ]
    return metrics.groupBy("month_start_date").agg(*sums)
