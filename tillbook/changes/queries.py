"""Query entry points for the change jobs. Jobs that modify stored tables run in a temporary warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.changes import facts
from tillbook.changes.feeds import (
    CUSTOMER_UPDATES,
    IS_LATE,
    SALES_CORRECTIONS,
    merge,
    apply_changes,
)
from tillbook.model.mart import price_lines
from tillbook.model.tables import Shop
from tillbook.storage.warehouse import Warehouse

PERIOD_CLOSE = datetime(2021, 1, 1)
"""Default timestamp of the accounting period close."""


def _create_warehouse_with(shop: Shop, table_name: str) -> Warehouse:
    warehouse = Warehouse.temporary(shop.spark)
    warehouse.store(table_name, shop[table_name])
    return warehouse


def merge_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged sales lines and merge late-arriving inserts, updates and deletes into them."""
    shop = Shop(spark, data_dir)
    target = "stg_online_sales"
    return merge(
        _create_warehouse_with(shop, target),
        target,
        SALES_CORRECTIONS,
        shop["sales_corrections"],
    )


def merge_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension and upsert the customer updates into it."""
    shop = Shop(spark, data_dir)
    target = "dim_customer"
    return merge(
        _create_warehouse_with(shop, target),
        target,
        CUSTOMER_UPDATES,
        shop["customer_updates"],
    )


def incremental_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both sales fact tables, apply on-time and then late corrections, and return the order fact table."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    facts.write_facts(warehouse, shop[facts.LINE_FACT_TABLE])
    for arrival_filter in (f"NOT ({IS_LATE})", IS_LATE):
        corrections = shop["sales_corrections"].filter(arrival_filter)
        facts.apply_corrections(
            warehouse, corrections, shop["stg_tax_amount"], shop["stg_discount_coupon"]
        )
    return warehouse[facts.ORDER_FACT_TABLE]


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, close: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Compare monthly revenue at the period close with revenue restated for corrections received since."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    rate_tables = shop["stg_tax_amount"], shop["stg_discount_coupon"]
    before_close = f"received_at < TIMESTAMP_NTZ '{close}'"

    facts.write_facts(warehouse, shop[facts.LINE_FACT_TABLE])
    facts.apply_corrections(
        warehouse, shop["sales_corrections"].filter(before_close), *rate_tables
    )
    orders_at_close = warehouse[facts.ORDER_FACT_TABLE]
    facts.apply_corrections(
        warehouse,
        shop["sales_corrections"].filter(f"NOT ({before_close})"),
        *rate_tables,
    )
    return facts.compute_restatement(orders_at_close, warehouse[facts.ORDER_FACT_TABLE])


def rebuild_after_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both sales fact tables, reprice for tax and coupon changes, and return old and new revenue per order."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    facts.write_facts(warehouse, shop[facts.LINE_FACT_TABLE])
    with warehouse.transaction() as txn:
        superseded = facts.apply_rate_changes(
            txn, shop["tax_changes"], shop["coupon_changes"]
        )
    return facts.with_revenue_before(txn[facts.ORDER_FACT_TABLE], superseded)


def reconcile_stale_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose revenue no longer matches their corrected lines."""
    shop = Shop(spark, data_dir)
    latest_changes = SALES_CORRECTIONS.winners(shop["sales_corrections"])
    lines = apply_changes(shop["stg_online_sales"], SALES_CORRECTIONS, latest_changes)
    return facts.find_stale_orders(
        shop.orders(),
        price_lines(lines, shop["stg_tax_amount"], shop["stg_discount_coupon"]),
    )
