"""Query entry points that run each data quality check and diagnostic against a data directory."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from tillbook.model.tables import Shop, Tables
from tillbook.quality import checks, keys, profiles
from tillbook.quality.quarantine import quarantine
from tillbook.storage.warehouse import Warehouse


def _load_mart_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Load the shop's tables. Unless already stored, orders omit their distinct counts, which no check reads."""
    shop = Shop(spark, data_dir)
    return ChainMap({"fact_orders": shop.orders()}, shop)


def check_row_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that staging neither dropped nor duplicated raw rows."""
    return checks.row_parity(Shop(spark, data_dir))


def check_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every order's revenue equals the sum of its lines."""
    shop = Shop(spark, data_dir)
    return checks.revenue_reconciliation(shop["fact_sales_line"], shop.orders())


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows whose product, customer or date is missing from its dimension."""
    return checks.referential_integrity(_load_mart_tables(spark, data_dir))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate keys in the fact tables and the customer dimension."""
    return checks.check_key_integrity(_load_mart_tables(spark, data_dir))


def check_value_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with invalid amounts, quantities or discounts."""
    return checks.value_sanity(_load_mart_tables(spark, data_dir))


def check_spend_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every spend day has exactly the two expected channels."""
    return checks.spend_completeness(Shop(spark, data_dir)["fact_marketing_daily"])


def broken_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null and duplicate key values that fail a key check or block a build."""
    return keys.list_invalid_key_values(_load_mart_tables(spark, data_dir))


def order_conflict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of orders with zero, one or multiple customer ids."""
    return profiles.conflict_summary(Shop(spark, data_dir)["fact_orders"])


def quarantine_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid sales lines to separate tables, and return the invalid ones with their reasons."""
    return quarantine(
        Warehouse.temporary(spark), Shop(spark, data_dir)["stg_online_sales"]
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tax rate and coupon matches per category and month to reveal missing or duplicate lookup rows."""
    shop = Shop(spark, data_dir)
    return profiles.lookup_coverage(
        shop["stg_online_sales"], shop["stg_tax_amount"], shop["stg_discount_coupon"]
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column to show how many values cleaning set to null or merged."""
    return profiles.column_profile(Shop(spark, data_dir))
