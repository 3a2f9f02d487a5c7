"""Entry points for querying each staging and mart table from a data folder.

Primary key violations are logged as warnings. With ``strict``, an invalid date or rate raises instead of becoming null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.model.mart import LINE_FACT_COLUMNS
from tillbook.model.tables import Shop
from tillbook.quality.keys import warn_on_invalid_key, warn_on_null_order_id
from tillbook.storage.warehouse import Warehouse


def _store_and_check_key(shop: Shop, name: str) -> DataFrame:
    return warn_on_invalid_key(
        name, Warehouse.temporary(shop.spark).store(name, shop[name])
    )


def stg_online_sales(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return sales lines with trimmed ids and labels, parsed dates and a normalized coupon status."""
    return Shop(spark, data_dir, strict)["stg_online_sales"]


def stg_customer_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a trimmed id and location and a title-cased gender."""
    return Shop(spark, data_dir)["stg_customer_data"]


def stg_discount_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly coupons with month numbers added."""
    return Shop(spark, data_dir)["stg_discount_coupon"]


def stg_tax_amount(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the numeric tax rate for each product category."""
    return Shop(spark, data_dir, strict)["stg_tax_amount"]


def stg_marketing_spend(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return daily marketing spend with parsed dates."""
    return Shop(spark, data_dir, strict)["stg_marketing_spend"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sales dates with their year and month attributes."""
    return Shop(spark, data_dir)["dim_date"]


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer dimension, validate its primary key and return the stored table."""
    return _store_and_check_key(Shop(spark, data_dir), "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return each distinct SKU, description and category sold, validating the primary key."""
    return _store_and_check_key(Shop(spark, data_dir), "dim_product")


def fact_sales_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the sales lines with tax, discount and exact invoice value, validating the primary key."""
    lines = Shop(spark, data_dir)["fact_sales_line"].select(*LINE_FACT_COLUMNS)
    return warn_on_invalid_key(
        "fact_sales_line", Warehouse.temporary(spark).store("fact_sales_line", lines)
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the priced lines aggregated by order, flagging orders with multiple customer ids."""
    orders = Warehouse.temporary(spark).store(
        "fact_orders", Shop(spark, data_dir)["fact_orders"]
    )
    warn_on_null_order_id(orders)
    return orders


def fact_marketing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketing spend with one row per day and channel."""
    return warn_on_invalid_key(
        "fact_marketing_daily", Shop(spark, data_dir)["fact_marketing_daily"]
    )
