"""Table definitions and their dependencies, and ``Shop``, which resolves tables by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import mart, staging
from tillbook.sources.exports import has_export, read_export
from tillbook.sources.schemas import SCHEMAS, SOURCES
from tillbook.storage.warehouse import Warehouse


class Tables(Protocol):
    """Interface for looking up tables by name, such as a ``Shop``, a ``Warehouse``, a warehouse snapshot or a dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class TableDefinition:
    """A table's build function and inputs, with an optional primary key and SQL partition expression."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: tuple[str, ...] = ()
    has_strict_mode: bool = False
    partition_by: str | None = None

    def over(self, tables: Tables, strict: bool = False) -> DataFrame:
        """Build the table as a lazy query over its inputs in ``tables``."""
        options = {"strict": strict} if self.has_strict_mode else {}
        return self.build(*(tables[name] for name in self.inputs), **options)


STAGING = {
    "stg_online_sales": TableDefinition(
        staging.stage_sales, ("online_sales",), has_strict_mode=True
    ),
    "stg_customer_data": TableDefinition(staging.stage_customers, ("customer_data",)),
    "stg_discount_coupon": TableDefinition(staging.stage_coupons, ("discount_coupon",)),
    "stg_tax_amount": TableDefinition(
        staging.stage_tax, ("tax_amount",), has_strict_mode=True
    ),
    "stg_marketing_spend": TableDefinition(
        staging.stage_spend, ("marketing_spend",), has_strict_mode=True
    ),
}

MART = {
    "dim_date": TableDefinition(mart.dim_date, ("stg_online_sales",)),
    "dim_customer": TableDefinition(
        mart.dim_customer, ("stg_customer_data",), key=("customer_id",)
    ),
    "dim_product": TableDefinition(
        mart.dim_product, ("stg_online_sales",), key=("product_sku",)
    ),
    "fact_sales_line": TableDefinition(
        mart.price_lines,
        ("stg_online_sales", "stg_tax_amount", "stg_discount_coupon"),
        key=mart.LINE_KEY,
        partition_by=mart.BY_MONTH,
    ),
    "fact_orders": TableDefinition(
        mart.fact_orders,
        ("fact_sales_line",),
        key=("transaction_id",),
        partition_by=mart.BY_MONTH,
    ),
    "fact_marketing_daily": TableDefinition(
        mart.fact_marketing_daily,
        ("stg_marketing_spend",),
        key=("spend_date", "channel"),
    ),
}

MODEL = STAGING | MART

PRIMARY_KEYS = {name: table.key for name, table in MART.items() if table.key}
PARTITIONS = {
    name: table.partition_by for name, table in MART.items() if table.partition_by
}


class Shop:
    """Catalog of the shop's tables in a folder containing Parquet exports, a warehouse, or both.

    ``shop[name]`` reads the table if it is stored there, and otherwise derives it lazily from its inputs. With
    ``strict``, deriving a table fails on invalid dates and non-numeric tax rates.
    """

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        self.spark = spark
        self.folder = str(folder)
        self.strict = strict
        self._stored = Warehouse(spark, self.folder).snapshot()
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read_or_derive(name)
        return self._frames[name]

    def _read_or_derive(self, name: str) -> DataFrame:
        if name in self._stored:
            return self._stored[name]
        if name == "fact_orders":
            return mart.fact_orders(
                self["fact_sales_line"], sample_from=self._cheapest_lines()
            )
        if name in MODEL:
            return MODEL[name].over(self, self.strict)
        return read_export(self.spark, self.folder, name)

    def _cheapest_lines(self) -> DataFrame:
        return self[
            (
                "fact_sales_line"
                if "fact_sales_line" in self._stored
                else "stg_online_sales"
            )
        ]

    def table_names(self) -> set[str]:
        """Return the names of the folder's stored and exported tables, and of all tables derivable from them."""
        exported = [
            name for name in SCHEMAS if has_export(self.spark, self.folder, name)
        ]
        names = {*self._stored.tables, *exported}
        for name, table in MODEL.items():
            if names.issuperset(table.inputs):
                names.add(name)
        return names

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the five source tables from which all others are built."""
        return {name: self[name] for name in SOURCES}

    def lines(self) -> DataFrame:
        """Return current sales lines with their staged columns, preferring the stored line fact, which has updates."""
        if "fact_sales_line" in self._stored:
            return mart.sales_lines(self["fact_sales_line"])
        return self["stg_online_sales"]

    def orders(self, revenue: bool = True) -> DataFrame:
        """Return orders from the cheapest available source. ``revenue=False`` skips pricing and its lookup joins."""
        if "fact_orders" in self._stored:
            return self["fact_orders"]
        return mart.order_headers(
            self["fact_sales_line"] if revenue else self._cheapest_lines()
        )
