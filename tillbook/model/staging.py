"""Staging: row-level cleaning and type conversion of raw data. No rows are added, dropped or shuffled.

Every function accepts a batch or streaming DataFrame. Unparseable values become null; in ``strict`` mode, invalid
dates and non-numeric tax rates fail the job instead. Columns listed in ``keep`` pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import parse_percent_rate
from tillbook.functions.dates import month_number, parse_export_date
from tillbook.functions.text import ascii_lower, label, title_case

# Maps each canonical coupon status to its lowercase aliases.
COUPON_STATUSES = {
    "Used": ("used", "yes", "y"),
    "Clicked": ("clicked",),
    "Not Used": ("not used", "no", "n"),
}


def _normalize_coupon_status(column: str) -> Column:
    """Map known statuses to their canonical value. Unknown ones are only trimmed, so they can still be reported."""
    trimmed = F.trim(column)
    map_entries = ", ".join(
        f"'{alias}', '{status}'"
        for status, aliases in COUPON_STATUSES.items()
        for alias in aliases
    )
    normalized = F.try_element_at(F.expr(f"map({map_entries})"), ascii_lower(trimmed))
    # Fast path: nearly all lines already have a canonical status and skip the lookup.
    return F.when(trimmed.isin(*COUPON_STATUSES), trimmed).otherwise(
        F.coalesce(normalized, trimmed)
    )


def stage_sales(
    raw: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Trim ids and labels, parse the date and normalize the coupon status."""
    return raw.select(
        label("customerid").alias("customer_id"),
        label("transaction_id").alias("transaction_id"),
        parse_export_date(F.col("transaction_date"), strict).alias("transaction_date"),
        *(
            label(name).alias(name)
            for name in ("product_sku", "product_description", "product_category")
        ),
        "quantity",
        "avg_price",
        "delivery_charges",
        _normalize_coupon_status("coupon_status").alias("coupon_status"),
        *keep,
    )


def stage_customers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim the id and location and convert gender to title case."""
    return raw.select(
        label("customerid").alias("customer_id"),
        title_case(F.trim("gender")).alias("gender"),
        label("location").alias("location"),
        "tenure_months",
        *keep,
    )


def stage_coupons(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim the coupon labels and derive the month number from the month name."""
    month_name = label("month")
    return raw.select(
        month_name.alias("month_name"),
        month_number(month_name).alias("month_num"),
        label("product_category").alias("product_category"),
        label("coupon_code").alias("coupon_code"),
        "discount_pct",
        *keep,
    )


def stage_tax(
    raw: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each category's tax percentage string into a numeric rate."""
    return raw.select(
        label("product_category").alias("product_category"),
        parse_percent_rate(F.col("gst"), strict).alias("gst_rate"),
        *keep,
    )


def stage_spend(
    raw: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the date column of the daily marketing spend."""
    spend_date = parse_export_date(F.col("date"), strict)
    return raw.select(
        spend_date.alias("spend_date"), "offline_spend", "online_spend", *keep
    )
