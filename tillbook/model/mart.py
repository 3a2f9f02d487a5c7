"""The star schema: date, customer and product dimensions; line, order and daily spend facts.

Rows that violate a key constraint are retained. ``tillbook.quality.keys`` detects and reports them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import MONEY_TYPE, to_money, total
from tillbook.functions.dates import month_start
from tillbook.operators.joins import join_lookup
from tillbook.operators.skew import estimate_hot_keys
from tillbook.session import coalesce_by_input_size

LINE_KEY = ("transaction_id", "product_sku")

# Coupon statuses that qualify a line for its discount.
COUPON_APPLIED = "coupon_status IN ('Used', 'Clicked')"

# Gross line amount, before discount and tax.
GROSS = "CAST(quantity * avg_price AS DECIMAL(22,4))"

# Maps each marketing channel to its spend column in staging.
CHANNELS = {"Offline": "offline_spend", "Online": "online_spend"}

LINE_FACT_COLUMNS = (
    *LINE_KEY,
    "customer_id",
    "transaction_date",
    "quantity",
    "avg_price",
    "delivery_charges",
    "gst_rate",
    "discount_rate_applied",
    "invoice_value",
)
"""Line fact columns exposed to dashboards."""

PRICING_COLUMNS = (
    "product_description",
    "product_category",
    "coupon_status",
    "coupon_code",
    "discount",
    "is_first_tax",
    "is_first_coupon",
)
"""Additional stored columns, so that reports, dimensions and repricing depend only on the line fact."""

ORDER_INPUTS = (
    *LINE_KEY,
    "customer_id",
    "transaction_date",
    "quantity",
    "invoice_value",
)
"""Line fact columns required to aggregate orders."""

BY_MONTH = "trunc(transaction_date, 'month')"


def dim_date(lines: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day with sales, plus an all-null row if any line has a null date."""
    dates = lines.select(F.col("transaction_date").alias("date")).distinct()
    return dates.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month_num"),
        F.monthname("date").alias("month_name"),
        F.substring(F.col("date").cast("string"), 1, 7).alias("year_month"),
        month_start("date").alias("month_start_date"),
    ).orderBy(F.asc_nulls_last("date"))


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per staged customer record, including customers with no orders."""
    return customers.select("customer_id", "gender", "location", "tenure_months")


def customer_attributes(customers: DataFrame) -> DataFrame:
    """Deduplicate to one row per customer id, taking the minimum location and gender, to prevent join fan-out."""
    valid_customers = customers.filter(F.col("customer_id").isNotNull())
    return valid_customers.groupBy("customer_id").agg(
        F.min("location").alias("location"), F.min("gender").alias("gender")
    )


def dim_product(lines: DataFrame) -> DataFrame:
    """Build the product dimension: one row per distinct SKU, description and category in the sales lines."""
    lines_with_sku = lines.filter(F.col("product_sku").isNotNull())
    return coalesce_by_input_size(
        lines_with_sku.select("product_sku", "product_description", "product_category")
    ).distinct()


def price_lines(lines: DataFrame, tax: DataFrame, coupons: DataFrame) -> DataFrame:
    """Build the line fact: join staged lines to their category's tax and monthly coupon, and compute invoice values.

    A line fans out to one row per combination of matching tax and coupon rows; ``is_first_tax`` and ``is_first_coupon``
    flag the first match of each. ``discount`` is the unrounded rate. ``lines`` may be a streaming DataFrame.
    """
    ranked_tax = tax.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY product_category ORDER BY gst_rate) AS tax_match",
    )
    ranked_coupons = coupons.selectExpr(
        "product_category",
        "month_num",
        "coupon_code",
        "discount_pct",
        "row_number() OVER (PARTITION BY product_category, month_num ORDER BY coupon_code, discount_pct) coupon_match",
    )
    lines_with_tax = join_lookup(
        lines.selectExpr("*", "month(transaction_date) AS month_num"),
        ranked_tax,
        ["product_category"],
    )
    enriched_lines = join_lookup(
        lines_with_tax, ranked_coupons, ["product_category", "month_num"]
    ).selectExpr(
        "*",
        f"{discount_rate_sql('discount_pct')} AS discount",
        "coalesce(tax_match, 1) = 1 AS is_first_tax",
        "coalesce(coupon_match, 1) = 1 AS is_first_coupon",
    )
    return with_invoice_value(enriched_lines).select(
        *LINE_FACT_COLUMNS, *PRICING_COLUMNS
    )


def discount_rate_sql(percent_sql: str) -> str:
    """Return a SQL expression for a line's discount rate, given a SQL expression for its coupon percentage."""
    return f"coalesce(IF({COUPON_APPLIED}, CAST({percent_sql} * 0.01 AS DECIMAL(6,5)), NULL), 0.00000)"


def with_invoice_value(lines: DataFrame) -> DataFrame:
    """Set ``invoice_value`` = quantity x price x (1 - discount) x (1 + tax) + delivery, rounded once.

    Null tax and delivery are treated as 0. ``discount_rate_applied`` is the discount rounded for display.
    """
    # Both operand casts are lossless and keep the product within 38 digits, beyond which Spark reduces the scale.
    factor = (
        "CAST((1 - discount) * (1 + coalesce(gst_rate, 0.000000)) AS DECIMAL(14,11))"
    )
    return lines.withColumns(
        {
            "discount_rate_applied": F.expr("CAST(discount AS DECIMAL(10,4))"),
            "invoice_value": F.expr(
                f"CAST({GROSS} * {factor} + coalesce(delivery_charges, 0.0000) AS {MONEY_TYPE})"
            ),
        }
    )


def sales_lines(line_fact: DataFrame) -> DataFrame:
    """Return one row per sales line, removing duplicates introduced by the tax and coupon joins."""
    return line_fact.filter("is_first_tax AND is_first_coupon")


def fact_orders(
    line_fact: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Build the order fact: one row per transaction id with its minimum customer id, earliest date and totals.

    Null transaction ids form one order. An order is flagged as conflicted if its lines have multiple customer ids.

    Regular orders need one shuffle and count distinct products and customers using small sets. The ids are sampled
    eagerly to detect hot keys, and those orders are aggregated by ``orders_in_two_steps`` instead. If the line fact
    isn't materialized, pass its staged lines as ``sample_from`` to avoid pricing them just for the sample.
    """

    def count_distinct(column: str) -> Column:
        return F.size(F.collect_set(column)).cast("bigint")

    def aggregate_with_single_shuffle(lines: DataFrame) -> DataFrame:
        # Repartition first: shuffling an order's few lines is cheaper than shuffling its two partially aggregated sets.
        return _aggregate_orders(lines.repartition("transaction_id"), count_distinct)

    hot_keys = estimate_hot_keys(
        line_fact if sample_from is None else sample_from, ["transaction_id"]
    )
    if not hot_keys:
        return aggregate_with_single_shuffle(line_fact)
    is_hot = hot_keys.may_include(["transaction_id"])
    return aggregate_with_single_shuffle(line_fact.filter(~is_hot)).unionByName(
        orders_in_two_steps(line_fact.filter(is_hot))
    )


def orders_in_two_steps(line_fact: DataFrame) -> DataFrame:
    """Build ``fact_orders`` with a skew-resistant two-stage aggregation, which needs two shuffles but no sampling.

    Lines are pre-aggregated by order and product, and by order and customer, so both final counts are distinct counts.
    """
    by_product = ["transaction_id", "product_sku"]
    by_customer = ["transaction_id", "customer_id"]
    is_customer_group = F.grouping("product_sku") == 1
    partial_aggregates = line_fact.groupingSets(
        [by_product, by_customer], *LINE_KEY, "customer_id"
    ).agg(
        F.min("transaction_date").alias("transaction_date"),
        F.when(is_customer_group, total("invoice_value")).alias("invoice_value"),
        F.when(is_customer_group, F.sum("quantity")).alias("quantity"),
    )
    return _aggregate_orders(partial_aggregates, F.count)


def _aggregate_orders(
    df: DataFrame, count_distinct: Callable[[str], Column]
) -> DataFrame:
    return df.groupBy("transaction_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("transaction_date").alias("transaction_date"),
        total("invoice_value").alias("order_revenue"),
        F.sum("quantity").alias("items_qty"),
        count_distinct("product_sku").alias("distinct_skus"),
        count_distinct("customer_id").alias("customer_variants"),
        has_multiple_customers().alias("is_customer_id_conflicted"),
    )


def has_multiple_customers() -> Column:
    """Return an aggregate that flags orders with multiple customer ids by comparing the minimum and maximum id."""
    return ~F.min("customer_id").eqNullSafe(F.max("customer_id"))


def order_headers(lines: DataFrame) -> DataFrame:
    """Compute the ``fact_orders`` columns used by KPIs, in a single shuffle because no distinct count is needed.

    Revenue is null if the input is unpriced staged lines.
    """
    revenue = (
        total("invoice_value")
        if "invoice_value" in lines.columns
        else F.lit(None).cast(MONEY_TYPE)
    )
    return lines.groupBy("transaction_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("transaction_date").alias("transaction_date"),
        revenue.alias("order_revenue"),
        has_multiple_customers().alias("is_customer_id_conflicted"),
    )


def exclude_conflicted_orders(orders: DataFrame) -> DataFrame:
    """Filter out orders with conflicting customer ids, which customer and revenue metrics exclude entirely."""
    return orders.filter("NOT is_customer_id_conflicted")


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return non-conflicted orders with a non-null date."""
    return exclude_conflicted_orders(orders).filter("transaction_date IS NOT NULL")


def filter_customer_orders(orders: DataFrame) -> DataFrame:
    """Return non-conflicted orders with a non-null date and customer id, for analysing customer behaviour."""
    return filter_dated_orders(orders).filter("customer_id IS NOT NULL")


def fact_marketing_daily(spend: DataFrame) -> DataFrame:
    """Unpivot staged spend to one row per input row and channel, with amounts rounded to cents."""
    wide_spend = spend.select(
        "spend_date",
        *(
            to_money(F.col(column)).alias(channel)
            for channel, column in CHANNELS.items()
        ),
    )
    return wide_spend.unpivot("spend_date", list(CHANNELS), "channel", "spend")
