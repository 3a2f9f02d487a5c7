"""Approximate metrics from sketches: mergeable, bounded-size summaries that avoid rescanning historical data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.model.mart import filter_customer_orders, filter_dated_orders

SKETCH_BITS = 14
"""A sketch has 2^14 entries, which gives distinct counts a standard error below 1%."""

PERCENTILES = (25, 50, 75, 90, 99)


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return each day's order count and a HyperLogLog sketch of its customers (at most 17 kB)."""
    return (
        filter_customer_orders(orders)
        .groupBy(F.col("transaction_date").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )


def active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into orders and estimated distinct customers per day, month, year and overall."""
    periods = "map('day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year'), 'all', NULL)"
    return (
        daily_sketches.selectExpr(
            f"explode({periods}) AS (grain, period_start)", "orders", "customers"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
    )


def monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a Theta sketch of each month's buyers (at most 263 kB). Unlike HyperLogLog, it supports intersection."""
    return (
        filter_customer_orders(orders)
        .groupBy(month_start("transaction_date").alias("month_start_date"))
        .agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    )


def returning_customers(monthly_sketches: DataFrame, months: int = 6) -> DataFrame:
    """Estimate how many of each month's buyers buy again 1 to ``months`` months later, using only the sketches."""
    shifted = monthly_sketches.selectExpr(
        "*", f"explode(sequence(1, {months})) AS months_later"
    ).selectExpr(
        "add_months(month_start_date, -months_later) AS month_start_date",
        "months_later",
        "buyers AS later_buyers",
    )
    buyer_count = F.theta_sketch_estimate("buyers")
    overlap_count = F.theta_sketch_estimate(
        F.theta_intersection("buyers", "later_buyers")
    )
    return monthly_sketches.join(shifted, "month_start_date").select(
        "month_start_date",
        "months_later",
        buyer_count.alias("buyers_estimate"),
        F.least(overlap_count, buyer_count).alias("returning_estimate"),
    )


def order_value_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate order value percentiles per month, with a relative rank error of at most ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_month = (
        filter_dated_orders(orders)
        .filter("order_revenue IS NOT NULL")
        .groupBy(month_start("transaction_date").alias("month_start_date"))
        .agg(
            F.count("*").alias("orders"),
            F.percentile_approx(
                "order_revenue", fractions, math.ceil(1 / rank_error)
            ).alias("values"),
        )
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values"))
    return per_month.select(
        "*", by_percentile.alias("percentile", "order_value")
    ).select("month_start_date", "percentile", "orders", "order_value")


def find_heavy_hitters(
    lines: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_sku"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of the rows, in one pass with a frequent-items sketch.

    There are no false negatives, and no value with less than half that share is reported.
    """
    # With m counters, the count error is at most 3.5/m of the rows, which here is under a tenth of min_share.
    num_counters = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = ", ".join(
        f"'{name}', approx_top_k(`{name}`, {top_k}, {num_counters})" for name in columns
    )
    return (
        lines.selectExpr("count(*) AS total_rows", f"map({sketches}) AS sketches")
        .selectExpr("total_rows", "explode(sketches) AS (key_column, most_frequent)")
        .selectExpr(
            "total_rows",
            "key_column",
            "inline(most_frequent) AS (key_value, rows_estimate)",
        )
        .filter(
            f"key_value IS NOT NULL AND rows_estimate >= {0.75 * min_share} * total_rows"
        )
        .select("key_column", "key_value", "total_rows", "rows_estimate")
    )
