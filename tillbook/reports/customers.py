"""Customer-level reports: revenue concentration, repurchase intervals, RFM scores and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import to_money, safe_ratio, sum_or_zero
from tillbook.kpis.definitions import compute_kpi
from tillbook.model.mart import filter_customer_orders, order_headers
from tillbook.operators.components import connected_components
from tillbook.operators.joins import salted_join
from tillbook.operators.ordering import with_running_totals
from tillbook.storage.scratch import materialize

AS_OF = date(2021, 1, 1)
"""Default cutoff date for customer scoring. Only orders before this date are included."""

# Maps each score to the expression it ranks. Higher values are better.
_SCORED_VALUES = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank all customers by lifetime revenue, with cumulative revenue, cumulative share and decile."""
    customers = (
        compute_kpi("customer_lifetime_stats", orders)
        .select("customer_id", "lifetime_revenue")
        .dropna()
    )
    ranked = with_running_totals(
        customers,
        order=[F.desc("lifetime_revenue"), "customer_id"],
        amounts={"customers": F.lit(1), "revenue": F.col("lifetime_revenue")},
    )
    return ranked.select(
        "customer_id",
        "lifetime_revenue",
        F.col("running_customers").alias("revenue_rank"),
        to_money(F.col("running_revenue")).alias("cumulative_revenue"),
        safe_ratio(F.col("running_revenue"), F.col("total_revenue")).alias(
            "cumulative_share"
        ),
        F.expr("int(1 + 10 * (running_customers - 1) div total_customers) AS decile"),
    )


def repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Return the first, median and longest gap between purchase dates for customers with at least two such dates."""
    # The collected set is bounded by the number of calendar days, regardless of the customer's order count.
    per_customer = (
        filter_customer_orders(orders)
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("transaction_date")).alias("days"))
        .filter("size(days) > 1")
    )
    gaps_expr = "sort_array(transform(slice(days, 2, size(days)), (day, before) -> datediff(day, days[before])))"
    return per_customer.selectExpr("*", f"{gaps_expr} AS gaps").selectExpr(
        "customer_id",
        "bigint(size(days)) AS purchase_days",
        "days[0] AS first_purchase_date",
        "datediff(days[1], days[0]) AS days_to_second",
        "(gaps[(size(gaps) - 1) div 2] + gaps[size(gaps) div 2]) / 2 AS median_gap_days",
        "array_max(gaps) AS max_gap_days",
    )


def rfm_values(orders: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute each customer's days since last order, order count and revenue from orders before ``as_of``."""
    prior_orders = filter_customer_orders(orders).filter(
        F.col("transaction_date") < as_of
    )
    return prior_orders.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("transaction_date")).alias("recency_days"),
        F.count("*").alias("frequency"),
        sum_or_zero("order_revenue").alias("monetary"),
    )


def rfm_scores(orders: DataFrame, as_of: date = AS_OF, levels: int = 5) -> DataFrame:
    """Score each ``rfm_values`` metric from 1 to ``levels``, by the exact share of customers who rank lower.

    Ties get the same score, so each level is defined by its minimum value. These thresholds, at most ``levels``
    per metric, are computed from each metric's histogram and then applied without sorting the customers.
    """
    customers = materialize(rfm_values(orders, as_of))
    map_args = ", ".join(
        f"'{score}', {value}" for score, value in _SCORED_VALUES.items()
    )
    histogram = (
        customers.selectExpr(f"explode(map({map_args})) AS (score, value)")
        .groupBy("score", "value")
        .count()
    )
    thresholds = (
        with_running_totals(
            histogram,
            order=["value"],
            amounts={"customers": F.col("count")},
            within=["score"],
        )
        .groupBy(
            "score",
            F.expr(
                f"1 + {levels} * (running_customers - count) div total_customers AS level"
            ),
        )
        .agg(F.min("value").alias("least_value"))
        .collect()
    )

    def assign_level(score: str) -> Column:
        value = F.expr(_SCORED_VALUES[score])
        matched_levels = [
            F.when(value >= row.least_value, row.level)
            for row in thresholds
            if row.score == score
        ]
        return F.array_max(F.array(F.lit(1), *matched_levels))

    return customers.withColumns(
        {score: assign_level(score) for score in _SCORED_VALUES}
    )


def linked_clusters(lines: DataFrame) -> DataFrame:
    """Cluster customer ids linked by shared orders, directly or transitively, as candidates for identity resolution.

    Each customer in a conflicted order gets an edge only to that order's minimum customer id. This yields the same
    connected components as linking every pair, with at most one edge per line.
    """
    order_customers = lines.select("transaction_id", "customer_id").dropna()
    conflicts = order_headers(lines).filter("is_customer_id_conflicted")
    edges = salted_join(
        order_customers,
        conflicts.selectExpr("transaction_id", "customer_id AS least"),
        ["transaction_id"],
    )
    return connected_components(edges.select("customer_id", "least")).toDF(
        "customer_id", "cluster_id", "cluster_size"
    )
