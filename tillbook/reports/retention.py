"""Cohort reports. A cohort is the set of customers whose first non-conflicted order was in the same month.

The unpartitioned windows in this module process only one row per calendar month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import (
    to_money,
    zero_if_null,
    percentage,
    safe_divide,
    safe_ratio,
    sum_or_zero,
)
from tillbook.functions.dates import calendar_months_between
from tillbook.kpis.definitions import FIRST_PERIOD, compute_kpi
from tillbook.model.mart import customer_attributes

EARLY_MONTHS = 6
SEGMENT_TYPES = ("location", "gender")


def _summarize_cohorts(orders: DataFrame) -> DataFrame:
    """Return one row per cohort with its size, active customers by month index and last observable month index."""
    activity = compute_kpi("cohort_cells", orders).filter("month_index IS NOT NULL")
    cohorts = activity.groupBy("cohort_month").agg(
        F.max("active_customers").alias("cohort_customers"),
        F.map_from_entries(
            F.collect_list(F.struct("month_index", "active_customers"))
        ).alias("active"),
        F.max(F.add_months("cohort_month", "month_index")).alias("last_active_month"),
    )
    last_observed_month = F.max("last_active_month").over(Window.partitionBy())
    return cohorts.withColumn(
        "last_index", calendar_months_between("cohort_month", last_observed_month)
    )


def _active_at(month_index: Column) -> Column:
    return zero_if_null(F.try_element_at("active", month_index))


def retention_heatmap(orders: DataFrame, months: int = EARLY_MONTHS) -> DataFrame:
    """Return one row per cohort with a retention column per month: 0 if nobody bought, null if not yet observed."""

    def get_rate(index: int) -> Column:
        retention = percentage(_active_at(F.lit(index)), "cohort_customers")
        return F.when(F.col("last_index") >= index, retention).alias(f"month_{index}")

    return _summarize_cohorts(orders).select(
        "cohort_month", "cohort_customers", *map(get_rate, range(1, months + 1))
    )


def lifecycle_curve(orders: DataFrame) -> DataFrame:
    """Compute size-weighted retention by month index across all cohorts, counting each only for its observed months."""
    observed = _summarize_cohorts(orders).withColumn(
        "month_index", F.expr("explode(sequence(0, last_index))")
    )
    curve = observed.groupBy("month_index").agg(
        F.count("*").alias("cohorts"),
        F.sum("cohort_customers").alias("eligible_customers"),
        F.sum(_active_at(F.col("month_index"))).alias("active_customers"),
    )
    return curve.withColumn(
        "retention_pct", percentage(F.col("active_customers"), "eligible_customers")
    )


def month1_lift(
    orders: DataFrame, baseline_period: tuple[date, date] = FIRST_PERIOD
) -> DataFrame:
    """Return a single row with month-1 retention for baseline and later cohorts, and the relative lift.

    Unlike ``month1_retention_summary``, this weights cohorts by size and includes those with zero retention.
    Cohorts whose second month has not been observed are excluded.
    """
    month = F.col("cohort_month")
    periods = {
        "early": month.between(*baseline_period),
        "later": month > baseline_period[1],
    }
    counts = {"customers": F.col("cohort_customers"), "returned": _active_at(F.lit(1))}
    totals = [
        zero_if_null(F.sum(F.when(in_period, count))).alias(f"{period}_{name}")
        for period, in_period in periods.items()
        for name, count in counts.items()
    ]
    rates = [
        percentage(F.col(f"{name}_returned"), f"{name}_customers").alias(f"{name}_pct")
        for name in periods
    ]
    early_rate, later_rate = (
        safe_ratio(F.col(f"{name}_returned"), F.col(f"{name}_customers"))
        for name in periods
    )
    observed = _summarize_cohorts(orders).filter("last_index >= 1")
    return observed.agg(*totals).select(
        "*", *rates, (safe_ratio(later_rate, early_rate) - 1).alias("relative_lift")
    )


def by_segment(
    orders: DataFrame, customers: DataFrame, months: int = EARLY_MONTHS
) -> DataFrame:
    """Compute early cohort retention by location and by gender. Customers not in the dimension get a null segment."""
    segment_cols = ["segment_type", "segment_value"]
    map_args = ", ".join(f"'{name}', {name}" for name in SEGMENT_TYPES)
    counts = (
        compute_kpi("active_months", orders)
        .join(customer_attributes(customers), "customer_id", "left")
        .selectExpr(
            f"explode(map({map_args})) AS (segment_type, segment_value)",
            "cohort_month",
            "months",
        )
        .withColumn("month", F.explode("months"))
        .withColumn("month_index", calendar_months_between("cohort_month", "month"))
        .filter(F.col("month_index") <= months)
        .groupBy(*segment_cols, "cohort_month", "month_index")
        .agg(F.count("*").alias("active_customers"))
    )
    size = F.max("active_customers").over(
        Window.partitionBy(*segment_cols, "cohort_month")
    )
    return counts.withColumns(
        {
            "cohort_customers": size,
            "retention_pct": percentage(F.col("active_customers"), size),
        }
    )


def payback(orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """Compare each cohort's cumulative revenue by month with the marketing spend in its acquisition month."""
    cohort_revenue = (
        compute_kpi("customer_months", orders)
        .filter("customer_id IS NOT NULL AND month_start_date IS NOT NULL")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month_start_date").alias(
                "month_index"
            ),
        )
        .agg(
            F.count("*").alias("active_customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    running_window = Window.partitionBy("cohort_month").orderBy("month_index")
    cumulative = cohort_revenue.withColumns(
        {
            "cohort_customers": F.first("active_customers").over(running_window),
            "cumulative_revenue": to_money(F.sum("revenue").over(running_window)),
        }
    )
    spend = compute_kpi("monthly_spend", orders, marketing).toDF(
        "cohort_month", "acquisition_spend"
    )
    return cumulative.join(spend, "cohort_month", "left").select(
        "cohort_month",
        "month_index",
        "cohort_customers",
        "revenue",
        "cumulative_revenue",
        safe_divide("cumulative_revenue", "cohort_customers").alias(
            "revenue_per_customer"
        ),
        "acquisition_spend",
        safe_divide("acquisition_spend", "cohort_customers").alias("cost_per_customer"),
        F.expr("cumulative_revenue >= acquisition_spend AS paid_back"),
    )


def growth_accounting(orders: DataFrame) -> DataFrame:
    """Count active, new, retained, reactivated and churned customers per month, including months with no activity."""
    monthly_counts = (
        compute_kpi("active_months", orders)
        .selectExpr("months", "posexplode(months) AS (position, month)")
        .groupBy("month")
        .agg(
            F.count("*").alias("active"),
            F.expr("count_if(position = 0) AS new"),
            F.expr(
                "count_if(add_months(get(months, position - 1), 1) = month) AS retained"
            ),
        )
    )
    # Fill calendar gaps by exploding each active month into itself and the empty months that follow it.
    span = F.coalesce(
        calendar_months_between("month", F.lead("month").over(Window.orderBy("month"))),
        F.lit(1),
    )
    all_months = (
        monthly_counts.withColumn("span", span)
        .withColumn("ahead", F.expr("explode(sequence(0, span - 1))"))
        .selectExpr(
            "add_months(month, ahead) AS month_start_date",
            *(
                f"IF(ahead = 0, {status}, 0) AS {status}_customers"
                for status in ("active", "new", "retained")
            ),
        )
    )
    return all_months.selectExpr(
        "*",
        "active_customers - new_customers - retained_customers AS returned_customers",
        "lag(active_customers, 1, 0) OVER (ORDER BY month_start_date) - retained_customers AS lapsed_customers",
    )
