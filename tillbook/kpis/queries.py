"""Query entry points for the KPIs. All of them exclude orders linked to more than one customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.kpis.definitions import FIRST_PERIOD, compute_kpi
from tillbook.model.tables import Shop


def exec_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures: orders, customers, revenue and average order value."""
    return compute_kpi("exec_kpis", Shop(spark, data_dir).orders())


def monthly_revenue_new_vs_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customers, orders and revenue, split by new and existing customers."""
    return compute_kpi(
        "monthly_revenue_new_vs_existing", Shop(spark, data_dir).orders()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly cohort's active customers in each subsequent month."""
    return compute_kpi("cohort_retention", Shop(spark, data_dir).orders(revenue=False))


def cohort_retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's retention in months 0 to 6 as a percentage of its size."""
    return compute_kpi(
        "cohort_retention_rates", Shop(spark, data_dir).orders(revenue=False)
    )


def month1_retention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each cohort that orders again in the following month."""
    return compute_kpi(
        "month1_retention_trend", Shop(spark, data_dir).orders(revenue=False)
    )


def month1_retention_summary(
    spark: SparkSession,
    data_dir: str,
    period_start: date = FIRST_PERIOD[0],
    period_end: date = FIRST_PERIOD[1],
) -> DataFrame:
    """Compare average month-1 retention of the cohorts in the given period with that of all other cohorts."""
    orders = Shop(spark, data_dir).orders(revenue=False)
    return compute_kpi(
        "month1_retention_summary", orders, first_period=(period_start, period_end)
    )


def monthly_marketing_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, marketing spend and return on ad spend."""
    shop = Shop(spark, data_dir)
    return compute_kpi(
        "monthly_marketing_efficiency", shop.orders(), shop["fact_marketing_daily"]
    )


def marketing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, total marketing spend and the overall return on ad spend."""
    shop = Shop(spark, data_dir)
    return compute_kpi("marketing_summary", shop.orders(), shop["fact_marketing_daily"])


def customer_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime order count and revenue."""
    return compute_kpi("customer_lifetime_stats", Shop(spark, data_dir).orders())


def repeat_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue split by one-time and repeat customers."""
    return compute_kpi("repeat_revenue_split", Shop(spark, data_dir).orders())


def customer_order_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket customers by order count and return each bucket's share of customers and revenue."""
    return compute_kpi("customer_order_buckets", Shop(spark, data_dir).orders())


def customer_repeat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-time and repeat customer counts and the repeat customer rate."""
    return compute_kpi(
        "customer_repeat_summary", Shop(spark, data_dir).orders(revenue=False)
    )


def repeat_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of total revenue that comes from repeat customers."""
    return compute_kpi("repeat_revenue_summary", Shop(spark, data_dir).orders())


def customer_avg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of orders per customer."""
    return compute_kpi(
        "customer_avg_orders", Shop(spark, data_dir).orders(revenue=False)
    )
