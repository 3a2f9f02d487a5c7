"""Query entry points that run each report against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.kpis.definitions import FIRST_PERIOD
from tillbook.model.tables import Shop
from tillbook.reports import (
    baskets,
    cube,
    customers,
    estimates,
    overview,
    retention,
    revenue,
)
from tillbook.storage.warehouse import Warehouse


def shop_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date range, lines, categories, customers, orders, conflicts, invoiced revenue and spend days."""
    shop = Shop(spark, data_dir)
    return overview.shop_overview(
        shop.lines(), shop.orders(), shop["stg_marketing_spend"]
    )


def executive_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly executive summary: revenue, orders, customers, new business, retention and return on spend."""
    shop = Shop(spark, data_dir)
    return revenue.executive_summary(shop.orders(), shop["fact_marketing_daily"])


def rolling_30_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-day orders, distinct customers, revenue, spend and return on spend for every sales day."""
    shop = Shop(spark, data_dir)
    return revenue.rolling_kpis(shop.orders(), shop["fact_marketing_daily"], days=30)


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers for every combination of month, category and customer location."""
    shop = Shop(spark, data_dir)
    return cube.revenue_cube(shop["fact_sales_line"], shop["dim_customer"])


def invoice_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue per category into goods, discount, tax and delivery."""
    return revenue.invoice_breakdown(Shop(spark, data_dir)["fact_sales_line"])


def coupon_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redemptions, discount cost and associated revenue for each coupon code."""
    return revenue.coupon_effectiveness(Shop(spark, data_dir)["fact_sales_line"])


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and month."""
    return revenue.top_products(Shop(spark, data_dir)["fact_sales_line"])


def cohort_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each cohort's retention for months 1 to 6 into columns, distinguishing zero from not yet observed."""
    return retention.retention_heatmap(Shop(spark, data_dir).orders(revenue=False))


def lifecycle_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a size-weighted retention curve across all cohorts, counting each only for its observed months."""
    return retention.lifecycle_curve(Shop(spark, data_dir).orders(revenue=False))


def month1_retention_lift(
    spark: SparkSession,
    data_dir: str,
    period_start: date = FIRST_PERIOD[0],
    period_end: date = FIRST_PERIOD[1],
) -> DataFrame:
    """Compare month-1 retention of later cohorts with that of the baseline period (by default, the first half-year)."""
    return retention.month1_lift(
        Shop(spark, data_dir).orders(revenue=False), (period_start, period_end)
    )


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention in months 0 to 6 for each customer location and gender."""
    shop = Shop(spark, data_dir)
    return retention.by_segment(shop.orders(revenue=False), shop["dim_customer"])


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort's cumulative revenue per customer with its customer acquisition cost."""
    shop = Shop(spark, data_dir)
    return retention.payback(shop.orders(), shop["fact_marketing_daily"])


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly change in active customers by new, retained, reactivated and churned customers."""
    return retention.growth_accounting(Shop(spark, data_dir).orders(revenue=False))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime revenue to show revenue concentration."""
    return customers.revenue_concentration(Shop(spark, data_dir).orders())


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between purchases for each repeat customer."""
    return customers.repurchase_intervals(Shop(spark, data_dir).orders(revenue=False))


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = customers.AS_OF
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(Shop(spark, data_dir).orders(), as_of)


def linked_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of customer ids linked by conflicted orders."""
    return customers.linked_clusters(Shop(spark, data_dir).lines())


def product_affinity_pairs(
    spark: SparkSession, data_dir: str, min_orders: int = baskets.MIN_ORDERS
) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift, for cross-selling."""
    return baskets.affinity_pairs(Shop(spark, data_dir).lines(), min_orders)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five products as candidates for bundles."""
    return baskets.frequent_sets(Shop(spark, data_dir).lines())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per day, and estimate distinct customers per day, month, year and overall from them."""
    sketches = estimates.daily_customer_sketches(
        Shop(spark, data_dir).orders(revenue=False)
    )
    return estimates.active_customers(
        Warehouse.temporary(spark).store("daily_customer_sketches", sketches)
    )


def approx_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a buyer sketch per month, and estimate from them how many buyers return one to six months later."""
    sketches = estimates.monthly_buyer_sketches(
        Shop(spark, data_dir).orders(revenue=False)
    )
    return estimates.returning_customers(
        Warehouse.temporary(spark).store("monthly_buyer_sketches", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order value per month."""
    return estimates.order_value_quantiles(Shop(spark, data_dir).orders())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers and products account for at least 1% of the sales lines."""
    return estimates.find_heavy_hitters(Shop(spark, data_dir).lines())
