"""Query entry points for the models. Each is fitted only on sales before its ``cutoff`` or ``as_of`` date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.learning import (
    CUTOFF,
    activity,
    attribution,
    forecast,
    next_quarter,
    recommendations,
    segments,
)
from tillbook.model.tables import Shop
from tillbook.reports.customers import AS_OF


def project_customer_activity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project how many existing customers will be active or dormant in each of the next twelve months."""
    return activity.project_activity(Shop(spark, data_dir).orders(revenue=False), as_of)


def churn_probability(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of placing no orders in the next quarter."""
    return next_quarter.churn_probability(
        Shop(spark, data_dir).orders(revenue=False), cutoff
    )


def predict_customer_value(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    one_off_orders: float = 50.0,
) -> DataFrame:
    """Predict each customer's revenue in the next quarter."""
    return next_quarter.customer_value(
        Shop(spark, data_dir).orders(), cutoff, one_off_orders
    )


def marketing_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily revenue associated with each unit of offline and online spend."""
    shop = Shop(spark, data_dir)
    return attribution.attribute_revenue(shop.orders(), shop["fact_marketing_daily"])


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(Shop(spark, data_dir).orders(), as_of)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased, to drive repeat orders."""
    shop = Shop(spark, data_dir)
    return recommendations.recommend(shop.lines(), shop.orders(revenue=False), cutoff)


def forecast_category_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, usual_days: float = 0.99
) -> DataFrame:
    """Forecast each category's daily revenue for the next four weeks, alongside the actuals."""
    return forecast.forecast_categories(
        Shop(spark, data_dir)["fact_sales_line"], cutoff, usual_days=usual_days
    )
