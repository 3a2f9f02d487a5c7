"""Customer churn and revenue predictions for the quarter after a cutoff.

Both models are trained on the quarter before the cutoff, using features as of its start, and then applied to the
next quarter. They are generalised linear models, which Spark fits in a few passes over the customers.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import sum_or_zero
from tillbook.learning import CUTOFF
from tillbook.model.mart import filter_customer_orders
from tillbook.storage.scratch import materialize

# Daily and quarterly order rates. Adding 30 days to the tenure avoids overestimating the rate for new customers.
_DAILY_ORDER_RATE = "orders / (age_days + 30)"
_EXPECTED_QUARTER_ORDERS = f"91 * {_DAILY_ORDER_RATE}"

# Log-transform the features so that a reseller with millions of orders doesn't dominate the fit.
_CHURN_FEATURES = {
    "log_recency": "ln(1 + recency_days)",
    "log_age": "ln(1 + age_days)",
    "log_orders": "ln(orders)",
    "log_quarter_orders": "ln(1 + quarter_orders)",
    "log_year_orders": "ln(1 + year_orders)",
    "log_orders_overdue": f"ln(1 + {_DAILY_ORDER_RATE} * recency_days)",
}

# For a steady, high-volume customer, all of these features are small relative to the quarterly order count.
_CHANGE_FEATURES = {
    "orders_below_pace": f"{_EXPECTED_QUARTER_ORDERS} - quarter_orders",
    "orders_in_doubt": f"{_EXPECTED_QUARTER_ORDERS} * (1 - 1 / (1 + {_DAILY_ORDER_RATE} * (recency_days - 1)))",
    "log_orders_at_pace": f"ln(1 + {_EXPECTED_QUARTER_ORDERS})",
    "log_quarter_orders": "ln(1 + quarter_orders)",
    "log_orders": "ln(orders)",
}

# Weight, in orders, of the prior that shrinks a customer's mean order value towards the typical value.
_PRIOR_ORDERS = 5


def build_customer_snapshots(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build customer features and next-quarter actuals as of the cutoff and a quarter earlier (``is_training``).

    Both snapshots come from a single materialised aggregation of the orders.
    """
    exploded = filter_customer_orders(orders).selectExpr(
        "*", "explode(array(true, false)) AS is_training"
    )
    exploded = exploded.withColumn(
        "today", F.expr(f"add_months(DATE '{cutoff}', IF(is_training, -3, 0))")
    )

    def in_month_range(start_offset: int, end_offset: int) -> Column:
        start, end = (
            f"add_months(today, {offset})" for offset in (start_offset, end_offset)
        )
        return F.expr(f"transaction_date >= {start} AND transaction_date < {end}")

    is_past = F.expr("transaction_date < today")
    revenue = F.col("order_revenue")
    days_ago = F.datediff("today", "transaction_date")
    snapshots = exploded.groupBy("customer_id", "is_training").agg(
        F.min(F.when(is_past, days_ago)).alias("recency_days"),
        F.max(days_ago).alias("age_days"),
        F.count_if(is_past).alias("orders"),
        F.count_if(in_month_range(-3, 0)).alias("quarter_orders"),
        F.count_if(in_month_range(-12, 0)).alias("year_orders"),
        sum_or_zero(F.when(is_past, revenue)).alias("revenue"),
        F.max(F.when(is_past, revenue)).alias("largest_order"),
        sum_or_zero(F.when(in_month_range(-3, 0), revenue)).alias("previous_revenue"),
        F.count_if(in_month_range(0, 3)).alias("actual_orders"),
        sum_or_zero(F.when(in_month_range(0, 3), revenue)).alias("actual_revenue"),
    )
    return materialize(snapshots.filter("orders > 0"))


def _predict(
    snapshots: DataFrame,
    label: str,
    features: Mapping[str, str],
    untrained: str,
    **glm_params,
) -> DataFrame:
    """Fit a GLM and score customers at the cutoff. Without training data, fall back to the ``untrained`` expression."""
    feature_exprs = (f"{feature} AS {name}" for name, feature in features.items())
    features_df = snapshots.selectExpr("*", f"double({label}) AS label", *feature_exprs)
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df)
    training_df = features_df.filter("is_training")
    scoring_df = features_df.filter("NOT is_training")
    if training_df.isEmpty():
        return scoring_df.withColumn("prediction", F.expr(untrained))
    return (
        GeneralizedLinearRegression(regParam=1e-4, tol=1e-3, **glm_params)
        .fit(training_df)
        .transform(scoring_df)
    )


def churn_probability(orders: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Predict each customer's churn (no orders next quarter) by logistic regression, alongside the actual outcome."""
    scored = _predict(
        build_customer_snapshots(orders, cutoff),
        label="actual_orders = 0",
        features=_CHURN_FEATURES,
        untrained=f"exp(-{_EXPECTED_QUARTER_ORDERS})",
        family="binomial",
    )
    return scored.selectExpr(
        "customer_id",
        "recency_days",
        "actual_orders = 0 AS churned",
        "prediction AS churn_probability",
    )


def customer_value(
    orders: DataFrame, cutoff: date = CUTOFF, one_off_orders: float = 50.0
) -> DataFrame:
    """Return each customer's previous-quarter revenue and their actual and predicted next-quarter revenue.

    A linear regression predicts the change in order count from the previous quarter. Residuals are scaled by order
    volume so that resellers don't dominate the fit. The predicted count is multiplied by the customer's mean order
    value, shrunk towards the typical value for customers with few orders. The largest order is capped at
    ``one_off_orders`` times the typical value, as the excess is not expected to recur.
    """
    snapshots = build_customer_snapshots(orders, cutoff)
    scored = _predict(
        snapshots.withColumn(
            "weight",
            F.expr(f"pow(1 + {_EXPECTED_QUARTER_ORDERS} + quarter_orders, -2)"),
        ),
        label="actual_orders",
        features=_CHANGE_FEATURES,
        untrained=_EXPECTED_QUARTER_ORDERS,
        offsetCol="quarter_orders",
        weightCol="weight",
    )
    typical_value = _typical_order_value(snapshots.filter("NOT is_training"))
    one_off_revenue = F.greatest(
        F.col("largest_order") - one_off_orders * typical_value, F.lit(0)
    )
    recurring_revenue = F.greatest(F.col("revenue") - one_off_revenue, F.lit(0))
    order_value = (recurring_revenue + _PRIOR_ORDERS * typical_value) / (
        F.col("orders") + _PRIOR_ORDERS
    )
    predicted = F.greatest("prediction", F.lit(0)) * order_value
    return scored.select(
        "customer_id",
        "previous_revenue",
        "actual_revenue",
        predicted.alias("predicted_revenue"),
    )


def _typical_order_value(customers: DataFrame) -> float:
    """Return the mean of a log-normal fitted to the customers' mean order values, which is robust to an outlier."""
    log_values = customers.filter("revenue > 0").selectExpr(
        "ln(revenue / orders) AS value"
    )
    return log_values.selectExpr(
        "coalesce(exp(avg(value) + var_pop(value) / 2), 0)"
    ).first()[0]
