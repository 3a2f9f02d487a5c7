"""Daily revenue forecasts per product category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import MONEY_TYPE, total
from tillbook.learning import CUTOFF
from tillbook.storage.scratch import materialize

# Weight, in weeks, of the uniform prior used to smooth the weekday factors.
_PRIOR_WEEKS = 4


def forecast_categories(
    lines: DataFrame,
    cutoff: date = CUTOFF,
    horizon: int = 28,
    half_life_days: float = 28,
    usual_days: float = 0.99,
) -> DataFrame:
    """Return actual, seasonal naive and forecast revenue per category for ``horizon`` days from the cutoff.

    The forecast is the category's exponentially smoothed level times a weekday factor. Small categories are too
    noisy to estimate separately, so all use the shop-wide factors. Both components are robust to outliers: for the
    level, daily revenue is capped at the category's ``usual_days`` quantile. A value of 1 disables the cap.
    """
    daily = materialize(
        lines.groupBy(
            "product_category",
            F.datediff("transaction_date", F.lit(cutoff)).alias("day"),
        )
        .agg(total("invoice_value").alias("revenue"))
        .filter(
            f"product_category IS NOT NULL AND revenue IS NOT NULL AND day < {horizon}"
        )
    )
    history_days, weekday_factors = _weekday_seasonality(daily.filter("day < 0"))
    decay = 0.5 ** (1 / half_life_days)
    # Days without sales have no row but count as 0, so the weights are summed over all calendar days.
    total_weight = decay * (1 - decay**history_days) / (1 - decay)

    revenue_cap = f"percentile(IF(day < 0, revenue, NULL), {usual_days}) OVER (PARTITION BY product_category)"
    capped = daily.selectExpr("*", f"least(revenue, {revenue_cap}) AS usual_revenue")
    category_levels = capped.groupBy("product_category").agg(
        F.expr(
            f"sum(usual_revenue * pow({decay}, -day)) FILTER (WHERE day < 0) / {total_weight} AS level"
        ),
        F.expr(
            "map_from_entries(collect_list((day, revenue)) FILTER (WHERE day >= -7)) AS around_cutoff"
        ),
    )
    return (
        category_levels.filter("level IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {horizon - 1})) AS day")
        .select(
            "product_category",
            F.date_add(F.lit(cutoff), "day").alias("forecast_date"),
            F.expr(
                f"CAST(coalesce(around_cutoff[day], 0) AS {MONEY_TYPE}) AS actual_revenue"
            ),
            F.expr(
                f"CAST(coalesce(around_cutoff[day % 7 - 7], 0) AS {MONEY_TYPE}) AS naive_revenue"
            ),
            (F.col("level") * F.lit(weekday_factors)[F.col("day") % 7]).alias(
                "forecast_revenue"
            ),
        )
    )


def _weekday_seasonality(history: DataFrame) -> tuple[int, list[float]]:
    """Return the history length in days and the seven weekday factors, starting with the cutoff's weekday."""
    weekday_filters = [f"FILTER (WHERE pmod(day, 7) = {day})" for day in range(7)]
    robust_totals = (
        f"greatest(median(revenue) {clause} * count(*) {clause}, 0)"
        for clause in weekday_filters
    )
    daily_revenue = history.groupBy("day").agg(F.sum("revenue").alias("revenue"))
    history_days, *totals = daily_revenue.selectExpr(
        "coalesce(-min(day), 1)", *robust_totals
    ).first()
    mean = sum(totals) / history_days
    if not mean:
        return history_days, [1.0] * 7
    counts = [(history_days + day) // 7 for day in range(7)]
    return history_days, [
        (revenue / mean + _PRIOR_WEEKS) / (n + _PRIOR_WEEKS)
        for revenue, n in zip(totals, counts)
    ]
