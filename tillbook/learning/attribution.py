"""Marketing attribution: daily revenue per unit of spend in each channel, controlling for weekday and trend."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import MONEY_TYPE, total
from tillbook.model.mart import CHANNELS, filter_dated_orders
from tillbook.operators.relations import create_small_df

_OUTPUT_SCHEMA = f"channel string, days_used bigint, spend {MONEY_TYPE}, revenue_per_spend double, attributed_revenue double"


def attribute_revenue(orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """Return one row per channel from an OLS fit of daily revenue on spend, a linear trend and weekday fixed effects.

    Only days with revenue and with spend for every channel are used. The coefficient measures association, not
    causation, and is null if the fit has no unique solution.

    Spark aggregates the daily rows into sums and cross products per weekday. These few values are exact and the
    system is solved with rational arithmetic, so detecting singularity needs no floating-point tolerance.
    """
    revenue = (
        filter_dated_orders(orders)
        .groupBy("transaction_date")
        .agg(total("order_revenue"))
        .toDF("day", "revenue")
    )
    spend = marketing.groupBy(F.col("spend_date").alias("day")).agg(
        *(
            total(F.when(F.col("channel") == channel, F.col("spend"))).alias(channel)
            for channel in CHANNELS
        )
    )
    terms = [*CHANNELS, f"CAST(unix_date(day) AS {MONEY_TYPE})", "revenue"]
    cross_products = ", ".join(
        "array(" + ", ".join(f"sum({x} * {y})" for y in terms) + ")" for x in terms
    )
    stats = (
        revenue.join(spend, "day")
        .dropna()
        .groupBy(F.weekday("day"))
        .agg(
            F.count("*").alias("days"),
            F.array(*(F.sum(F.expr(term)) for term in terms)).alias("sums"),
            F.expr(f"array({cross_products}) AS products"),
        )
        .collect()
    )

    def sum_centred_products(i: int, j: int) -> Fraction:
        """Sum the cross products of two terms centred by weekday, equivalent to fitting an intercept per weekday."""
        return sum(
            Fraction(row.products[i][j])
            - Fraction(row.sums[i]) * Fraction(row.sums[j]) / row.days
            for row in stats
        )

    slopes = _solve_normal_equations(
        [
            [sum_centred_products(i, j) for j in range(len(terms))]
            for i in range(len(terms) - 1)
        ]
    )
    result_rows = []
    for i, channel in enumerate(CHANNELS):
        total_spend = sum(row.sums[i] for row in stats)
        estimates = (
            (float(slopes[i]), float(slopes[i] * Fraction(total_spend)))
            if slopes
            else (None, None)
        )
        result_rows.append(
            (channel, sum(row.days for row in stats), total_spend, *estimates)
        )
    return create_small_df(orders.sparkSession, result_rows, _OUTPUT_SCHEMA)


def _solve_normal_equations(matrix: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve normal equations from their augmented matrix. Return None on a zero pivot, which means they are singular."""
    for pivot in range(len(matrix)):
        if matrix[pivot][pivot] == 0:
            return None
        pivot_row = [value / matrix[pivot][pivot] for value in matrix[pivot]]
        matrix = [
            [
                value - row[pivot] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in matrix
        ]
        matrix[pivot] = pivot_row
    return [row[-1] for row in matrix]
