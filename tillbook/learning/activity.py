"""Customer activity projection using a Markov chain whose state is the number of months since the last order."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.kpis.definitions import compute_kpi
from tillbook.model.mart import filter_customer_orders
from tillbook.operators.relations import create_small_df
from tillbook.reports.customers import AS_OF


def project_activity(
    orders: DataFrame, as_of: date = AS_OF, months: int = 12, dormant_state: int = 6
) -> DataFrame:
    """Project the expected number of existing customers in each state, from the last month before ``as_of`` onwards.

    State 0 means an order in that month, and ``dormant_state`` means no orders for at least that many months.
    """
    states = range(dormant_state + 1)
    customer_counts, to_active, to_inactive = _state_counts(
        orders, as_of, dormant_state
    )

    transition_matrix = np.zeros((len(states), len(states)))
    for state in states:
        if transition_count := to_active[state] + to_inactive[state]:
            transition_matrix[state, 0] += to_active[state] / transition_count
            transition_matrix[state, min(state + 1, dormant_state)] += (
                to_inactive[state] / transition_count
            )
        else:
            transition_matrix[state, state] = 1

    rows = [
        (months_ahead, state, float(expected))
        for months_ahead in range(months + 1)
        for state, expected in enumerate(
            customer_counts @ np.linalg.matrix_power(transition_matrix, months_ahead)
        )
    ]
    return create_small_df(
        orders.sparkSession,
        rows,
        "months_ahead int, state int, expected_customers double",
    )


def _state_counts(orders: DataFrame, as_of: date, dormant_state: int) -> np.ndarray:
    """Count each state's current customers, transitions to an active month and transitions to an inactive month.

    Each active month starts an interval that ends at the customer's next active month, or at ``as_of``. Its length
    determines all its transitions, so inactive months never need to be expanded into rows.
    """
    last_month = f"trunc(DATE '{as_of - timedelta(days=1)}', 'month')"
    intervals = (
        compute_kpi(
            "active_months",
            filter_customer_orders(orders).filter(F.col("transaction_date") < as_of),
        )
        .selectExpr("months", "posexplode(months) AS (position, month)")
        .selectExpr(
            "get(months, position + 1) AS next_month",
            f"bigint(months_between(coalesce(add_months(next_month, -1), {last_month}), month)) AS idle_months",
            f"least(idle_months, {dormant_state}) AS last_state",
        )
    )

    def build_counts_sql(state: int) -> str:
        inactive_transitions = (
            f"idle_months - {state}" if state == dormant_state else "1"
        )
        return f"""array(
            count_if(last_state = {state} AND next_month IS NULL),
            count_if(last_state = {state} AND next_month IS NOT NULL),
            coalesce(sum({inactive_transitions}) FILTER (WHERE idle_months > {state}), 0))"""

    return np.array(
        intervals.selectExpr(*map(build_counts_sql, range(dormant_state + 1))).first(),
        dtype=float,
    ).T
