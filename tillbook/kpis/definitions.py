"""Each KPI is defined once, as Spark SQL in ``views/``, and exposed both as a DataFrame and as a catalog view.

A definition uses placeholders in braces to reference a fact table, a parameter, or another definition.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame

FACTS = ("fact_orders", "fact_marketing_daily")

KPIS = (
    "exec_kpis",
    "monthly_revenue_new_vs_existing",
    "cohort_retention",
    "cohort_retention_rates",
    "month1_retention_trend",
    "month1_retention_summary",
    "monthly_marketing_efficiency",
    "marketing_summary",
    "customer_lifetime_stats",
    "repeat_revenue_split",
    "customer_order_buckets",
    "customer_repeat_summary",
    "repeat_revenue_summary",
    "customer_avg_orders",
)
"""The published KPIs. The other files in ``views/`` are subqueries shared by the KPIs and reports."""

FIRST_PERIOD = (date(2019, 1, 1), date(2019, 6, 30))
"""Inclusive date range of the cohorts that ``month1_retention_summary`` compares with all others."""


def kpi_sql(
    name: str,
    fact_tables: Mapping[str, str],
    first_period: tuple[date, date] = FIRST_PERIOD,
) -> str:
    """Render a definition as a single SQL statement. ``fact_tables`` maps each fact table to its SQL identifier."""
    start, end = first_period
    bindings = {
        **fact_tables,
        "first_period_start": f"DATE '{start}'",
        "first_period_end": f"DATE '{end}'",
    }
    sql = (resources.files(__package__) / "views" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{(\w+)\}",
        lambda m: bindings.get(m[1]) or f"({kpi_sql(m[1], fact_tables, first_period)})",
        sql,
    )


def compute_kpi(
    name: str,
    orders: DataFrame,
    marketing: DataFrame | None = None,
    first_period: tuple[date, date] = FIRST_PERIOD,
) -> DataFrame:
    """Build a lazy KPI query over ``orders`` (one row per transaction ID) and, if needed, daily marketing spend."""
    # Spark uncaches a DataFrame passed directly to ``sql``, so pass a projection to preserve the caller's cache.
    fact_dfs = {
        fact: df.select("*")
        for fact, df in zip(FACTS, (orders, marketing))
        if df is not None
    }
    return orders.sparkSession.sql(
        kpi_sql(name, {fact: f"{{{fact}}}" for fact in FACTS}, first_period), **fact_dfs
    )
