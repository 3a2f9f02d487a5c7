"""Summary of the shop's data volume and date range, intended as a first sanity check after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import total
from tillbook.operators.relations import cross_join_summaries


def shop_overview(lines: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Summarize staged lines, their orders and staged spend in one row. Includes conflicted orders, unlike the KPIs."""
    return cross_join_summaries(
        lines.selectExpr(
            "min(transaction_date) AS first_sale_date",
            "max(transaction_date) AS last_sale_date",
            "count(*) AS sales_lines",
            "count(DISTINCT product_category) AS categories",
        ),
        lines.selectExpr("count(DISTINCT customer_id) AS customers"),
        orders.agg(
            F.count("*").alias("orders"),
            F.count_if("is_customer_id_conflicted").alias("conflicted_orders"),
            total("order_revenue").alias("invoiced_revenue"),
        ),
        spend.selectExpr("count(DISTINCT spend_date) AS spend_days"),
    )
