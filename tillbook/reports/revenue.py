"""Revenue reports: by month, rolling window, invoice component, coupon and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import (
    to_money,
    percentage,
    safe_divide,
    safe_ratio,
    total,
    sum_or_zero,
)
from tillbook.functions.dates import month_start
from tillbook.kpis.definitions import compute_kpi
from tillbook.model.mart import COUPON_APPLIED, GROSS, filter_dated_orders

# Unrounded components of a priced line's invoice value. The cast is lossless and lets the product keep its full scale.
_DISCOUNT = f"{GROSS} * discount"
_TAX = f"{GROSS} * CAST((1 - discount) * gst_rate AS DECIMAL(14,11))"


def executive_summary(orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """Return one row per month with headline KPIs, revenue by customer type, month-1 retention, ROAS and growth.

    All metrics are computed in a single pass over the orders.
    """
    customer_type = "CASE WHEN customer_id IS NULL THEN 'guest' WHEN month_start_date = cohort_month THEN 'new' END"
    monthly_totals = (
        compute_kpi("customer_months", filter_dated_orders(orders))
        .selectExpr("*", f"coalesce({customer_type}, 'existing') AS kind")
        .groupBy("month_start_date")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("customers"),
            total("revenue").alias("revenue"),
            safe_divide(total("revenue"), F.sum("priced_orders")).alias(
                "avg_order_value"
            ),
            *(
                sum_or_zero(F.expr(f"IF(kind = '{name}', revenue, NULL)")).alias(
                    f"{name}_revenue"
                )
                for name in ("new", "existing", "guest")
            ),
            F.expr("count_if(kind = 'new') AS won"),
            F.expr(
                "count(customer_id) FILTER (WHERE add_months(cohort_month, 1) = month_start_date) AS won_before"
            ),
        )
    )
    by_month = Window.orderBy("month_start_date")
    retained_customers = F.lead(F.nullif("won_before", F.lit(0))).over(by_month)
    is_consecutive = F.add_months(F.lag("month_start_date").over(by_month), 1) == F.col(
        "month_start_date"
    )
    return (
        monthly_totals.join(
            compute_kpi("monthly_spend", orders, marketing), "month_start_date", "left"
        )
        .withColumns(
            {
                "month1_retention_pct": percentage(retained_customers, "won"),
                "roas": safe_divide("revenue", "marketing_spend"),
                "revenue_change": F.when(
                    is_consecutive,
                    to_money(F.col("revenue") - F.lag("revenue").over(by_month)),
                ),
            }
        )
        .drop("won", "won_before", "marketing_spend")
    )


def rolling_kpis(orders: DataFrame, marketing: DataFrame, days: int = 30) -> DataFrame:
    """Return orders, distinct customers, revenue, spend and ROAS over the trailing ``days`` for each sales day.

    A customer is counted at their last purchase in a window, so each purchase day counts only until their next one.
    This turns the distinct count into a sum, so only daily totals are exploded across windows, never orders.
    """
    customer_days = (
        filter_dated_orders(orders)
        .groupBy("customer_id", F.col("transaction_date").alias("day"))
        .agg(
            F.count("transaction_id").alias("orders"),
            total("order_revenue").alias("revenue"),
        )
    )
    days_to_next_purchase = F.datediff(
        F.lead("day").over(Window.partitionBy("customer_id").orderBy("day")), "day"
    )
    daily_sales = (
        customer_days.withColumn(
            "counts_for", F.least(days_to_next_purchase, F.lit(days))
        )
        .groupBy("day", "counts_for")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("buyers"),
            total("revenue").alias("revenue"),
        )
    )
    periods = (
        daily_sales.unionByName(
            marketing.selectExpr("spend_date AS day", "spend"), allowMissingColumns=True
        )
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS days_later")
        .groupBy(F.date_add("day", "days_later").alias("report_date"))
        .agg(
            F.sum("orders").alias("orders"),
            F.expr("sum(buyers) FILTER (WHERE days_later < counts_for) AS customers"),
            total("revenue").alias("revenue"),
            total("spend").alias("marketing_spend"),
            F.expr("bool_or(days_later = 0 AND orders IS NOT NULL) AS is_sales_day"),
        )
    )
    return (
        periods.filter("is_sales_day")
        .drop("is_sales_day")
        .withColumn("roas", safe_divide("revenue", "marketing_spend"))
    )


def invoice_breakdown(priced_lines: DataFrame) -> DataFrame:
    """Break down revenue per month and category into gross amount, discount, tax, delivery and line-level rounding."""
    components = {
        "gross": GROSS,
        "discount": _DISCOUNT,
        "gst": _TAX,
        "delivery": "delivery_charges",
    }
    component_total = "gross_amount - discount_amount + gst_amount + delivery_amount"
    return (
        priced_lines.dropna(subset=["quantity", "avg_price"])
        .groupBy(
            month_start("transaction_date").alias("month_start_date"),
            "product_category",
        )
        .agg(
            F.count("*").alias("line_rows"),
            *(
                sum_or_zero(F.expr(amount)).alias(f"{name}_amount")
                for name, amount in components.items()
            ),
            total("invoice_value").alias("revenue"),
        )
        .withColumn(
            "rounding_difference", to_money(F.expr(f"revenue - ({component_total})"))
        )
    )


def coupon_effectiveness(priced_lines: DataFrame) -> DataFrame:
    """Return each coupon code's eligible lines and take-up, plus customers, revenue and discount where it applied."""

    def when_applied(value_expr: str) -> Column:
        return F.expr(f"IF({COUPON_APPLIED}, {value_expr}, NULL)")

    per_customer = (
        priced_lines.filter("coupon_code IS NOT NULL")
        .groupBy("coupon_code", when_applied("customer_id").alias("taker"))
        .agg(
            F.count("*").alias("eligible"),
            F.expr("count_if(coupon_status = 'Used') AS used"),
            F.expr("count_if(coupon_status = 'Clicked') AS clicked"),
            F.sum(when_applied("invoice_value")).alias("revenue"),
            F.sum(when_applied(_DISCOUNT)).alias("discount"),
        )
    )
    return per_customer.groupBy("coupon_code").agg(
        *(
            F.sum(count_col).alias(f"{count_col}_lines")
            for count_col in ("eligible", "used", "clicked")
        ),
        F.expr("sum(used + clicked) / sum(eligible) AS take_up_rate"),
        F.count("taker").alias("customers"),
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero("discount").alias("discount_amount"),
    )


def top_products(priced_lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue for each month and category, with their revenue share.

    Each group's subtotal is a separate row that ranks first. The lines are therefore scanned once, and each task
    shuffles only its top-ranked rows instead of every product in the category.
    """
    group_cols = ["month_start_date", "product_category"]
    sales = priced_lines.withColumn("month_start_date", month_start("transaction_date"))
    revenues = (
        sales.dropna(
            subset=["product_category", "product_sku", "quantity", "avg_price"]
        )
        .groupingSets(
            [[*group_cols, "product_sku"], group_cols], *group_cols, "product_sku"
        )
        .agg(F.sum("quantity").alias("units"), total("invoice_value").alias("revenue"))
        .filter("month_start_date IS NOT NULL")
    )
    rank_window = Window.partitionBy(group_cols).orderBy(
        F.isnotnull("product_sku"), F.desc("revenue"), "product_sku"
    )
    top_ranked = revenues.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n + 1
    )
    group_revenue = F.first("revenue").over(
        Window.partitionBy(group_cols).orderBy("place")
    )
    return top_ranked.select(
        *group_cols,
        F.expr("place - 1 AS revenue_rank"),
        "product_sku",
        "units",
        "revenue",
        safe_ratio(F.col("revenue"), group_revenue).alias("revenue_share"),
    ).filter("revenue_rank > 0")
