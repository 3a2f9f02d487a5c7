"""Data profiling to diagnose unexpected metrics: customer conflicts, lookup gaps and values lost in cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.functions.amounts import safe_ratio, total
from tillbook.model.tables import STAGING, Tables
from tillbook.operators.relations import create_small_df, union_by_name
from tillbook.sources.schemas import SOURCES

# Raw-to-staged name mapping for columns whose name changes in staging.
STAGING_COLUMN_RENAMES = {
    "customerid": "customer_id",
    "month": "month_num",
    "gst": "gst_rate",
    "date": "spend_date",
}

_TEXT_COLUMNS = [
    (source, field.name)
    for source, schema in SOURCES.items()
    for field in schema
    if field.dataType == StringType()
]


def conflict_summary(orders: DataFrame) -> DataFrame:
    """Summarize orders and revenue by distinct customers per order, showing how much the KPIs exclude."""
    groups = orders.groupBy("customer_variants", "is_customer_id_conflicted").agg(
        F.count("*").alias("orders"), total("order_revenue").alias("revenue")
    )
    # Producing n groups requires n(n-1)/2 lines, so this unpartitioned window stays small.
    global_window = Window.partitionBy()
    return groups.withColumns(
        {
            "order_share": safe_ratio(
                F.col("orders"), F.sum("orders").over(global_window)
            ),
            "revenue_share": safe_ratio(
                F.col("revenue"), F.sum("revenue").over(global_window)
            ),
        }
    )


def lookup_coverage(lines: DataFrame, tax: DataFrame, coupons: DataFrame) -> DataFrame:
    """Count tax matches, coupon matches and the resulting fact rows per category and month of the year.

    With no match, lines get no tax or discount. With more than one, the join fans out and duplicates them.
    """
    keys = ["product_category", "month_num"]
    sales = (
        lines.withColumn("month_num", F.month("transaction_date"))
        .groupBy(keys)
        .agg(F.count("*").alias("line_rows"))
    )
    return (
        sales.join(
            tax.groupBy("product_category").agg(F.count("*").alias("tax_matches")),
            "product_category",
            "left",
        )
        .join(
            coupons.groupBy(keys).agg(F.count("*").alias("coupon_matches")),
            keys,
            "left",
        )
        .fillna(0, ["tax_matches", "coupon_matches"])
        .selectExpr(
            "*",
            "line_rows * greatest(tax_matches, 1) * greatest(coupon_matches, 1) AS fact_rows",
        )
    )


def column_profile(raw_tables: Tables) -> DataFrame:
    """Count nulls and distinct values in every raw string column, before and after staging."""
    stats = (
        union_by_name(_staged_values(source, raw_tables[source]) for source in SOURCES)
        .groupBy("position", "value")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("row_count", "raw_nulls", "filled")
            )
        )
        .groupBy("position")
        .agg(
            F.sum("raw_nulls").alias("raw_nulls"),
            F.expr("sum(row_count) FILTER (WHERE value IS NULL) AS staged_nulls"),
            F.sum("filled").alias("raw_distinct"),
            F.count("value").alias("staged_distinct"),
        )
    )
    indexed_cols = [
        (position, *column) for position, column in enumerate(_TEXT_COLUMNS)
    ]
    names = create_small_df(
        stats.sparkSession,
        indexed_cols,
        "position int, table_name string, column_name string",
    )
    return names.join(stats, "position", "left").drop("position").fillna(0)


def _staged_values(source: str, raw_df: DataFrame) -> DataFrame:
    """Return one row per string column and distinct raw value, with the corresponding staged ``value``.

    Staging cleans each column independently, so it is enough to stage the distinct values, one column per row.
    """
    text_cols = {
        name: position
        for position, (table, name) in enumerate(_TEXT_COLUMNS)
        if table == source
    }
    position = F.coalesce(
        *(
            F.when(F.grouping(name) == 0, position)
            for name, position in text_cols.items()
        )
    )
    value_counts = raw_df.groupingSets([[name] for name in text_cols], *text_cols).agg(
        position.alias("position"),
        F.count("*").alias("row_count"),
        *(F.lit(None).alias(name) for name in raw_df.columns if name not in text_cols),
    )
    value_counts = value_counts.withColumn(
        "filled", F.coalesce(*text_cols).isNotNull().cast("int")
    )
    staged = STAGING[f"stg_{source}"].build(
        value_counts, keep=("position", "row_count", "filled")
    )
    value = F.coalesce(
        *(
            F.col(STAGING_COLUMN_RENAMES.get(name, name)).cast("string")
            for name in text_cols
        )
    )
    raw_nulls = F.expr("row_count * (1 - filled) AS raw_nulls")
    return staged.select(
        "position", value.alias("value"), "row_count", "filled", raw_nulls
    )
