"""Quarantine sales lines that would fail the key, date, quantity or price checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.model.mart import LINE_KEY
from tillbook.operators.joins import salted_join
from tillbook.operators.relations import any_null
from tillbook.quality.keys import find_duplicate_keys
from tillbook.storage.scratch import materialize
from tillbook.storage.warehouse import Warehouse

ACCEPTED = "accepted_sales_lines"
QUARANTINED = "quarantined_sales_lines"


def with_quarantine_reason(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first check each staged line fails, or null if the line is valid.

    All lines that share a duplicate key are flagged, since there is no way to tell which one is correct.
    """
    duplicate_keys = materialize(find_duplicate_keys(lines, LINE_KEY)).withColumn(
        "is_repeated", F.lit(True)
    )
    reason = (
        F.when(any_null(LINE_KEY), "null_key")
        .when(F.col("is_repeated"), "repeated_key")
        .when(F.expr("transaction_date IS NULL"), "bad_date")
        .when(F.expr("coalesce(quantity, 0) <= 0"), "bad_quantity")
        .when(F.expr("avg_price < 0"), "negative_price")
    )
    return salted_join(lines, duplicate_keys, LINE_KEY, "left").select(
        *lines.columns, reason.alias("reason")
    )


def quarantine(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write each line to either the accepted or the quarantined table, and return the quarantined lines."""
    flagged_lines = with_quarantine_reason(lines)
    destination = F.when(F.isnull("reason"), ACCEPTED).otherwise(QUARANTINED)
    with warehouse.transaction() as txn:
        txn.replace_split(
            flagged_lines,
            destination,
            {ACCEPTED: lines.columns, QUARANTINED: flagged_lines.columns},
        )
    return warehouse[QUARANTINED]
