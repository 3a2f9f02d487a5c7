"""Source audit queries that run against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.exports import read_export
from tillbook.sources.sales_records import audit_files


def audit_sales_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and first malformed record of each sales CSV file."""
    return audit_files(read_export(spark, data_dir, "sales_csv_records"))
