"""Parquet source readers. An export folder holds each dataset as ``<name>.parquet``, either a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import tune_partitioning
from tillbook.sources.schemas import SCHEMAS
from tillbook.storage import files


def read_delivery(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a Parquet file or folder using the declared schema of the named dataset."""
    return tune_partitioning(spark.read.schema(SCHEMAS[name]).parquet(location))


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named dataset from an export folder."""
    return read_delivery(spark, f"{folder}/{name}.parquet", name)


def has_export(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the export folder contains the named dataset."""
    return files.exists(spark, f"{folder}/{name}.parquet")
