"""Readers for the tables in a corpus folder. Each table is a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_holdout() -> Column:
    """Return whether ``doc_id`` is in the holdout fold, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``doc_id`` and quality ``label`` of each labelled document, excluding the holdout fold."""
    return (
        read_table(spark, folder, "labels")
        .filter(~is_holdout())
        .selectExpr("doc_id", "quality AS label")
    )
