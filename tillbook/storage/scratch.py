"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = files.create_temporary_folder(
            spark, f"file:{tempfile.gettempdir()}", "tillbook"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared checkpoint folder. It is deleted on application exit."""
    return files.create_temporary_folder(spark, get_shared_folder(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame once and truncate its lineage with a reliable checkpoint.

    Upstream shuffle files are never needed again, so they are deleted immediately unless the session disables cleanup.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
        # A DataFrame captures this setting when it is created, not when it is executed.
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            rows = rows.select("*")
        finally:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
    return rows.checkpoint()
