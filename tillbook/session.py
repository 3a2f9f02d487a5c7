"""Spark session setup for the CLI, partition sizing, and concurrent submission of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.skew import get_shuffle_partitions

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# A sales line takes about 12 bytes in Parquet and 250 in memory, so Spark's defaults give a task gigabytes of rows.
_TASK_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_STORED_BYTES_PER_SHUFFLE_TASK = 8 * 2**20
_STORED_BYTES_PER_MERGED_TASK = 512 * 2**20
_MAX_TASKS = 2**31 - 1
_SHUFFLE_TASKS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and sizing are left to ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the on-disk size of the DataFrame's inputs, which is very large when unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def tune_partitioning(table: DataFrame) -> DataFrame:
    """Configure the session so that partition counts scale with a Parquet table's size, and return the table.

    Adaptive query execution coalesces small partitions but never splits those of an aggregation, so the initial
    number of shuffle partitions is based on the largest table read so far.
    """
    set_defaults(table.sparkSession, _TASK_DEFAULTS)
    num_partitions = estimate_input_bytes(table) // _STORED_BYTES_PER_SHUFFLE_TASK
    if num_partitions > get_shuffle_partitions(table):
        table.sparkSession.conf.set(_SHUFFLE_TASKS_SETTING, num_partitions)
    return table


def coalesce_by_input_size(df: DataFrame) -> DataFrame:
    """Coalesce, without a shuffle, to one partition per core or per 512 MB of input, whichever gives more.

    Use this before an aggregation whose keys recur throughout the input, as each task shuffles every key it sees.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // _STORED_BYTES_PER_MERGED_TASK,
    )
    return df.coalesce(num_partitions) if num_partitions <= _MAX_TASKS else df


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables don't queue behind large ones.

    Waits for all actions before returning or raising. Actions inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument actions with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
