"""Lookup joins: broadcast when the lookup is known to be small, salted when the join key may be skewed.

AQE also handles skewed joins, but it detects skew by compressed size, so it can miss heavily duplicated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relations import create_small_df
from tillbook.operators.skew import HotKeys, estimate_hot_keys, key_hash
from tillbook.storage import files

BROADCAST_BYTES = 8 * 2**20
MAX_BROADCAST_FILES = 64
BROADCAST_ROWS = 100_000

STREAM_SHARDS = 32
"""Number of shards for every key in a stream, since streams can't be sampled in advance."""


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a batch or stream to a lookup: broadcast if its Parquet files fit the row and byte limits, else salted.

    The lookup must have no more rows than its input files, as is the case for a cleaned or aggregated table.
    """
    if _files_fit_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(key), how)
    return salted_join(df, lookup, key, how)


def _files_fit_broadcast(lookup: DataFrame) -> bool:
    paths = lookup.inputFiles()
    if not 0 < len(paths) <= MAX_BROADCAST_FILES or not all(
        path.endswith(".parquet") for path in paths
    ):
        return False
    row_counts, byte_sizes = zip(
        *(files.parquet_size(lookup.sparkSession, unquote(path)) for path in paths)
    )
    return sum(row_counts) <= BROADCAST_ROWS and sum(byte_sizes) <= BROADCAST_BYTES


def can_broadcast(row_count: int) -> bool:
    """Return whether ``row_count`` keys fit within the broadcast row limit."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``keys`` if ``row_count`` is small. Spark can't estimate the size of a checkpoint."""
    return F.broadcast(keys) if can_broadcast(row_count) else keys


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run ``df.join(lookup, key, how)``, salting hot keys across tasks. Supports inner, left, semi and anti joins.

    A hot key's rows are distributed across shards, and its lookup rows are replicated to each. ``hot`` defaults to
    ``estimate_hot_keys(df, key)``, which eagerly scans the key columns.
    """
    if not df.isStreaming:
        hot = estimate_hot_keys(df, key) if hot is None else hot
        if not hot:
            return df.join(lookup, list(key), how)

    salted_df = _with_shard_count(_with_salt(df), key, hot).select(
        *df.columns, F.expr("pmod(_salt, _shards) _shard")
    )
    all_shards = F.expr("explode(sequence(0L, _shards - 1)) AS _shard")
    replicated_lookup = _with_shard_count(lookup, key, hot).select(
        *lookup.columns, all_shards
    )
    return salted_df.join(replicated_lookup, [*key, "_shard"], how).drop("_shard")


def _with_shard_count(
    df: DataFrame, key: Sequence[str], hot: HotKeys | None
) -> DataFrame:
    if hot is None:
        return df.withColumn("_shards", F.lit(STREAM_SHARDS))
    # This broadcast has at most MAX_HOT_KEYS rows.
    shard_counts = F.broadcast(
        create_small_df(
            df.sparkSession, hot.shards.items(), "_key_hash bigint, _shards int"
        )
    )
    return (
        df.withColumn("_key_hash", key_hash(key))
        .join(shard_counts, "_key_hash", "left")
        .fillna(1, "_shards")
    )


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a salt that differs even between duplicate rows and, unlike a random salt, is deterministic across retries.

    Batches are sorted within partitions before IDs are assigned, because row order after a shuffle is nondeterministic.
    Streams can't be sorted, so they use each row's index in its source file.
    """
    row_hash = F.xxhash64(*df.columns)
    if df.isStreaming:
        return df.select(
            "*",
            F.xxhash64(row_hash, F.spark_partition_id(), _file_row_index(df)).alias(
                "_salt"
            ),
        )
    null_mask_hash = F.xxhash64(*map(F.isnull, df.columns))
    sorted_df = df.sortWithinPartitions(row_hash, null_mask_hash)
    return sorted_df.withColumn("_salt", F.xxhash64(F.monotonically_increasing_id()))


def _file_row_index(df: DataFrame) -> Column:
    """Return each row's index in its Parquet file, or 0 if the DataFrame isn't read directly from Parquet."""
    try:
        row_index = df.metadataColumn("_metadata")["row_index"]
        df.select(row_index)
    except AnalysisException:
        return F.lit(0)
    return row_index
