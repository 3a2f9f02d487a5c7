"""Detect hot keys, which have too many rows for one task. Detection affects work distribution, never query results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 50_000
"""Row count above which a key is considered hot."""

MAX_HOT_KEYS = 10_000
"""Maximum number of hot keys to track. Any key beyond this limit has less than 1/10,000 of the rows."""

_SAMPLED_PER_HOT_KEY = 50

# Shards are hashed to tasks, so several per task are needed to balance the load.
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """The number of ``shards`` for each hot key, indexed by ``key_hash``."""

    shards: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.shards)

    def may_include(self, key: Sequence[str]) -> Column:
        """Return a predicate matching every row with a hot key, or all rows if ``MAX_HOT_KEYS`` was reached."""
        if len(self.shards) >= MAX_HOT_KEYS:
            return F.lit(True)
        return key_hash(key).isin(list(self.shards))


def key_hash(key: Sequence[str]) -> Column:
    """Hash any number of key columns, which may contain nulls, into a single value."""
    return F.xxhash64(*key)


def estimate_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Eagerly estimate hot keys by sampling the key columns in one pass. Allocates one shard per sampled row."""
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / HOT_ROWS)
    counts = df.select(*key).sample(fraction, seed=0).groupBy(key_hash(key)).count()
    return _collect_top_hot_keys(counts.filter(F.col("count") > HOT_ROWS * fraction))


def hot_keys_from_counts(counts: DataFrame, key: Sequence[str], size: str) -> HotKeys:
    """Find hot keys from the precomputed row counts in column ``size``."""
    num_shards = F.ceil(F.col(size) * min(1.0, _SAMPLED_PER_HOT_KEY / HOT_ROWS))
    return _collect_top_hot_keys(
        counts.filter(F.col(size) > HOT_ROWS).select(key_hash(key), num_shards)
    )


def _collect_top_hot_keys(shard_counts: DataFrame) -> HotKeys:
    top_keys = (
        shard_counts.toDF("key_hash", "shards")
        .orderBy(F.desc("shards"))
        .limit(MAX_HOT_KEYS)
    )
    max_shards = _SHARDS_PER_TASK * get_shuffle_partitions(shard_counts)
    return HotKeys(
        {
            hash_value: min(num_shards, max_shards)
            for hash_value, num_shards in top_keys.collect()
        }
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions for the DataFrame's session, before AQE coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
