"""Filter a large table by the keys of an incoming batch without shuffling the whole table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import can_broadcast, salted_join
from tillbook.storage.scratch import materialize

FILTER_WORDS = 2**21
"""Maximum Bloom filter size in words, one per row. The false positive rate is about 1% at 10 million keys."""

_WORD = f"_hash & {FILTER_WORDS - 1}"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(_hash, {shift}) & 63))"
    for shift in (46, 52, 58)
)
_MIGHT_CONTAIN = f"coalesce(_bits & ({_BITS}) = ({_BITS}), false)"


class KeySet:
    """A set of join keys from a stored or checkpointed DataFrame, matched on all columns with null-safe equality.

    The key count determines the join strategy. Small sets are broadcast. Large sets use a Bloom filter of bounded
    size, and only the rows that pass it are eagerly materialized and shuffled for the exact join.
    """

    def __init__(self, keys: DataFrame):
        self.columns = keys.columns
        self._key = F.struct(*keys.columns).alias("_key")
        self._keys = keys.select(self._key)
        self._count = keys.count()

    def __bool__(self) -> bool:
        return self._count > 0

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._joined(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        joined = self._joined(df, "left_anti")
        if can_broadcast(self._count):
            return joined
        return self._ruled_out(df).unionByName(joined)

    def marked(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` indicating whether each row's key is in the set."""
        flagged_keys = self._keys.distinct().withColumn(flag_column, F.lit(True))
        return self._extended(df, flagged_keys).withColumn(
            flag_column, F.isnotnull(flag_column)
        )

    def with_values(self, df: DataFrame, values: DataFrame) -> DataFrame:
        """Left join the non-key columns of ``values``, which must have one row per key. Unmatched rows get nulls."""
        return self._extended(df, values.select("*", self._key).drop(*self.columns))

    def _extended(self, df: DataFrame, values: DataFrame) -> DataFrame:
        columns = [*df.columns, *values.drop("_key").columns]
        if can_broadcast(self._count):
            return (
                df.select("*", self._key)
                .join(F.broadcast(values), "_key", "left")
                .select(columns)
            )
        joined = self._join_candidates(df, values, "left").select(columns)
        return self._ruled_out(df).unionByName(joined, allowMissingColumns=True)

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        if can_broadcast(self._count):
            return (
                df.select("*", self._key)
                .join(F.broadcast(self._keys), "_key", how)
                .select(df.columns)
            )
        return self._join_candidates(df, self._keys.distinct(), how).select(df.columns)

    def _join_candidates(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Join the rows that pass the Bloom filter. Key columns are materialized and shuffled only as ``_key``."""
        candidates = materialize(
            self._probed(df)
            .filter(_MIGHT_CONTAIN)
            .select(*df.columns, "_key")
            .drop(*self.columns)
        )
        return salted_join(candidates, keys, ["_key"], how).select("*", "_key.*")

    def _ruled_out(self, df: DataFrame) -> DataFrame:
        return self._probed(df).filter(f"NOT {_MIGHT_CONTAIN}").select(df.columns)

    def _probed(self, df: DataFrame) -> DataFrame:
        hashed_df = _with_hash(df.select("*", self._key)).withColumn(
            "_word", F.expr(_WORD)
        )
        return hashed_df.join(F.broadcast(self._bloom_filter), "_word", "left")

    @cached_property
    def _bloom_filter(self) -> DataFrame:
        words = _with_hash(self._keys).groupBy(F.expr(f"{_WORD} AS _word"))
        return materialize(words.agg(F.expr(f"bit_or({_BITS}) AS _bits")))


def _with_hash(df: DataFrame) -> DataFrame:
    """Add the key hash as a column, because a filter would re-evaluate the expression at every reference."""
    return df.withColumn("_hash", F.xxhash64("_key"))
