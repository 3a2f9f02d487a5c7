"""Stable shards by weighted rendezvous hashing, in built-in functions only.

Every shard draws a lot for every key, and the best lot wins. A lot depends on nothing but key, shard and weight. So a
new shard only takes rows into itself, and a shard whose weight falls only gives rows away.
See Schindelhauer and Schomaker, "Weighted distributed hash tables" (2005).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import unpack_row, pack_row

CELLS = 65_536
"""All shards together are numbered in up to this many separate parts, whose offsets are broadcast."""


def assign_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the key. Shards win in proportion to their weights; weight 0 retires one.

    Keys are hashed as text, so widening their type moves nothing. Null is a key like any other.
    """
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights) or not any(
        weights
    ):
        raise ValueError("weights must be finite, not negative, and not all 0")
    text = (F.col(key) if isinstance(key, str) else key).cast("string")

    def lot(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(text, shard), 12) + 0.5) / 2**52
        return F.struct(
            F.try_divide(F.ln(uniform), weight).alias("lot"), shard.alias("shard")
        )

    return F.array_max(F.transform(F.lit([float(weight) for weight in weights]), lot))[
        "shard"
    ]


def assign_shards(
    rows: DataFrame, key: str, weights: Sequence[float], tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, gapless from 0, replacing columns of those names.

    Slots follow a hash of the key and the ``tie_break`` columns, which mixes a shard the same way on every run. No task
    numbers a whole shard: ranges of that hash are numbered separately and then offset.

    Every row stays. Rows with one key, or a null one, share a shard; name columns that tell them apart as
    ``tie_break`` to spread them over tasks. Rows that still tie get consecutive slots. No rows give no rows.
    """
    identity = F.array(*(F.col(name).cast("string") for name in (key, *tie_break)))
    placed = rows.select(
        pack_row(),
        assign_shard(key, weights).alias("shard"),
        F.xxhash64(identity).alias("place"),
        identity.alias("identity"),
    )
    cell_bits = max(1, (CELLS // len(weights)).bit_length() - 1)
    placed = placed.withColumn("cell", F.shiftright("place", 64 - cell_bits))

    earlier_cells = (
        Window.partitionBy("shard")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = placed.groupBy("shard", "cell").agg(
        F.sum(F.count("*")).over(earlier_cells).alias("before")
    )
    within_cell = F.row_number().over(
        Window.partitionBy("shard", "cell").orderBy("place", "identity")
    )
    numbered = placed.withColumn("number", within_cell).join(
        F.broadcast(offsets), ["shard", "cell"], "left"
    )
    return unpack_row(
        numbered, shard=F.col("shard"), slot=F.expr("coalesce(before, 0) + number - 1")
    )
