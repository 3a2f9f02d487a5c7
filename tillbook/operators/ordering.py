"""Distributed running totals for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.storage.scratch import materialize

SLICE_COLUMN = "_slice"


def partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range partition ``df`` by ``order`` into slices of similar size, with the partition ID in ``SLICE_COLUMN``.

    Spark samples the range boundaries nondeterministically, so the result is checkpointed to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each non-null amount, grouped by the ``within`` columns.

    Equivalent to a window over the whole group, but runs one task per slice: each slice is summed independently and
    then offset by the total of the preceding slices. ``order`` must be unique within a group.
    """
    return with_running_totals_over_slices(
        partition_by_range(df, [*within, *order]), order, amounts, within
    ).drop(SLICE_COLUMN)


def with_running_totals_over_slices(
    sliced_df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_running_totals``, for input that already has ``SLICE_COLUMN``. The column is retained for reuse."""
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sliced_df.groupBy(*within, SLICE_COLUMN).agg(
        *(
            F.sum(F.sum(amount)).over(preceding_window).alias(f"_before_{name}")
            for name, amount in amounts.items()
        ),
        *(
            F.sum(F.sum(amount)).over(group_window).alias(f"total_{name}")
            for name, amount in amounts.items()
        ),
    )

    running_window = (
        Window.partitionBy(*within, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.sum(amount).over(running_window)
        + F.coalesce(f"_before_{name}", F.lit(0))
        for name, amount in amounts.items()
    }
    joined = sliced_df.join(offsets, [*within, SLICE_COLUMN])
    return joined.withColumns(running_totals).drop(
        *(f"_before_{name}" for name in amounts)
    )
