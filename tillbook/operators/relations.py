"""Unions, null counts and latest-row selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.operators.skew import get_shuffle_partitions

_COPIES_AT_ONCE = 100_000


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids a Python worker and gives Spark size statistics."""
    schema = StructType.fromDDL(columns)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times and drop that column. Large counts are split across tasks."""
    offsets = F.expr(f"explode(sequence(0L, {count_column} - 1, {_COPIES_AT_ONCE}))")
    batches = (
        rows.where(F.col(count_column) > 0)
        .withColumn("_start", offsets)
        .repartition(get_shuffle_partitions(rows))
    )
    copies = F.expr(
        f"explode(sequence(1L, least({count_column} - _start, {_COPIES_AT_ONCE})))"
    )
    return batches.withColumn("_copy", copies).drop(count_column, "_start", "_copy")


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(summaries, fill_missing=True)
    return combined.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in combined.columns)
    )


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def null_count(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that counts nulls across the columns."""
    return F.expr(" + ".join(f"(count(*) - count(`{name}`))" for name in columns))


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to the ``order`` columns.

    Uses an aggregate rather than a window: partial aggregation reduces a hot key to one row per task before the
    shuffle, and it works on streams.
    """
    value_columns = [name for name in rows.columns if name not in key]
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("latest")
    )
    return latest.select(
        *(name if name in key else f"latest.{name}" for name in rows.columns)
    )
