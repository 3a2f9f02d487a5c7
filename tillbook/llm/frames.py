"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import pieces
from tillbook.llm.workers import prepare_workers
from tillbook.operators.joins import salted_join
from tillbook.operators.skew import hot_keys_from_counts
from tillbook.storage.scratch import materialize


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, so other columns can't collide with an operator's own."""
    return documents.select(F.col("doc_id").cast("bigint"), sanitized_text())


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow batches that each contain a bounded amount of ``text`` or a single oversized row."""

    def map_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(chunk) for batch in batches for chunk in pieces(batch))

    prepare_workers(df.sparkSession)
    return df.mapInArrow(map_chunks, schema)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the struct built by ``pack_row`` and add ``columns``, overwriting any with the same name."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def filter_groups(
    df: DataFrame, key: str, *agg_exprs: str, having: str = "members > 1"
) -> DataFrame:
    """Keep the rows whose group satisfies ``having``, adding the group's row count (``members``) and aggregates.

    Unlike a window function, this never collects a group in one partition: it uses partial aggregation, then joins the
    results back with hot keys salted. The input is scanned twice, once eagerly.
    """
    aggregated = df.groupBy(key).agg(
        F.count("*").alias("members"), *map(F.expr, agg_exprs)
    )
    groups = materialize(aggregated.filter(having))
    return salted_join(
        df, groups, [key], hot=hot_keys_from_counts(groups, [key], "members")
    )


def hash_sample(df: DataFrame, id_column: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest id hashes. A prefilter limits the shuffle to about twice that many."""
    fraction = 2 * size / max(1, df.count())
    return (
        df.filter(F.xxhash64(id_column) <= (fraction - 0.5) * 2.0**64)
        .orderBy(F.xxhash64(id_column))
        .limit(size)
    )
