"""Approximate nearest neighbour search by Euclidean distance over learned partitions.

A small classifier assigns each row to its most probable partition. Each query probes several of its most probable
partitions and ranks their rows using the original vectors. The number of probes is tuned empirically: a sample of
queries is answered by brute force, and the smallest number that reaches the target recall is used.

Rows and queries need ``vec_id`` and ``embedding`` columns; other columns are ignored. Rows with a null id are excluded,
as are vectors that are null, all zero, contain a null or non-finite component, or differ from the most common length.
Rows are deduplicated by id, keeping the minimum vector. The result is empty if there are no rows or no queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import to_list_array
from tillbook.llm.frames import hash_sample
from tillbook.llm.router import Router, fit_router
from tillbook.llm.workers import prepare_workers
from tillbook.storage.scratch import materialize

BLOCK_ROWS = 8192
"""Approximate number of rows, and of queries, per task. Larger partitions (e.g. from duplicate vectors) are split."""

_QUERY_BATCH_SIZE = 128
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "partition": pa.int32(),
    }
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, partition int"


@dataclass(frozen=True)
class VectorIndex:
    """The valid ``rows`` with their ``partition``, the ``router`` that assigned them, and the partition ``sizes``."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray


def build_index(
    df: DataFrame, num_partitions: int = 64, sample_size: int = 8192
) -> VectorIndex:
    """Index all valid rows. Partitions are learned from up to ``sample_size`` rows with the lowest id hashes."""
    prepare_workers(df.sparkSession)
    sample = hash_sample(_filter_valid_vectors(df), "vec_id", sample_size).toArrow()[
        "embedding"
    ]
    if len(sample):
        lengths = pc.list_value_length(sample)
        dimensions = pc.mode(lengths)[0]["mode"].as_py()
        router = fit_router(
            _to_matrix(sample.filter(pc.equal(lengths, dimensions)), dimensions),
            num_partitions,
        )
    else:
        router = fit_router(np.ones((1, 1)), 1)

    def predict_partition(vectors: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(_to_matrix(vectors, len(router.centre))).argmax(axis=1),
            pa.int32(),
        )

    indexed = materialize(
        _prepare_vectors(df, router).withColumn(
            "partition", F.arrow_udf(predict_partition, "int")("embedding")
        )
    )
    return VectorIndex(indexed, router, _partition_sizes(indexed, router))


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int = 10, sample_size: int = 512
) -> np.ndarray:
    """Return recall@k for 1, 2, ... probes, using a brute-force search of all rows as the ground truth.

    Recall is measured on up to ``sample_size`` queries with the lowest id hashes, and is 1 if there are no queries.
    """
    sample = hash_sample(
        _prepare_vectors(queries, index.router), "vec_id", sample_size
    ).toArrow()
    dimensions = len(index.router.centre)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            result
            for batch in batches
            for result in _exact_knn(sample, pa.table(batch), dimensions, k)
        )

    ground_truth = _top_k(
        index.rows.mapInArrow(search_batches, _RESULT_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(len(index.sizes))
    partition_ranks = np.argsort(
        index.router.ranking(_to_matrix(sample["embedding"], dimensions)), axis=1
    )
    query_idx = pc.index_in(
        ground_truth["query_id"], sample["vec_id"].combine_chunks()
    ).to_numpy()
    return np.bincount(
        partition_ranks[query_idx, ground_truth["partition"].to_numpy()],
        minlength=len(index.sizes),
    ).cumsum() / len(ground_truth)


def search(
    index: VectorIndex, queries: DataFrame, num_probes: int, k: int = 10
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in its ``num_probes`` most probable partitions.

    More partitions are probed if those contain too few rows. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``, the distance in double precision. Ties are broken by smallest id, and the row with the query's own id is
    excluded.
    """
    router = index.router
    sizes = index.sizes
    dimensions = len(index.router.centre)

    def select_partitions(vectors: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(vectors, dimensions))
        row_counts = sizes[ranking]
        is_probed = (
            (np.arange(len(sizes)) < num_probes)
            | (row_counts.cumsum(axis=1) - row_counts <= k)
        ) & (row_counts > 0)
        return to_list_array(ranking[is_probed].astype(np.int32), is_probed.sum(axis=1))

    def search_block(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _exact_knn(query_block, row_block, dimensions, k), _RESULT_ARROW_SCHEMA
        )

    routed = materialize(
        _prepare_vectors(queries, router).withColumn(
            "route", F.arrow_udf(select_partitions, "array<int>")("embedding")
        )
    )
    probes = routed.selectExpr("vec_id", "embedding", "explode(route) AS partition")
    num_query_blocks = _block_count(_partition_sizes(probes, router))
    num_row_blocks = _block_count(sizes)
    block_keys = ["partition", "query_block", "row_block"]
    grouped_queries = _replicate_for_block_join(
        probes, "query_block", num_query_blocks, "row_block", num_row_blocks
    ).groupBy(block_keys)
    grouped_rows = _replicate_for_block_join(
        index.rows, "row_block", num_row_blocks, "query_block", num_query_blocks
    ).groupBy(block_keys)
    candidates = grouped_queries.cogroup(grouped_rows).applyInArrow(
        search_block, _RESULT_SCHEMA
    )
    return _top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 10, target_recall: float = 0.96
) -> DataFrame:
    """Run ``search`` with the fewest probes whose measured recall reaches ``target_recall``."""
    return search(
        index,
        queries,
        int(np.searchsorted(recall_by_probes(index, queries, k), target_recall)) + 1,
        k,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = "greatest(abs(array_min(embedding)), abs(array_max(embedding)))"
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"""vec_id IS NOT NULL AND {max_abs} > 0 AND {max_abs} < double('inf')
            AND size(array_compact(embedding)) = size(embedding)"""
    )


def _prepare_vectors(df: DataFrame, router: Router) -> DataFrame:
    valid_vectors = _filter_valid_vectors(df).filter(
        F.size("embedding") == len(router.centre)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _partition_sizes(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.weights.shape[1])]
    )


def _block_count(sizes: np.ndarray) -> Column:
    return F.lit([math.ceil(size / BLOCK_ROWS) for size in sizes])[F.col("partition")]


def _replicate_for_block_join(
    df: DataFrame,
    block_col: str,
    num_blocks: Column,
    other_block_col: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row into one block on its side of the join, and replicate it for every block on the other side."""
    with_block = df.filter(num_other_blocks > 0).withColumn(
        block_col, F.pmod(F.hash("vec_id"), num_blocks)
    )
    return with_block.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
    )


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return candidates.withColumn("rank", F.row_number().over(distance_window)).filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimensions)


def _exact_knn(
    queries: pa.Table, rows: pa.Table, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest rows, selecting candidates by matrix product and reranking by exact distance."""
    if not len(queries) or not len(rows):
        return
    ids, vectors = rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"], dimensions)
    # Among duplicates of a vector, only those with the smallest ids can be in the top k.
    duplicate_groups = np.unique(
        vectors.view(f"V{dimensions * vectors.itemsize}").ravel(), return_inverse=True
    )[1]
    keep_idx = _top_n_per_group(duplicate_groups, k + 1, ids)
    ids, vectors, partitions = (
        ids[keep_idx],
        vectors[keep_idx],
        rows["partition"].to_numpy()[keep_idx],
    )
    squared_norms = (vectors**2).sum(axis=1)
    kth = min(k, len(ids) - 1)

    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids, query_vectors = batch["vec_id"].to_numpy(), _to_matrix(
            batch["embedding"], dimensions
        )
        approx_scores = squared_norms - 2 * query_vectors @ vectors.T
        error_bound = (
            4
            * dimensions
            * np.finfo(float).eps
            * (squared_norms + (query_vectors**2).sum(axis=1, keepdims=True))
        )
        cutoff = np.partition(approx_scores + error_bound, kth, axis=1)[:, [kth]]
        query_idx, row_idx = np.nonzero(
            ~(approx_scores - error_bound > cutoff) & (query_ids[:, None] != ids)
        )
        scores = np.sqrt(
            sum(
                (query_vectors[query_idx, axis] - vectors[row_idx, axis]) ** 2
                for axis in range(dimensions)
            )
        )
        top_idx = _top_n_per_group(query_idx, k, scores, ids[row_idx])
        yield pa.record_batch(
            [
                query_ids[query_idx[top_idx]],
                ids[row_idx[top_idx]],
                scores[top_idx],
                partitions[row_idx[top_idx]],
            ],
            _RESULT_ARROW_SCHEMA,
        )


def _top_n_per_group(groups: np.ndarray, n: int, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the indices of the first ``n`` elements of each group, ordered by ``sort_keys``."""
    order = np.lexsort((*reversed(sort_keys), groups))
    return order[
        np.arange(len(groups)) - np.searchsorted(groups[order], groups[order]) < n
    ]
