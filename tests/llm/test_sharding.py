"""Tests for weighted shard assignment, minimal data movement on rebalancing, and contiguous slot numbering."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows
from tillbook.llm import queries, sharding
from tillbook.llm.sharding import assign_shards, assign_shard


def assert_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_match_weights_and_rebalancing_moves_minimal_rows(spark):
    scenarios = {
        "before": [1, 2, 0, 5],
        "grown": [1, 2, 0, 5, 2],
        "lighter": [1, 1, 0, 5],
    }
    shard_columns = [
        assign_shard("id", weights).alias(name) for name, weights in scenarios.items()
    ]
    actual = spark.range(20_000).select(shard_columns).collect()
    for name, weights in scenarios.items():
        sizes = Counter(row[name] for row in actual)
        proportions = [sizes[shard] / len(actual) for shard in range(len(weights))]
        assert proportions == pytest.approx(
            [weight / sum(weights) for weight in weights], rel=0.06
        )
    assert {row.grown for row in actual if row.grown != row.before} == {4}
    assert {row.before for row in actual if row.lighter != row.before} == {1}


def test_assignments_are_independent_of_row_order_partitioning_and_key_type(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(sharding, "CELLS", 16)
    baseline = rows(assign_shards(spark.range(500), "id", [1, 1, 1]))
    reordered_df = spark.range(499, -1, -1, 5).select(F.col("id").cast("int"))
    assert rows(assign_shards(reordered_df, "id", [1, 1, 1])) == baseline
    assert_contiguous_slots([row[1:] for row in baseline])


def test_hot_or_null_key_maps_to_one_shard_with_slots_assigned_across_tasks(
    spark, as_on_a_cluster
):
    df = spark.range(600).selectExpr(
        "id % 590 AS id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS source"
    )
    sharded_df = assign_shards(
        with_conflicting_columns(df), "source", [1] * 4, tie_break=["id"]
    )
    assert sharded_df.columns == with_conflicting_columns(df).columns
    actual = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(actual) == 600 and {row.cell for row in actual} == {"my cell"}
    assert_contiguous_slots([(row.shard, row.slot) for row in actual])
    for source in (0, None):
        assert len({row.shard for row in actual if row.source == source}) == 1
        assert len({row.task for row in actual if row.source == source}) > 3


def test_sizes_and_checksums_of_edge_case_documents(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200_000), *["copy"] * 200]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    sharded_df = queries.document_shards(spark, str(tmp_path))
    assert "Python" not in physical_plan(sharded_df)
    actual = rows(sharded_df)
    encoded = [(text or "").encode() for text in texts]
    assert [row[:4] for row in actual] == [
        (n, len(raw) + 16, zlib.crc32(raw), "key") for n, raw in enumerate(encoded)
    ]
    assert_contiguous_slots([row[4:6] for row in actual])
    assert all(
        0 <= shard < 40 and rebalanced_shard in (shard, 40)
        for *_, shard, _, rebalanced_shard in actual
    )


def test_sizes_and_checksums_are_computed_after_sharding(spark, tmp_path, monkeypatch):
    def assign_shards_and_truncate(*args):
        return assign_shards(*args).withColumn("text", F.expr("left(text, 4)"))

    # Deliberately truncate the synthetic text to simulate corruption during sharding.
    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_truncate)
    documents(spark, ["kept and lost"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(
        queries.document_shards(spark, str(tmp_path)), "size", "text_crc32"
    ) == [(20, zlib.crc32(b"kept"))]


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert rows(assign_shards(documents(spark, []), "doc_id", [1])) == []
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError, match="weights"):
            assign_shard("doc_id", weights)
