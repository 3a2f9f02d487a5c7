"""Test the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter

import pytest

from tests.support import executed_plan
from tillbook.model.mart import LINE_FACT_COLUMNS
from tillbook.model.tables import MODEL, STAGING, Shop
from tillbook.operators import joins
from tillbook.operators.key_sets import KeySet
from tillbook.registry import discover_queries


@pytest.fixture
def plan_of(spark, small_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def get_plan(name):
        df = (
            Shop(spark, small_dir)[name]
            if name in MODEL
            else discover_queries()[name](spark, small_dir)
        )
        return executed_plan(
            df.select(*LINE_FACT_COLUMNS) if name == "fact_sales_line" else df
        )

    return get_plan


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+)", plan)


@pytest.mark.parametrize("name", [*STAGING, "fact_sales_line", "fact_marketing_daily"])
def test_staging_and_pricing_do_not_shuffle(plan_of, name):
    assert find_shuffles(plan_of(name)) == []


def test_fact_orders_uses_one_shuffle(plan_of):
    assert find_shuffles(plan_of("fact_orders")) == ["hashpartitioning"]


def test_lookup_above_row_limit_is_not_broadcast_regardless_of_compression(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = warehouse.store(
        "keys", spark.range(joins.BROADCAST_ROWS + 1).selectExpr("7L AS id")
    )
    assert "Broadcast" not in executed_plan(
        joins.join_lookup(spark.range(9), keys, ["id"], "left_semi")
    )
    assert not re.search(
        "Broadcast.*LeftSemi", executed_plan(KeySet(keys).matching(spark.range(9)))
    )


def test_lookups_are_broadcast_only_below_size_threshold(plan_of, monkeypatch):
    assert plan_of("invoice_breakdown").count("BroadcastHashJoin") == 2
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert "BroadcastHashJoin" not in plan_of("invoice_breakdown")


@pytest.mark.parametrize(
    "name", ["executive_summary_monthly", "star_revenue_cube", "top_products_by_month"]
)
def test_multi_metric_reports_scan_sales_once(plan_of, name):
    assert plan_of(name).count("online_sales.parquet") == 1


def test_top_products_uses_partial_window_group_limit(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_products_by_month"))


def test_key_set_filters_spread_stored_duplicates_across_partitions(
    spark, warehouse, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    table = warehouse.store(
        "table",
        spark.range(0, 600, numPartitions=4).selectExpr(
            "IF(id % 3 = 0, NULL, id) AS key"
        ),
    )
    matched_df = KeySet(spark.sql("VALUES (NULL), (1L) AS keys(key)")).matching(table)
    assert "SortMergeJoin" in executed_plan(matched_df)
    for df in (matched_df, KeySet(spark.range(5).toDF("key")).others(table)):
        key_partitions = df.selectExpr("key", "spark_partition_id() AS task").collect()
        partition_counts = Counter(
            partition_id for key, partition_id in key_partitions if key is None
        )
        assert partition_counts.total() == 200 and max(partition_counts.values()) <= 100
