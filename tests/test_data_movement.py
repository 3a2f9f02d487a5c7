"""Shuffle, sort and write volumes must stay small relative to table size. All sales data is synthetic."""

from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.shops import make_correction, line, make_raw_df
from tests.support import executed_plan, row_traffic, rows
from tillbook import session
from tillbook.changes import facts
from tillbook.changes.queries import rebuild_after_rate_change
from tillbook.learning import recommendations
from tillbook.model import mart
from tillbook.operators import joins, key_sets, skew
from tillbook.operators.relations import create_small_df
from tillbook.quality import keys
from tillbook.sources.exports import read_export
from tillbook.storage.scratch import materialize

LINE_COUNT = 2000


@pytest.fixture(autouse=True)
def as_for_large_tables(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tillbook.storage.warehouse.GATHERED_BYTES", 1000)


@pytest.fixture(scope="module")
def shop(shop_of):
    """Single-line orders over twelve months, plus a duplicate, a key conflict and a line with an unknown customer."""
    valid_lines = [line(str(n), day=f"{n % 12 + 1}/15/2019") for n in range(LINE_COUNT)]
    invalid_lines = [valid_lines[0], line("1", price="99"), line("other", customer="2")]
    return shop_of(
        online_sales=valid_lines + invalid_lines, customer_data=[("1", "F", "Ash", 3)]
    )


def test_key_validation_shuffles_valid_lines_only_to_count_keys(spark, shop):
    with row_traffic(spark) as metrics:
        assert (
            len(keys.screen(shop["stg_online_sales"], mart.LINE_KEY).collect())
            == LINE_COUNT - 1
        )
    assert metrics["shuffled"] < 1.2 * LINE_COUNT


def test_month_partitioned_write_does_not_shuffle(spark, shop, warehouse):
    with row_traffic(spark) as metrics, warehouse.transaction() as txn:
        txn.replace("lines", shop["stg_online_sales"], mart.BY_MONTH)
        txn.append("lines", shop["stg_online_sales"])
    assert (
        metrics["shuffled"],
        metrics["written"],
        len(txn.tables["lines"].folders),
    ) == (0, 2 * (LINE_COUNT + 3), 24)


def test_small_table_is_written_as_one_file_per_month(shop, warehouse, monkeypatch):
    monkeypatch.undo()
    with warehouse.transaction() as txn:
        assert (
            len(
                txn.replace(
                    "lines", shop["stg_online_sales"].repartition(3), mart.BY_MONTH
                ).inputFiles()
            )
            == 12
        )


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    shop, warehouse, configure
):
    def write_and_get_codec():
        warehouse.store("lines", shop["stg_online_sales"])
        folder = Path(
            warehouse.root.removeprefix("file:"),
            *warehouse.snapshot().tables["lines"].folders,
        )
        return (
            pq.read_metadata(next(folder.glob("*.parquet")))
            .row_group(0)
            .column(0)
            .compression
        )

    assert write_and_get_codec() == "ZSTD"
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    assert write_and_get_codec() == "SNAPPY"


def test_shuffle_partitions_scale_with_table_size_and_user_settings_are_preserved(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(session, "_STORED_BYTES_PER_SHUFFLE_TASK", 1000)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.maxPartitionBytes", "5m")
    read_export(new_session, shop.folder, "online_sales")
    small_df = read_export(new_session, shop.folder, "customer_data")
    assert (
        skew.get_shuffle_partitions(small_df)
        == Path(shop.folder, "online_sales.parquet").stat().st_size // 1000
        > 2
    )
    assert new_session.conf.get("spark.sql.files.maxPartitionBytes") == "5m"
    assert (
        new_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    )


def test_order_aggregation_does_not_shuffle_collect_set_buffers(shop):
    _, _, pre_shuffle_plan = executed_plan(
        mart.fact_orders(shop[facts.LINE_FACT_TABLE])
    ).partition("Exchange hashpartitioning")
    assert "Scan parquet" in pre_shuffle_plan and "collect_set" not in pre_shuffle_plan


def test_corrections_materialize_only_columns_needed_for_orders(
    spark, shop, warehouse, monkeypatch
):
    materialized_columns = []
    monkeypatch.setattr(
        facts,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    facts.write_facts(warehouse, shop[facts.LINE_FACT_TABLE])
    batch_df = make_raw_df(
        spark,
        "sales_corrections",
        [make_correction(1, "2020-01-01", line("12", price="20"))],
    )
    facts.apply_corrections(
        warehouse, batch_df, shop["stg_tax_amount"], shop["stg_discount_coupon"]
    )
    assert rows(
        warehouse[facts.ORDER_FACT_TABLE].filter("transaction_id = '12'"),
        "order_revenue",
    ) == [(20,)]
    assert not any(
        {facts.FOLDER_COLUMN, "product_description"} <= set(columns)
        for columns in materialized_columns
    )


def test_appending_orders_shuffles_once_without_rewriting_existing_orders(
    spark, shop, warehouse
):
    facts.write_facts(warehouse, shop[facts.LINE_FACT_TABLE])
    new_lines_df = shop[facts.LINE_FACT_TABLE].withColumn(
        "transaction_id", F.expr("'new ' || transaction_id")
    )
    with row_traffic(spark) as metrics, warehouse.transaction() as txn:
        facts.append_lines(txn, new_lines_df)
    assert rows(txn[facts.ORDER_FACT_TABLE]) == rows(
        mart.fact_orders(txn[facts.LINE_FACT_TABLE])
    )
    assert set(txn.before.tables[facts.ORDER_FACT_TABLE].folders) < set(
        txn.tables[facts.ORDER_FACT_TABLE].folders
    )
    assert metrics["shuffled"] < 1.2 * LINE_COUNT


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_key_set_flags_rows_without_duplicating_them(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    key_set = key_sets.KeySet(create_small_df(spark, zip([None, 0, 0, -1]), "key long"))
    flagged_df = key_set.marked(
        create_small_df(spark, zip([0, 0, 1, None]), "key long"), "is_listed"
    )
    assert rows(flagged_df) == [(0, True), (0, True), (1, False), (None, True)]


def test_recommendation_candidates_are_pruned_before_shuffle(
    spark, shop_of, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    num_customers, num_categories, top_k = 60, 10, 30
    sales = [
        line(
            str(customer),
            str(customer),
            sku=f"{category}-{customer}",
            product_category=str(category),
        )
        for customer in range(num_customers)
        for category in range(num_categories)
    ]
    shop = shop_of(online_sales=sales)
    with row_traffic(spark) as metrics:
        recommended = rows(
            recommendations.recommend(
                shop.lines(), shop.orders(revenue=False), top=top_k
            )
        )
    assert (
        len(recommended) == num_customers * top_k
        and metrics["shuffled"] < num_customers * num_categories * top_k
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(recommendations, "_BLOCK", 8)
    assert (
        rows(
            recommendations.recommend(
                shop.lines(), shop.orders(revenue=False), top=top_k
            )
        )
        == recommended
    )


def test_corrected_orders_are_reaggregated_in_one_shuffle(spark, shop, warehouse):
    facts.write_facts(warehouse, shop[facts.LINE_FACT_TABLE])
    changes = [
        make_correction(n + 1, "2020-01-01", line(str(n), price="20"))
        for n in range(LINE_COUNT)
    ]
    batch_df = make_raw_df(spark, "sales_corrections", changes)
    with row_traffic(spark) as metrics:
        facts.apply_corrections(
            warehouse, batch_df, shop["stg_tax_amount"], shop["stg_discount_coupon"]
        )
    assert rows(warehouse[facts.ORDER_FACT_TABLE].groupBy("order_revenue").count()) == [
        (10, 1),
        (20, LINE_COUNT),
    ]
    # Shuffled rows per change: 1 to deduplicate, 1 to aggregate the order, 2 to diff it, 2 to partition line and order.
    assert metrics["shuffled"] < 6.2 * LINE_COUNT


def test_key_set_materializes_key_columns_only_once(spark, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        key_sets,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    key_set = key_sets.KeySet(
        create_small_df(spark, [("a", None)], "id string, sku string")
    )
    input_df = create_small_df(
        spark,
        [(None, 1, "a"), ("a", 2, None), ("b", 3, "a")],
        "sku string, units int, id string",
    )
    assert rows(key_set.matching(input_df)) == [(None, 1, "a")]
    assert rows(key_set.others(input_df)) == [("a", 2, None), ("b", 3, "a")]
    assert materialized_columns[-1] == ["units", "_key"]


def test_key_set_hashes_each_stored_row_once(spark, shop, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    key_set = key_sets.KeySet(
        create_small_df(spark, zip(["2", "3"]), "transaction_id string")
    )
    unmatched_df = key_set.others(shop["online_sales"])
    assert (
        executed_plan(unmatched_df).count("xxhash64") == 1
        and unmatched_df.count() == LINE_COUNT + 1
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 1])
def test_previous_revenue_join_shuffles_only_repriced_orders(
    spark, shop_of, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    unaffected_lines = [line(str(n), day="2/1/2019") for n in range(LINE_COUNT)]
    shop = shop_of(
        online_sales=[
            *unaffected_lines,
            line("repriced", day="2/6/2019"),
            line(None, day="2/6/2019"),
        ],
        tax_changes=[(1, datetime(2019, 2, 5), datetime(2019, 3, 1), "Garden", "50%")],
    )
    orders_df = rebuild_after_rate_change(spark, shop.folder)
    with row_traffic(spark) as metrics:
        actual = rows(orders_df, "order_revenue", "revenue_before", "transaction_id")
    assert actual == [
        *sorted((10, 10, str(n)) for n in range(LINE_COUNT)),
        (15, 10, "repriced"),
        (15, 10, None),
    ]
    assert metrics["shuffled"] < 0.1 * LINE_COUNT


def table_size_bytes(warehouse, df):
    return sum(
        Path(unquote(urlparse(uri).path)).stat().st_size
        for uri in warehouse.store("t", df).inputFiles()
    )


def test_high_cardinality_customer_ids_use_no_more_storage_than_order_ids(
    spark, warehouse
):
    ids_df = spark.range(200_000, numPartitions=1).selectExpr(
        "string(pmod(xxhash64(id DIV 3), 100000000))"
    )
    assert table_size_bytes(warehouse, ids_df.toDF("customer_id")) <= table_size_bytes(
        warehouse, ids_df.toDF("transaction_id")
    )


def test_products_are_shuffled_once_per_core_not_per_input_split(spark):
    num_products, num_splits = 50, 40
    sales_df = spark.range(
        num_products * num_splits, numPartitions=num_splits
    ).selectExpr(
        f"string(id % {num_products}) AS product_sku",
        "'Mug' AS product_description",
        "string(NULL) AS product_category",
    )
    with row_traffic(spark) as metrics:
        assert rows(mart.dim_product(sales_df)) == sorted(
            (str(sku), "Mug", None) for sku in range(num_products)
        )
    assert metrics["shuffled"] <= num_products * spark.sparkContext.defaultParallelism


def test_coalesced_partition_count_scales_with_input_size(spark, monkeypatch):
    df = spark.range(LINE_COUNT, numPartitions=40)
    monkeypatch.setattr(
        session, "_STORED_BYTES_PER_MERGED_TASK", session.estimate_input_bytes(df) // 10
    )
    assert session.coalesce_by_input_size(df).rdd.getNumPartitions() == 10
    unknown_size_df = spark.createDataFrame(df.rdd, df.schema)
    assert session.coalesce_by_input_size(unknown_size_df).rdd.getNumPartitions() == 40


def test_large_catalogue_descriptions_are_stored_once_per_file(spark, warehouse):
    num_products = 150_000

    def make_descriptions_df(num_sales):
        return spark.range(num_sales, numPartitions=1).selectExpr(
            f"sha2(string(id DIV 2 % {num_products}), 256) AS product_description"
        )

    size_2x, size_8x = (
        table_size_bytes(warehouse, make_descriptions_df(repeats * num_products))
        for repeats in (2, 8)
    )
    assert size_8x < 1.5 * size_2x
