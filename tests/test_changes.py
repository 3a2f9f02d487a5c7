"""Corrections are idempotent, independent of batching and arrival order, and touch only the affected data."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.shops import make_correction, line, make_raw_df
from tests.support import row_traffic, rows
from tillbook.changes import facts, queries
from tillbook.changes.feeds import SALES_CORRECTIONS, merge
from tillbook.model.mart import price_lines
from tillbook.operators import joins
from tillbook.plans import updating


def out_of_order_batches(changes_df):
    """Split the changes into three batches so that older changes arrive late and newer ones arrive twice."""
    is_newer = F.expr("changed_at > TIMESTAMP_NTZ '2020-01-01 00:00:00'")
    return (
        changes_df.filter(is_newer),
        changes_df.filter(~is_newer),
        changes_df.filter(is_newer),
    )


def test_failed_merge_leaves_table_readable(spark, shop_of, warehouse):
    rows_before = rows(
        warehouse.store("lines", shop_of(online_sales=[line("o1")])["stg_online_sales"])
    )
    batch_df = make_raw_df(
        spark, "sales_corrections", [make_correction(1, "2019-02-01", line("o1"))]
    )
    failing_df = batch_df.withColumn(
        "quantity", F.raise_error("unreadable").cast("int")
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="unreadable"):
        merge(warehouse, "lines", SALES_CORRECTIONS, failing_df)
    assert rows(warehouse["lines"]) == rows_before
    assert list(warehouse.snapshot().tables) == ["lines"]


def test_batch_too_large_to_broadcast_does_not_shuffle_history(
    spark, shop_of, warehouse, configure, monkeypatch
):
    shop = shop_of(online_sales=[line("0")])
    lookups = shop["stg_tax_amount"], shop["stg_discount_coupon"]
    history_df = shop["stg_online_sales"].withColumn(
        "transaction_id", F.explode(F.sequence(F.lit(1), F.lit(50_000)))
    )
    history_df = history_df.withColumn(
        "transaction_id", F.col("transaction_id").cast("string")
    )
    facts.write_facts(warehouse, price_lines(history_df, *lookups))

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    changes = [
        make_correction(n, "2020-01-01", line(str(n), price="20")) for n in range(1, 11)
    ]
    with row_traffic(spark) as metrics:
        facts.apply_corrections(
            warehouse, make_raw_df(spark, "sales_corrections", changes), *lookups
        )
    assert metrics["read"] > 50_000 and 0 < metrics["shuffled"] < 500
    assert rows(warehouse[facts.ORDER_FACT_TABLE].groupBy("order_revenue").count()) == [
        (10, 49_990),
        (20, 10),
    ]


def test_rate_change_matches_hand_calculated_revenue(spark, shop_of, warehouse):
    sales = [
        line("early", day="1/5/2019"),
        line("same day", day="2/5/2019"),
        *[line("twice", day="2/6/2019")] * 2,
    ]
    shop = shop_of(
        online_sales=sales,
        tax_amount=[("Garden", "10%"), ("Garden", "20%")],
        tax_changes=[
            (1, datetime(2019, 2, 5, 12), datetime(2019, 3, 1), "Garden", "50%")
        ],
        sales_corrections=[
            make_correction(1, "2020-01-01", line("added later", day="3/1/2019"))
        ],
    )
    facts.write_facts(warehouse, shop[facts.LINE_FACT_TABLE])
    january_partition, _ = warehouse.snapshot().tables[facts.LINE_FACT_TABLE].folders
    for feed in ("tax_changes", "sales_corrections"):
        updating.apply_feeds(warehouse, {feed: shop[feed]}, lookups=shop)
    expected_revenue = {"early": 23, "same day": 23, "twice": 30, "added later": 15}
    assert (
        dict(rows(warehouse[facts.ORDER_FACT_TABLE], "transaction_id", "order_revenue"))
        == expected_revenue
    )
    assert (
        january_partition in warehouse.snapshot().tables[facts.LINE_FACT_TABLE].folders
    )
