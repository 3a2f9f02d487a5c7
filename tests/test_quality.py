"""Test that every data quality check can pass and fail, and that invalid lines are quarantined without data loss."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.shops import line, make_valid_shop
from tests.support import rows
from tillbook.model.tables import MODEL, STAGING
from tillbook.quality import checks, keys
from tillbook.quality.quarantine import ACCEPTED, quarantine
from tillbook.sources.schemas import SOURCES


@pytest.fixture(scope="module")
def sound(spark, shop_of):
    shop = shop_of(**make_valid_shop())
    return {
        name: spark.createDataFrame(shop[name].toArrow()) for name in [*SOURCES, *MODEL]
    }


def with_duplicate_rows(df, num_copies=1, **overrides):
    """Append copies of the first row, overriding columns with the given SQL expressions."""
    for _ in range(num_copies):
        df = df.unionByName(
            df.limit(1).withColumns(
                {name: F.expr(expr) for name, expr in overrides.items()}
            )
        )
    return df


def test_valid_data_passes_all_checks(sound):
    assert (
        rows(checks.run_validation_suite(sound), "measure", "check_status")
        == [(0, "PASS")] * 25
    )


def test_each_check_detects_its_violation(sound):
    unknown_date = "DATE '1999-01-01'"
    lines = with_duplicate_rows(
        sound["fact_sales_line"],
        2,
        transaction_id="NULL",
        product_sku="NULL",
        quantity="NULL",
    )
    lines = with_duplicate_rows(
        lines,
        product_sku="'unlisted'",
        transaction_date=unknown_date,
        invoice_value="-1",
        quantity="0",
        avg_price="-1",
        discount_rate_applied="1.0001",
    )
    invalid_tables = sound | {
        name: with_duplicate_rows(sound[name]) for name in [*STAGING, "dim_customer"]
    }
    invalid_tables["fact_sales_line"] = lines
    invalid_tables["fact_orders"] = with_duplicate_rows(
        sound["fact_orders"],
        3,
        transaction_id="'x'",
        customer_id="'x'",
        transaction_date="NULL",
        order_revenue="-1",
    )
    invalid_tables["fact_marketing_daily"] = with_duplicate_rows(
        sound["fact_marketing_daily"],
        2,
        spend_date=unknown_date,
        channel="'Radio'",
        spend="-1",
    )

    results = rows(
        checks.run_validation_suite(invalid_tables),
        "check_name",
        "measure",
        "check_status",
    )
    assert [status for _, _, status in results] == ["FAIL"] * 25
    assert {name: measure for name, measure, _ in results if measure != 1} == {
        "fact_sales_line: NULL transaction_id": 2,
        "fact_sales_line: NULL product_sku": 2,
        "fact_sales_line: quantity <= 0": 3,
        "fact_orders: customer_id missing in dim_customer (non-conflicted)": 3,
        "fact_orders: transaction_date missing in dim_date": 3,
        "fact_orders: order_revenue < 0": 3,
        "fact_marketing_daily: spend_date missing in dim_date": 2,
        "fact_marketing_daily: spend < 0": 2,
        "fact_marketing_daily: unknown channel value": 2,
    }


def test_reconciliation_fails_on_one_cent_mismatch_or_empty_orders(sound):
    lines = sound["fact_sales_line"]
    orders = sound["fact_orders"]
    mismatched_orders = orders.withColumn(
        "order_revenue", F.expr("order_revenue - IF(transaction_id = 'o2', 0.01, 0)")
    )
    assert rows(checks.revenue_reconciliation(lines, mismatched_orders)) == [
        (3, 1, Decimal("0.01"), "FAIL")
    ]
    assert rows(checks.revenue_reconciliation(lines, orders.limit(0))) == [
        (0, None, None, "FAIL")
    ]


def test_null_channel_is_reported_as_missing_not_unknown(sound):
    spend = sound["fact_marketing_daily"].withColumn(
        "channel", F.expr("nullif(channel, 'Online')")
    )
    assert rows(checks.spend_completeness(spend)) == [
        ("fact_marketing_daily: spend_date missing Online or Offline", 2, "FAIL"),
        ("fact_marketing_daily: unknown channel value", 0, "PASS"),
    ]


def test_screen_drops_all_rows_with_duplicate_or_null_keys(spark):
    df = spark.sql("VALUES ('a', 1), ('a', 2), (NULL, 3), ('b', 4) AS t(id, value)")
    assert rows(keys.screen(df, ["id"])) == [("b", 4)]


def test_quarantine_reports_first_matching_reason(shop_of, warehouse):
    sales = [
        line(None, day="never"),
        line("copied", quantity=0),
        line("copied"),
        line("fine", None, price=None),
        line("free", quantity=None, price="-1"),
        line("refund", price="-0.0001"),
        line("undated", day="never", quantity=0),
    ]
    assert rows(
        quarantine(warehouse, shop_of(online_sales=sales)["stg_online_sales"]),
        "transaction_id",
        "reason",
    ) == [
        ("copied", "repeated_key"),
        ("copied", "repeated_key"),
        ("free", "bad_quantity"),
        ("refund", "negative_price"),
        ("undated", "bad_date"),
        (None, "null_key"),
    ]
    assert rows(warehouse[ACCEPTED], "transaction_id") == [("fine",)]
