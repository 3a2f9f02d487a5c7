"""Check invoice values and order aggregates against results calculated by hand or in Python."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tests.shops import line
from tests.support import rows
from tillbook.model import mart, queries


def test_invoice_value_is_exact_across_full_input_range(shop_of):
    rng = random.Random(7)

    def make_decimal(precision, scale):
        return Decimal(rng.randrange(1 - 10**precision, 10**precision)).scaleb(-scale)

    cases = [
        (
            int(make_decimal(5, 0)),
            make_decimal(12, 4),
            make_decimal(12, 4),
            make_decimal(6, 3),
            make_decimal(7, 4),
        )
        for _ in range(300)
    ]
    cases += [
        (
            2**31 - 1,
            Decimal("9999.9999"),
            Decimal(0),
            Decimal("33.333"),
            Decimal("13.7501"),
        )
    ]
    cases += [
        (sign, Decimal("2.675"), Decimal(0), Decimal(0), Decimal(0)) for sign in (1, -1)
    ]
    shop = shop_of(
        online_sales=[
            line(
                f"{n:03}",
                price=price,
                quantity=quantity,
                delivery_charges=delivery_charge,
            )
            | {"product_category": str(n), "coupon_status": "Used"}
            for n, (quantity, price, delivery_charge, _, _) in enumerate(cases)
        ],
        discount_coupon=[("Jan", str(n), "X", case[3]) for n, case in enumerate(cases)],
        tax_amount=[(str(n), f"{case[4]}%") for n, case in enumerate(cases)],
    )
    with localcontext() as context:
        context.prec, context.rounding = 60, ROUND_HALF_UP
        expected = [
            (
                quantity * price * (1 - discount / 100) * (1 + tax / 100)
                + delivery_charge
            ).quantize(Decimal("0.01"))
            for quantity, price, delivery_charge, discount, tax in cases
        ]
    assert [
        value
        for _, value in rows(shop["fact_sales_line"], "transaction_id", "invoice_value")
    ] == expected


def test_pricing_rules(shop_of):
    shop = shop_of(
        online_sales=[
            line("clicked", price="10000", coupon_status="Clicked"),
            line("next year", price="10000", coupon_status="yes", day="1/1/2020"),
            line("no delivery", price="10000", delivery_charges=None),
            line("no quantity", quantity=None, delivery_charges="5"),
            line("other month", price="10000", coupon_status="Used", day="2/1/2019"),
            line("two rates", price="100", product_category="Toys"),
        ],
        discount_coupon=[("Jan", "Garden", "X", "33.333")],
        tax_amount=[("Toys", "5%"), ("Toys", "10%"), ("garden", "50%")],
    )
    assert rows(
        shop["fact_sales_line"],
        "transaction_id",
        "gst_rate",
        "discount_rate_applied",
        "invoice_value",
    ) == [
        ("clicked", None, Decimal("0.3333"), Decimal("6666.70")),
        ("next year", None, Decimal("0.3333"), Decimal("6666.70")),
        ("no delivery", None, 0, 10000),
        ("no quantity", None, 0, None),
        ("other month", None, 0, 10000),
        ("two rates", Decimal("0.05"), 0, 105),
        ("two rates", Decimal("0.1"), 0, 110),
    ]


@pytest.mark.parametrize("roll_up", [mart.fact_orders, mart.orders_in_two_steps])
def test_aggregates_lines_into_orders(shop_of, roll_up):
    shop = shop_of(
        online_sales=[
            line("claimed", "99", "1/2/2019", "A"),
            line("claimed", "100", "1/3/2019", "B"),
            line("guest", None, None, None, quantity=None),
            line("partly guest", None),
            line("partly guest", "7"),
            line(None, "7", sku="A"),
            line(" ", "7", sku="B"),
        ]
    )
    assert rows(roll_up(shop["fact_sales_line"])) == [
        ("claimed", "100", date(2019, 1, 2), 20, 2, 2, 2, True),
        ("guest", None, None, None, None, 0, 0, False),
        ("partly guest", "7", date(2019, 1, 15), 20, 2, 1, 1, False),
        (None, "7", date(2019, 1, 15), 20, 2, 2, 1, False),
    ]


def test_date_dimension_keeps_one_row_for_undated_lines(shop_of):
    shop = shop_of(
        online_sales=[
            line("o", day=day) for day in ("soon", "3/9/2019", "03/09/2019", None)
        ]
    )
    assert rows(shop["dim_date"]) == [
        (date(2019, 3, 9), 2019, 3, "Mar", "2019-03", date(2019, 3, 1)),
        (None,) * 6,
    ]


def test_marketing_fact_includes_both_channels_when_spend_is_null(shop_of):
    fact_df = shop_of(marketing_spend=[("1/1/2019", "-2.675", None)])[
        "fact_marketing_daily"
    ]
    assert rows(fact_df, "channel", "spend") == [
        ("Offline", Decimal("-2.68")),
        ("Online", None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.dim_customer,
        queries.dim_product,
        queries.fact_sales_line,
        queries.fact_orders,
        queries.fact_marketing_daily,
    ],
)
def test_primary_key_violation_is_logged(spark, awkward_dir, empty_dir, caplog, query):
    query(spark, empty_dir)
    assert not caplog.text
    query(spark, awkward_dir)
    assert f"broken primary key in {query.__name__}" in caplog.text
