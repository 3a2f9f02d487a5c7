"""Test the staging layer's cleaning rules. The edge-case values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.shops import line, make_raw_df
from tillbook.model.tables import STAGING


def stage_values(spark, source, input_col, values, output_col, strict=False):
    """Return a mapping from each raw column value to its staged value."""
    raw_df = make_raw_df(spark, source, [{input_col: value} for value in values])
    staged_df = STAGING[f"stg_{source}"].over({source: raw_df}, strict)
    return {
        value: row[output_col]
        for value, row in zip(values, staged_df.collect(), strict=True)
    }


LABELS = {
    " 007 ": "007",
    "   ": None,
    "": None,
    None: None,
    "\t7": "\t7",
    "Toys\xa0": "Toys\xa0",
    "a B": "a B",
}
DATES = {
    "1/3/2019": date(2019, 1, 3),
    "01/13/2019": date(2019, 1, 13),
    "2/29/2020": date(2020, 2, 29),
    "1/1/0001": date(1, 1, 1),
    "10/10/1582": date(1582, 10, 10),
    **dict.fromkeys(["2/29/2019", "13/45/2019", "0/1/2019", "1/1/0000"]),
    **dict.fromkeys(
        [
            " 1/3/2019",
            "1/3/2019\n",
            "2019-01-03",
            "1/3/19",
            "1/3/2019 10:00",
            "１/3/2019",
            "",
            None,
        ]
    ),
}
STATUSES = {
    **dict.fromkeys(["Used", "USED", " yes ", "Y"], "Used"),
    **dict.fromkeys(["clicked", " Clicked"], "Clicked"),
    **dict.fromkeys(["Not Used", "NOT USED", "no", "n"], "Not Used"),
    **{" Expired ": "Expired", "\tused": "\tused", " ": "", None: None},
}
GENDERS = {
    "m": "M",
    " FEMALE ": "Female",
    "non-binary": "Non-Binary",
    "n/a": "N/A",
    "won't SAY": "Won'T Say",
    "élan 2B": "Élan 2b",
    " ": "",
    None: None,
}
MONTHS = {
    "jan": 1,
    "SEP": 9,
    " Dec ": 12,
    **dict.fromkeys(["January", "Sept", "jan,feb", "", None]),
}
RATES = {
    "13.75%": Decimal("0.1375"),
    " 7 %": Decimal("0.07"),
    "9": Decimal("0.09"),
    "0.00005%": Decimal("0.000001"),
    "-0.00005%": Decimal("-0.000001"),
    "0.000049999%": Decimal(0),
    "999.99999": Decimal(10),
    **dict.fromkeys(["exempt", "1000", "1e1", ".5", "", None]),
}


@pytest.mark.parametrize(
    "source, column, result, cases",
    [
        ("online_sales", "customerid", "customer_id", LABELS),
        ("online_sales", "product_category", "product_category", LABELS),
        ("online_sales", "transaction_date", "transaction_date", DATES),
        ("online_sales", "coupon_status", "coupon_status", STATUSES),
        ("customer_data", "gender", "gender", GENDERS),
        ("customer_data", "location", "location", LABELS),
        ("discount_coupon", "month", "month_num", MONTHS),
        ("tax_amount", "gst", "gst_rate", RATES),
        ("marketing_spend", "date", "spend_date", DATES),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cleaning(spark, configure, ansi, source, column, result, cases):
    configure(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Pacific/Apia"}
    )
    assert stage_values(spark, source, column, cases, result) == cases


@pytest.mark.parametrize(
    "source, column, result, tolerated, fatal",
    [
        (
            "online_sales",
            "transaction_date",
            "transaction_date",
            ["2019-01-03", None],
            "2/30/2019",
        ),
        ("marketing_spend", "date", "spend_date", [" 6/31/2020", ""], "6/31/2020"),
        ("tax_amount", "gst", "gst_rate", [None], "exempt"),
    ],
)
def test_strict_mode_error_includes_invalid_value(
    spark, source, column, result, tolerated, fatal
):
    assert stage_values(
        spark, source, column, tolerated, result, strict=True
    ) == dict.fromkeys(tolerated)
    with pytest.raises(SparkRuntimeException, match=fatal):
        stage_values(spark, source, column, [fatal], result, strict=True)


def test_preserves_duplicate_and_empty_rows(shop_of):
    assert (
        shop_of(online_sales=[line("o1"), line("o1"), {}])["stg_online_sales"].count()
        == 3
    )
