"""Compare sketch estimates with exact counts, including cardinalities above a sketch's capacity."""

from datetime import date

import pytest

from tests.support import rows
from tillbook.reports import estimates, queries


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    orders_df = spark.range(400_000).selectExpr(
        "string(id % 300000) AS customer_id",
        "IF(id < 200000, DATE '2019-01-31', DATE '2019-02-01') AS transaction_date",
        "false AS is_customer_id_conflicted",
    )
    daily_df = estimates.daily_customer_sketches(orders_df)
    monthly_df = estimates.monthly_buyer_sketches(orders_df)
    assert max(len(row.customers) for row in daily_df.collect()) <= 17_000
    assert max(len(row.buyers) for row in monthly_df.collect()) <= 2**18
    assert rows(estimates.active_customers(daily_df))[0] == (
        "all",
        None,
        400_000,
        pytest.approx(300_000, rel=0.03),
    )
    assert rows(estimates.returning_customers(monthly_df)) == [
        (
            date(2019, 1, 1),
            1,
            pytest.approx(200_000, rel=0.03),
            pytest.approx(100_000, rel=0.05),
        )
    ]
