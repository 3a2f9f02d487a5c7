"""Test CSV parsing. All malformed input here is synthetic."""

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.shops import make_raw_df
from tests.support import rows
from tillbook.sources import sales_records

SPARK_ERRORS = (Py4JJavaError, PySparkException)


@pytest.fixture(params=["128m", "7"], ids=["whole", "split"])
def any_block_size(request, configure):
    configure({"spark.sql.files.maxPartitionBytes": request.param})


MALFORMED_ROWS = {
    "customer_data": [
        "1,F,Ash",
        "1,F,Ash,3,extra",
        "1,F,Ash,three",
        "1,F,Ash,2147483648",
        '1,"F"x,Ash,3',
    ],
    "marketing_spend": [
        '1/1/2019,"12,50",1',
        '1/1/2019,"1,2,3",1',
        "1/1/2019,1.23456,1",
        "1/1/2019,1e3,1",
    ],
    "tax_amount": [
        'A,"1%\nB,2%\nC,3%',
        '27" Screens,1%',
        '27" Screens,1%\n32" Screens,2%',
        "A,1%\n\nB,2%",
        "\udcff,1",
    ],
}


def make_csv_record(quantity="1", price="2", description="d", status="s"):
    return f"c,t,day,sku,{description},category,{quantity},{price},,{status}"


def parse(spark, texts):
    records_df = make_raw_df(
        spark,
        "sales_csv_records",
        [(n, "file", n + 2, text) for n, text in enumerate(texts)],
    )
    return sales_records.parse_records(records_df).orderBy("record_id").collect()


def test_valid_records_are_cast_and_unquoted(spark):
    long_text = 'x""\n' * 100_000
    texts = [
        make_csv_record('"-2147483648"', "+12345678.1234", '""', ""),
        make_csv_record("", "007", f'"{long_text}"', " s\\"),
    ]
    assert [
        (
            row.is_bad,
            row.quantity,
            row.avg_price,
            row.product_description,
            row.coupon_status,
        )
        for row in parse(spark, texts)
    ] == [
        (False, -(2**31), Decimal("12345678.1234"), "", None),
        (False, None, 7, long_text.replace('""', '"'), " s\\"),
    ]


def test_malformed_records_are_flagged(spark):
    texts = [
        "",
        make_csv_record() + ",",
        make_csv_record().partition(",")[2],
        *(
            make_csv_record(quantity=text)
            for text in ("2147483648", "1.0", " 1", '""', "１")
        ),
        *(
            make_csv_record(price=text)
            for text in ("123456789", "1.23456", "1.", ".5", "1e3", '"1,5"')
        ),
        *(
            make_csv_record(status=text)
            for text in ('"open', 'in"side', '"a"b', "a\n", ' "a"')
        ),
    ]
    assert [
        text for text, row in zip(texts, parse(spark, texts)) if not row.is_bad
    ] == []
