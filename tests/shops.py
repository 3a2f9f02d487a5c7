"""Synthetic shop data for tests: row builders with defaults and a generator of deliberately dirty source tables."""

import csv
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.sources.schemas import SCHEMAS


def line(order_id, customer="1", day="1/15/2019", sku="A", price="10", **overrides):
    """Build a raw sales line whose invoice value equals its price, unless overridden."""
    return {
        "customerid": customer,
        "transaction_id": order_id,
        "transaction_date": day,
        "product_sku": sku,
        "product_description": "thing",
        "product_category": "Garden",
        "quantity": 1,
        "avg_price": price,
        "delivery_charges": "0",
        "coupon_status": "Not Used",
    } | overrides


def make_correction(
    change_id, changed_at_iso, sales_line, deleted=False, delay_hours=0
):
    """Build a sales correction with the given ISO date or timestamp as its change time."""
    changed_at = datetime.fromisoformat(changed_at_iso)
    received_at = changed_at + timedelta(hours=delay_hours)
    return sales_line | dict(
        change_id=change_id,
        changed_at=changed_at,
        received_at=received_at,
        is_deleted=deleted,
    )


def make_valid_shop():
    """Build a small, valid shop dataset with three orders worth 32.00, 4.50 and 7.00."""
    return {
        "online_sales": [
            line("o1", "1", "1/15/2019", "A", "10"),
            line("o1", "1", "1/15/2019", "B", "20", product_category="Toys"),
            line("o2", "1", "2/1/2019", "A", "5", coupon_status="Used"),
            line("o3", "2", "2/1/2019", "A", "7"),
        ],
        "customer_data": [("1", "F", "Ash", 3), ("2", "M", "Elm", 5)],
        "discount_coupon": [("Feb", "Garden", "SPRING", "10")],
        "tax_amount": [("Toys", "10%")],
        "marketing_spend": [("1/15/2019", "6", "4"), ("2/1/2019", "2", "3")],
    }


def make_arrow_table(table_name, rows):
    """Convert dict or tuple rows to an Arrow table with the named source's schema. Decimals may be strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    typed_records = [
        {
            column: (
                Decimal(value)
                if column in decimal_columns and value is not None
                else value
            )
            for column, value in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(typed_records, schema)


def make_raw_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_shop(folder, **tables):
    """Write every source table as Parquet, empty where no rows are given, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_csv_sources(folder, **tables):
    """Write each table as one CSV file with a byte order mark and a title-cased header, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        with open(
            folder / f"{table_name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            header = [column.title() for column in SCHEMAS[table_name].names]
            records = [row.values() if isinstance(row, dict) else row for row in rows]
            csv.writer(file, lineterminator="\n").writerows([header, *records])
    return str(folder)


# The test data below is deliberately dirty.
BLANKS = [None, "", "  "]
EDGE_CASE_CUSTOMER_IDS = ["99", "100", " 99 ", "099", "\t99", "ｚ", "𝒛"]
INVALID_DATES = [
    "2/30/2019",
    "13/1/2019",
    "1/1/0000",
    "2019-01-03",
    " 1/3/2019",
    "1/3/2019\n",
    "1/3/19",
    "１/3/2019",
]
EDGE_CASE_DATES = [
    "2/29/2020",
    "01/03/2019",
    "10/10/1582",
    "12/31/2020",
    "1/1/2021",
    "10/1/2020",
    "9/30/2020",
]
TEXTS = [
    "plain",
    " padded ",
    'a "quoted", b',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "null",
    "🌿",
    '"',
    "#1",
]
CATEGORIES = ["Garden", "Garden", "Lighting", "Toys", "garden", " Toys ", "Toys "]
STATUSES = [
    "Used",
    "Clicked",
    "Not Used",
    " yes ",
    "Y",
    "CLICKED",
    "no",
    "N",
    "Expired",
    "not_used",
]
AMOUNTS = ["10", "19.99", "0.005", "0.0049", "2.675", "-2.675", "0", "12345.6789", None]
RECORD_FIELDS = [
    "x",
    "",
    '""',
    " a ",
    '"a,b"',
    '"a""b"',
    '"l1\nl2"',
    "b\\",
    "é",
    '""""',
]
VALID_NUMBERS = ["1", "", '"7"', "+5", "-0", "007"]
INVALID_NUMBERS = [
    '""',
    " 1",
    "1.",
    ".5",
    "1e3",
    "two",
    "2147483648",
    "1.23456",
    "１",
    "1\n",
]


def make_edge_case_shop(seed, num_orders=400):
    """Generate all source tables with frequent nulls, blanks, duplicates, ties, conflicts and edge-case values."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_corrupt(value, *alternatives):
        return value if rng.random() < 0.85 else choice([*alternatives, *BLANKS])

    def make_customer_id():
        return maybe_corrupt(
            str(choice([7, rng.randrange(60), rng.randrange(60)])),
            *EDGE_CASE_CUSTOMER_IDS,
        )

    def make_date():
        valid_date = f"{choice([1, 2, 3, 6, 7, 9, 10, 12])}/{rng.randint(1, 9)}/{choice([2019, 2020])}"
        return maybe_corrupt(valid_date, *INVALID_DATES, *EDGE_CASE_DATES)

    def make_sale(order_id, customer_id, order_date):
        return line(
            maybe_corrupt(order_id, f" {order_id}"),
            maybe_corrupt(customer_id, make_customer_id(), make_customer_id()),
            maybe_corrupt(order_date, make_date()),
            maybe_corrupt(choice("ABCDEFG"), "a", " A"),
            choice(AMOUNTS),
            product_description=maybe_corrupt(choice(TEXTS)),
            product_category=maybe_corrupt(choice(CATEGORIES)),
            quantity=choice([1, 1, 2, 3, 1000, 0, -1, None]),
            delivery_charges=choice(AMOUNTS),
            coupon_status=maybe_corrupt(choice(STATUSES)),
        )

    def make_customer():
        gender = maybe_corrupt(
            choice(["F", "m", " FEMALE ", "non-binary", "won't SAY", "élan 2b"])
        )
        return (
            make_customer_id(),
            gender,
            maybe_corrupt(choice(["Ash", "ASH", " Elm ", "Oak"])),
            choice([3, -1, None]),
        )

    def make_timestamp():
        dates = ["2019-02-03", "2019-07-05", "2020-03-01", "2020-12-31"]
        times = ["00:00", "00:00:01", "18:30"]
        return f"{choice(dates)} {choice(times)}"

    def make_change_metadata(change_id):
        return (
            change_id,
            datetime.fromisoformat(make_timestamp()),
            datetime.fromisoformat(make_timestamp()),
        )

    def record(flawed):
        fields = [
            choice(VALID_NUMBERS if 6 <= position < 9 else RECORD_FIELDS)
            for position in range(10)
        ]
        if flawed:
            fields[rng.randrange(6, 10)] = choice(
                [*INVALID_NUMBERS, "1,2", '"open', 'a"b', '"a"b', "12345678.1234"]
            )
        return ",".join(fields)

    def add_duplicates_and_shuffle(rows):
        rows += rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    order_headers = [
        (str(order_id), make_customer_id(), make_date())
        for order_id in range(num_orders)
    ]
    months = ["Jan", "FEB", " mar ", "jul", "Oct", "Dec", "January", "Sept", "jan,feb"]
    return {
        "online_sales": add_duplicates_and_shuffle(
            [
                make_sale(*header)
                for header in order_headers
                for _ in range(choice([1, 1, 2, 3, 7]))
            ]
            + [{}]
        ),
        "customer_data": add_duplicates_and_shuffle(
            [make_customer() for _ in range(50)] + [()]
        ),
        "discount_coupon": add_duplicates_and_shuffle(
            [
                (
                    maybe_corrupt(choice(months)),
                    maybe_corrupt(choice(CATEGORIES)),
                    maybe_corrupt(choice(["X", "x", "Y"])),
                    percent,
                )
                for percent in ["10", "33.333", "12.345", "125", "-5", "100", None] * 3
            ]
        ),
        "tax_amount": [
            ("Garden", "13.75%"),
            (" Garden", " 7 %"),
            ("Lighting", "9.123456789"),
            ("Toys", "exempt"),
            ("garden", "%-0.00005"),
            ("Unsold", "1000"),
            (None, "5%"),
            ("", None),
        ],
        "marketing_spend": add_duplicates_and_shuffle(
            [(make_date(), choice(AMOUNTS), choice(AMOUNTS)) for _ in range(90)] + [()]
        ),
        "sales_csv_records": [
            (
                100 * file_index + record_number,
                f"file{file_index}.csv",
                record_number,
                record(flawed=rng.random() < 0.2),
            )
            for file_index in range(60)
            for record_number in range(1, rng.randint(2, 6))
        ],
        "sales_corrections": add_duplicates_and_shuffle(
            [
                make_correction(
                    change_id,
                    make_timestamp(),
                    make_sale(*header),
                    rng.random() < 0.4,
                    choice([0, 24, 25, 9000]),
                )
                for change_id, header in enumerate(
                    rng.choices([*order_headers[:25], ("new", "7", make_date())], k=200)
                )
            ]
        ),
        "customer_updates": add_duplicates_and_shuffle(
            [
                (n, datetime.fromisoformat(make_timestamp()), *make_customer())
                for n in range(150)
            ]
        ),
        "tax_changes": add_duplicates_and_shuffle(
            [
                (
                    *make_change_metadata(n),
                    maybe_corrupt(choice(CATEGORIES)),
                    choice(["5%", " 7 %", "exempt", None]),
                )
                for n in range(12)
            ]
        ),
        "coupon_changes": add_duplicates_and_shuffle(
            [
                (
                    *make_change_metadata(n),
                    maybe_corrupt(choice(months)),
                    maybe_corrupt(choice(CATEGORIES)),
                    choice("XZ"),
                    choice(["10", "0.5", None]),
                )
                for n in range(40)
            ]
        ),
    }
