"""Schemas of the shop's source datasets. Dates and tax rates remain strings until staging."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_AMOUNT = DecimalType(12, 4)
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SALES_LINE = dict(
    customerid=_TEXT,
    transaction_id=_TEXT,
    transaction_date=_TEXT,
    product_sku=_TEXT,
    product_description=_TEXT,
    product_category=_TEXT,
    quantity=IntegerType(),
    avg_price=_AMOUNT,
    delivery_charges=_AMOUNT,
    coupon_status=_TEXT,
)
_CUSTOMER = dict(
    customerid=_TEXT, gender=_TEXT, location=_TEXT, tenure_months=IntegerType()
)
_COUPON = dict(
    month=_TEXT,
    product_category=_TEXT,
    coupon_code=_TEXT,
    discount_pct=DecimalType(6, 3),
)
_TAX = dict(product_category=_TEXT, gst=_TEXT)

SOURCES = {
    "online_sales": _build_schema(**_SALES_LINE),
    "customer_data": _build_schema(**_CUSTOMER),
    "discount_coupon": _build_schema(**_COUPON),
    "tax_amount": _build_schema(**_TAX),
    "marketing_spend": _build_schema(
        date=_TEXT, offline_spend=_AMOUNT, online_spend=_AMOUNT
    ),
}
"""Schemas of the five exports that a refresh reads."""

FEEDS = {
    "sales_csv_records": _build_schema(
        record_id=LongType(),
        file_name=_TEXT,
        record_no=IntegerType(),
        record_text=_TEXT,
    ),
    "sales_corrections": _build_schema(
        change_id=LongType(),
        changed_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
        is_deleted=BooleanType(),
        **_SALES_LINE
    ),
    "customer_updates": _build_schema(
        update_id=LongType(), changed_at=_TIMESTAMP, **_CUSTOMER
    ),
    "tax_changes": _build_schema(
        change_id=LongType(), effective_at=_TIMESTAMP, received_at=_TIMESTAMP, **_TAX
    ),
    "coupon_changes": _build_schema(
        change_id=LongType(), effective_at=_TIMESTAMP, received_at=_TIMESTAMP, **_COUPON
    ),
}
"""Schemas of the incremental feeds that arrive between refreshes."""

SCHEMAS = SOURCES | FEEDS
